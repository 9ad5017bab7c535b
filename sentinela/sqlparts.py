"""Building blocks of the expected-result SQL that states what each job returns.

The expected-result SQL is plain DuckDB over the landed tables registered as views
under their own names (notifications, region_members, extract_lines,
archives).  It is written independently of the Spark plans, row by row and
without the cell aggregations, so tests can compare the two.
"""

from __future__ import annotations

from sentinela.schema import MAX_DATE, MIN_DATE, MISSING_TOKENS, SOURCE_COLUMNS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TOKENS_SQL = "(" + ", ".join(_quote(t) for t in MISSING_TOKENS) + ")"


def clean(col: str) -> str:
    """Text with missing tokens turned into NULL."""
    return f"CASE WHEN {col} IN {TOKENS_SQL} THEN NULL ELSE {col} END"


def missing(col: str) -> str:
    """True when the text is null or a missing token."""
    return f"({col} IS NULL OR {col} IN {TOKENS_SQL})"


def date(col: str) -> str:
    """Lenient date: y-M-d text naming a real day inside the valid range."""
    parsed = (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
              f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")
    return (f"CASE WHEN ({parsed}) BETWEEN DATE '{MIN_DATE}' AND DATE '{MAX_DATE}' "
            f"THEN ({parsed}) END")


CLEAN_COLUMNS_SQL = ", ".join(f"{clean(c)} AS {c}" for c in SOURCE_COLUMNS)
SOURCE_LIST_SQL = ", ".join(SOURCE_COLUMNS)
SLICE_LIST_SQL = SOURCE_LIST_SQL + ", ANO_EPI, SE, MUN_NOTIF_NOME, MUN_RESI_NOME, MUN_RESI_UF, FORA_DO_MUN"

# The regional slice with source_file and the matched member codes, as a CTE named s.
SLICE_CTE_SQL = f"""
cleaned AS (
  SELECT source_file, {CLEAN_COLUMNS_SQL} FROM notifications
),
s AS (
  SELECT cleaned.*,
         substr(SEM_PRI, 1, 4) AS ANO_EPI,
         substr(SEM_PRI, 5, 2) AS SE,
         mn.nome AS MUN_NOTIF_NOME,
         mr.nome AS MUN_RESI_NOME,
         mr.uf AS MUN_RESI_UF,
         CASE WHEN ID_MUNICIP IS NOT NULL AND ID_MN_RESI IS NOT NULL AND ID_MUNICIP = ID_MN_RESI
              THEN '0' ELSE '1' END AS FORA_DO_MUN,
         mn.cod6 AS notifier_cod6,
         mr.cod6 AS residence_cod6
  FROM cleaned
  LEFT JOIN region_members mn ON cleaned.ID_MUNICIP = mn.cod6
  LEFT JOIN region_members mr ON cleaned.ID_MN_RESI = mr.cod6
  WHERE mn.cod6 IS NOT NULL OR mr.cod6 IS NOT NULL
)"""

def cohort_ctes(source: str = "notifications", extra: str = "", where: str = "TRUE",
                snapshot: str | None = None) -> str:
    """CTEs p (dates of all rows), snap (the snapshot) and cohort (mature rows with their delay)."""
    snap = (f"SELECT DATE '{snapshot}' AS snap_day" if snapshot else "SELECT max(entry) AS snap_day FROM p")
    extra_sel = (extra + ", ") if extra else ""
    return f"""
p AS (
  SELECT {extra_sel}{date('DT_SIN_PRI')} AS onset, {date('DT_DIGITA')} AS entry FROM {source}
  WHERE {where}
),
snap AS ({snap}),
cohort AS (
  SELECT p.*, CAST(entry - onset AS INTEGER) AS delay FROM p, snap
  WHERE onset IS NOT NULL AND entry IS NOT NULL
    AND entry - onset BETWEEN 0 AND 200 AND snap_day - onset >= 120
)"""


def curve_sql(source: str = "notifications", where: str = "TRUE", snapshot: str | None = None) -> str:
    """The 201-row national curve over ``source``."""
    return f"""
WITH {cohort_ctes(source, where=where, snapshot=snapshot)},
nb AS (SELECT count(*) AS n_base FROM cohort),
d AS (SELECT CAST(range AS INTEGER) AS dias FROM range(0, 201))
SELECT dias,
       CAST((SELECT count(*) FROM cohort WHERE delay <= dias) AS DOUBLE) / n_base AS f,
       CAST(n_base AS BIGINT) AS n_base,
       strftime(snap_day, '%Y-%m-%d') AS snapshot
FROM d, nb, snap
"""
