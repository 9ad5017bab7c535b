"""Data-quality audits of the national notification table, per source file.

Each audit is one pass with map-side partial aggregation.  Wide audits
(one figure per file and column) aggregate all columns in a single
``groupBy(source_file)`` and only then unpivot, so the national rows are
never multiplied before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.codes import code_format_class
from sentinela.functions.dates import epi_week_of, lenient_date
from sentinela.functions.text import TOKENS, clean_text, is_missing, sql_name, sql_string
from sentinela.schema import DATE_COLUMNS, SOURCE_COLUMNS
from sentinela.sources.tables import with_source_columns
from sentinela.sqlparts import TOKENS_SQL, missing
from sentinela.sqlparts import date as sql_date


def _unpivot(names: Sequence[str], fields: Sequence[tuple[str, str]]) -> Column:
    """inline() of one struct per name; ``fields`` maps output field to a SQL template over {c}."""
    structs = ", ".join(
        "named_struct(" + ", ".join(f"{sql_string(f)}, {t.format(c=c, n=sql_name(c))}" for f, t in fields) + ")"
        for c in names)
    return F.expr(f"inline(array({structs}))")


def null_token_census(notifications: DataFrame) -> DataFrame:
    """Per file and source column: how often each missing token (or a real null) occurs."""
    df = with_source_columns(notifications)
    structs = ", ".join(
        f"named_struct('column_name', {sql_string(c)}, 'token', "
        f"CASE WHEN {sql_name(c)} IS NULL THEN '<null>' WHEN {sql_name(c)} IN {TOKENS} THEN {sql_name(c)} END)"
        for c in SOURCE_COLUMNS)
    tokens = df.select("source_file", F.expr(f"inline(filter(array({structs}), x -> x.token IS NOT NULL))"))
    return tokens.groupBy("source_file", "column_name", "token").agg(F.count(F.lit(1)).alias("n"))


def date_quality_report(notifications: DataFrame) -> DataFrame:
    """Per file and date column: missing, unparseable and valid values."""
    df = with_source_columns(notifications)
    aggs = []
    for c in DATE_COLUMNS:
        gone = is_missing(c)
        valid = lenient_date(c).isNotNull()
        aggs += [F.count_if(gone).alias(f"{c}__m"), F.count_if(~gone & ~valid).alias(f"{c}__i"),
                 F.count_if(valid).alias(f"{c}__v")]
    wide = df.groupBy("source_file").agg(*aggs)
    return wide.select("source_file", _unpivot(DATE_COLUMNS, [
        ("column_name", "'{c}'"), ("n_missing", "`{c}__m`"), ("n_invalid", "`{c}__i`"), ("n_valid", "`{c}__v`")]))


def column_completeness(notifications: DataFrame) -> DataFrame:
    """Per file and source column: rows, rows with a value, and the share."""
    df = with_source_columns(notifications)
    wide = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.expr(f"count_if(NOT ({sql_name(c)} IS NULL OR {sql_name(c)} IN {TOKENS}))").alias(f"{c}__p")
          for c in SOURCE_COLUMNS],
    )
    return wide.select("source_file", _unpivot(SOURCE_COLUMNS, [
        ("column_name", "'{c}'"), ("n_rows", "n_rows"), ("n_present", "`{c}__p`"),
        ("share", "`{c}__p` / n_rows")]))


def duplicate_rows_report(notifications: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows (every column, nulls equal) and repeats.

    Texts are compared by a digest of the whole row, so that a row shuffles as
    a few bytes however wide it is.  Identical rows are pre-aggregated inside
    each task, so even a group of copies holding a third of the table shuffles
    as one row per task.
    """
    texts = {f.name for f in notifications.schema if f.dataType.simpleString() == "string"} - {"source_file"}
    others = [F.col(sql_name(c)) for c in notifications.columns if c not in texts and c != "source_file"]
    # JSON leaves nulls out and escapes everything else, so different rows never look alike.
    row = F.to_json(F.struct(*[F.col(sql_name(c)) for c in sorted(texts)]))
    digest = [F.unhex(F.sha2(row, 256)).alias("_row")] if texts else []
    per_row = notifications.groupBy("source_file", *others, *digest).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("source_file")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
    )


def code_format_audit(notifications: DataFrame) -> DataFrame:
    """Per file and role: municipality codes by format class."""
    roles = notifications.select(
        "source_file",
        F.inline(F.array(
            F.struct(F.lit("notifier").alias("role"), code_format_class("ID_MUNICIP").alias("class")),
            F.struct(F.lit("residence").alias("role"), code_format_class("ID_MN_RESI").alias("class")),
        )),
    )
    return roles.groupBy("source_file", "role", "class").agg(F.count(F.lit(1)).alias("n"))


def epi_week_class(c: str = "SEM_PRI"):
    """'missing', 'valid' (YYYY and week 01..53), 'short' (four characters) or 'other'."""
    col = F.col(c)
    return (
        F.when(is_missing(col), F.lit("missing"))
        .when(col.rlike(r"^[0-9]{4}(0[1-9]|[1-4][0-9]|5[0-3])\z"), F.lit("valid"))
        .when(F.length(col) == 4, F.lit("short"))
        .otherwise(F.lit("other"))
    )


def epi_week_validity(notifications: DataFrame) -> DataFrame:
    """Per file: onset-week texts that are missing, valid, four characters long or other."""
    return (
        notifications.groupBy("source_file", epi_week_class().alias("class"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def onset_week_consistency(notifications: DataFrame) -> DataFrame:
    """Per file: whether the supplied onset week matches the week of the onset date."""
    onset = lenient_date("DT_SIN_PRI")
    checked = notifications.where(onset.isNotNull() & F.col("SEM_PRI").rlike(r"^[0-9]{6}\z"))
    agree = F.col("SEM_PRI") == epi_week_of(onset)
    return (
        checked.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_checked"), F.count_if(agree).alias("n_agree"))
        .withColumn("n_disagree", F.col("n_checked") - F.col("n_agree"))
    )


def national_counts_by_state_year(notifications: DataFrame) -> DataFrame:
    """National rows per notifying state (missing as null) and notification year."""
    return (
        notifications.groupBy(clean_text("SG_UF_NOT").alias("sg_uf_not"), F.col("NU_ANO").alias("nu_ano"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_notifying_municipalities(notifications: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` notifying codes of each notification year (ties by code)."""
    counts = (
        notifications.where(~is_missing("ID_MUNICIP"))
        .groupBy(F.col("NU_ANO").alias("nu_ano"), F.col("ID_MUNICIP").alias("code"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = Window.partitionBy("nu_ano").orderBy(F.col("n").desc(), F.col("code").asc())
    return (
        counts.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= top)
        .select("nu_ano", F.col("rank").cast("int").alias("rank"), "code", "n")
    )


def file_snapshot_dates(notifications: DataFrame) -> DataFrame:
    """Per file: first and last onset, last entry, and rows with an entry date."""
    onset, entry = lenient_date("DT_SIN_PRI"), lenient_date("DT_DIGITA")
    return notifications.groupBy("source_file").agg(
        F.min(onset).alias("min_onset"), F.max(onset).alias("max_onset"),
        F.max(entry).alias("max_entry"), F.count(entry).alias("n_entry_dates"),
    )


# Expected-result SQL ----------------------------------------------------------

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NULL_TOKEN_CENSUS_SQL = "SELECT source_file, column_name, token, count(*) AS n FROM (\n" + _union([
    f"SELECT source_file, '{c}' AS column_name, CASE WHEN {c} IS NULL THEN '<null>' ELSE {c} END AS token "
    f"FROM notifications WHERE {c} IS NULL OR {c} IN {TOKENS_SQL}" for c in SOURCE_COLUMNS
]) + "\n) GROUP BY ALL"

DATE_QUALITY_REPORT_SQL = _union([
    f"SELECT source_file, '{c}' AS column_name, count(*) FILTER (WHERE {missing(c)}) AS n_missing, "
    f"count(*) FILTER (WHERE NOT {missing(c)} AND ({sql_date(c)}) IS NULL) AS n_invalid, "
    f"count(*) FILTER (WHERE ({sql_date(c)}) IS NOT NULL) AS n_valid FROM notifications GROUP BY 1"
    for c in DATE_COLUMNS
])

COLUMN_COMPLETENESS_SQL = _union([
    f"SELECT source_file, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE NOT {missing(c)}) AS n_present, "
    f"count(*) FILTER (WHERE NOT {missing(c)}) / count(*) AS share FROM notifications GROUP BY 1"
    for c in SOURCE_COLUMNS
])

DUPLICATE_ROWS_REPORT_SQL = """
WITH g AS (SELECT *, count(*) AS copies__ FROM notifications GROUP BY ALL)
SELECT source_file, CAST(sum(copies__) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(copies__) - count(*) AS BIGINT) AS n_repeated
FROM g GROUP BY source_file
"""


def _code_class_sql(c: str) -> str:
    stripped = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN {missing(c)} THEN 'missing' WHEN regexp_full_match({c}, '[0-9]{{6}}') THEN 'six_digits' "
            f"WHEN regexp_full_match({c}, '[0-9]{{7}}') THEN 'seven_digits' "
            f"WHEN regexp_full_match({stripped}, '[0-9]{{6,7}}') THEN 'padded' ELSE 'other' END")


CODE_FORMAT_AUDIT_SQL = f"""
SELECT source_file, role, class, count(*) AS n FROM (
  SELECT source_file, 'notifier' AS role, {_code_class_sql('ID_MUNICIP')} AS class FROM notifications
  UNION ALL
  SELECT source_file, 'residence', {_code_class_sql('ID_MN_RESI')} FROM notifications
) GROUP BY ALL
"""

EPI_WEEK_VALIDITY_SQL = f"""
SELECT source_file,
       CASE WHEN {missing('SEM_PRI')} THEN 'missing'
            WHEN regexp_full_match(SEM_PRI, '[0-9]{{4}}(0[1-9]|[1-4][0-9]|5[0-3])') THEN 'valid'
            WHEN length(SEM_PRI) = 4 THEN 'short' ELSE 'other' END AS class,
       count(*) AS n
FROM notifications GROUP BY ALL
"""

ONSET_WEEK_CONSISTENCY_SQL = f"""
WITH d AS (
  SELECT source_file, SEM_PRI, {sql_date('DT_SIN_PRI')} AS onset FROM notifications
), w AS (
  SELECT source_file, SEM_PRI, onset + CAST(3 - dayofweek(onset) AS INTEGER) AS wed FROM d
  WHERE onset IS NOT NULL AND regexp_full_match(SEM_PRI, '[0-9]{{6}}')
)
SELECT source_file, count(*) AS n_checked,
       count(*) FILTER (WHERE SEM_PRI = printf('%04d%02d', year(wed), (dayofyear(wed) - 1) // 7 + 1)) AS n_agree,
       count(*) FILTER (WHERE SEM_PRI <> printf('%04d%02d', year(wed), (dayofyear(wed) - 1) // 7 + 1)) AS n_disagree
FROM w GROUP BY 1
"""

NATIONAL_COUNTS_BY_STATE_YEAR_SQL = f"""
SELECT CASE WHEN SG_UF_NOT IN {TOKENS_SQL} THEN NULL ELSE SG_UF_NOT END AS sg_uf_not, NU_ANO AS nu_ano,
       count(*) AS n
FROM notifications GROUP BY ALL
"""

TOP_NOTIFYING_MUNICIPALITIES_SQL = f"""
SELECT nu_ano, CAST(rank AS INTEGER) AS rank, code, n FROM (
  SELECT nu_ano, code, n, row_number() OVER (PARTITION BY nu_ano ORDER BY n DESC, code) AS rank FROM (
    SELECT NU_ANO AS nu_ano, ID_MUNICIP AS code, count(*) AS n FROM notifications
    WHERE NOT {missing('ID_MUNICIP')} GROUP BY ALL))
WHERE rank <= 10
"""

FILE_SNAPSHOT_DATES_SQL = f"""
SELECT source_file, min({sql_date('DT_SIN_PRI')}) AS min_onset, max({sql_date('DT_SIN_PRI')}) AS max_onset,
       max({sql_date('DT_DIGITA')}) AS max_entry, count({sql_date('DT_DIGITA')}) AS n_entry_dates
FROM notifications GROUP BY 1
"""
