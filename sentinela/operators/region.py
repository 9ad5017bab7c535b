"""The region: a caller-supplied dimension of member municipalities.

The dimension is checked once: its six-digit codes must be unique, so that
name lookups can never multiply notification rows, and its size decides the
plan.  A dimension of at most ``max_broadcast_rows`` members (default
10,000; a country has a few thousand municipalities) is broadcast to every
task and its codes become an ``IN`` filter that runs inside the scan stage,
so selecting regional rows never shuffles the national table.  A larger
dimension falls back to shuffle joins, where adaptive execution splits the
hot municipalities.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.codes import lenient_key
from sentinela.functions.text import clean_text
from sentinela.functions.weeks import epi_week, epi_year
from sentinela.schema import SLICE_COLUMNS, SOURCE_COLUMNS
from sentinela.sources.tables import with_source_columns
from sentinela.sqlparts import CLEAN_COLUMNS_SQL, SLICE_CTE_SQL, SLICE_LIST_SQL, SOURCE_LIST_SQL

DEFAULT_MAX_BROADCAST_ROWS = 10_000


@dataclass(frozen=True)
class Region:
    """A checked region dimension.

    ``members`` holds cod6, nome, uf and populacao; ``codes`` is the list of
    member codes when the dimension is small enough to ship to every task,
    else None.
    """

    members: DataFrame
    codes: tuple[str, ...] | None

    @property
    def small(self) -> bool:
        return self.codes is not None

    def lookup(self, *cols: Column | str) -> DataFrame:
        """A projection of the dimension, broadcast when it is small."""
        projected = self.members.select(*cols)
        return F.broadcast(projected) if self.small else projected

    def is_member(self, code: Column) -> Column:
        """Exact membership of a code column (null never matches).

        Only usable on a small region; large regions join instead.
        """
        if not self.small:
            raise ValueError("membership by value list needs a small region")
        return F.coalesce(code.isin(*self.codes), F.lit(False))


def region_from_members(members: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> Region:
    """Check a region dimension and decide how it is joined.

    At most ``max_broadcast_rows + 1`` codes reach the driver: enough to
    prove the dimension small, or to find that it is not.  A code may occur
    once; null codes match nothing and may repeat.
    """
    cols = [F.col("cod6"), F.col("nome"), F.col("uf")]
    cols.append(F.col("populacao").cast("bigint") if "populacao" in members.columns
                else F.lit(None).cast("bigint").alias("populacao"))
    dim = members.select(*cols)
    probe = [r[0] for r in dim.select("cod6").limit(max_broadcast_rows + 1).collect()]
    if len(probe) <= max_broadcast_rows:
        codes = tuple(c for c in probe if c is not None)
        if len(set(codes)) != len(codes):
            raise ValueError("region dimension repeats a cod6; lookups would multiply rows")
        return Region(dim, codes)
    stats = dim.agg(F.count("cod6").alias("n"), F.count_distinct("cod6").alias("d")).first()
    if stats["n"] != stats["d"]:
        raise ValueError("region dimension repeats a cod6; lookups would multiply rows")
    return Region(dim, None)


def cleaned_sources(notifications: DataFrame, keep: tuple[str, ...] = ("source_file",)) -> list[Column]:
    """The 43 source columns with missing tokens nulled, plus ``keep`` as is."""
    present = [F.col(k) for k in keep if k in notifications.columns]
    return present + [clean_text(c).alias(c) for c in SOURCE_COLUMNS]


def slice_rows(
    notifications: DataFrame,
    region: Region,
    lenient: bool = False,
    keep: tuple[str, ...] = ("source_file",),
) -> DataFrame:
    """Notifications reported in or resident in a member, enriched.

    Returns the slice columns plus ``keep`` and two helper columns,
    ``notifier_cod6`` and ``residence_cod6``: the member code each role
    matched, or null.  Exact rule: a code matches when its text equals a
    member code.  Lenient rule: the code's white-space-stripped first six
    characters match.  A row matching in both roles appears once; repeated
    rows stay repeated.
    """
    df = with_source_columns(notifications)
    if region.small and not lenient:
        df = df.where(region.is_member(F.col("ID_MUNICIP")) | region.is_member(F.col("ID_MN_RESI")))
    df = df.select(*cleaned_sources(df, keep))
    if lenient:
        nkey, rkey = lenient_key("ID_MUNICIP"), lenient_key("ID_MN_RESI")
    else:
        nkey, rkey = F.col("ID_MUNICIP"), F.col("ID_MN_RESI")
    notifier = region.lookup(F.col("cod6").alias("notifier_cod6"), F.col("nome").alias("MUN_NOTIF_NOME"))
    residence = region.lookup(
        F.col("cod6").alias("residence_cod6"),
        F.col("nome").alias("MUN_RESI_NOME"),
        F.col("uf").alias("MUN_RESI_UF"),
    )
    joined = (
        df.withColumns({"_nkey": nkey, "_rkey": rkey})
        .join(notifier, F.col("_nkey") == F.col("notifier_cod6"), "left")
        .join(residence, F.col("_rkey") == F.col("residence_cod6"), "left")
        .where(F.col("notifier_cod6").isNotNull() | F.col("residence_cod6").isNotNull())
    )
    same_place = F.col("_nkey").isNotNull() & F.col("_rkey").isNotNull() & (F.col("_nkey") == F.col("_rkey"))
    enriched = joined.withColumns({
        "ANO_EPI": epi_year("SEM_PRI"),
        "SE": epi_week("SEM_PRI"),
        "FORA_DO_MUN": F.when(same_place, F.lit("0")).otherwise(F.lit("1")),
    })
    kept = [k for k in keep if k in enriched.columns]
    return enriched.select(*kept, *SLICE_COLUMNS, "notifier_cod6", "residence_cod6")


def regional_slice(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """The regional slice: 43 source columns and six derived ones, exact rule."""
    return slice_rows(notifications, region_from_members(members)).select(*SLICE_COLUMNS)


def regional_slice_lenient(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """The regional slice under the lenient rule (padded and seven-digit codes match)."""
    return slice_rows(notifications, region_from_members(members), lenient=True).select(*SLICE_COLUMNS)


def slice_order(df: DataFrame) -> DataFrame:
    """Sort by epidemiological year then week, as text, nulls last."""
    return df.orderBy(F.col("ANO_EPI").asc_nulls_last(), F.col("SE").asc_nulls_last())


# Expected-result SQL: the exact-rule slice.
REGIONAL_SLICE_SQL = f"WITH {SLICE_CTE_SQL} SELECT {SLICE_LIST_SQL} FROM s"

# Expected-result SQL: the lenient-rule slice; keys are stripped codes cut to six characters.
REGIONAL_SLICE_LENIENT_SQL = f"""
WITH cleaned AS (
  SELECT source_file, {CLEAN_COLUMNS_SQL} FROM notifications
), keyed AS (
  SELECT cleaned.*,
         substr(regexp_replace(ID_MUNICIP, '^\\s+|\\s+$', '', 'g'), 1, 6) AS nkey,
         substr(regexp_replace(ID_MN_RESI, '^\\s+|\\s+$', '', 'g'), 1, 6) AS rkey
  FROM cleaned
)
SELECT {SOURCE_LIST_SQL},
       substr(SEM_PRI, 1, 4) AS ANO_EPI, substr(SEM_PRI, 5, 2) AS SE,
       mn.nome AS MUN_NOTIF_NOME, mr.nome AS MUN_RESI_NOME, mr.uf AS MUN_RESI_UF,
       CASE WHEN nkey IS NOT NULL AND rkey IS NOT NULL AND nkey = rkey THEN '0' ELSE '1' END AS FORA_DO_MUN
FROM keyed
LEFT JOIN region_members mn ON keyed.nkey = mn.cod6
LEFT JOIN region_members mr ON keyed.rkey = mr.cod6
WHERE mn.cod6 IS NOT NULL OR mr.cod6 IS NOT NULL
"""
