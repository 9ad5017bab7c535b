"""Audits of the regional selection: per-file funnels, modal years and members.

Every audit pre-aggregates before it joins or shuffles: slice rows are
counted per (file, value) first, so a file holding a third of all rows
still reduces to a handful of rows per task before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.codes import lenient_key
from sentinela.functions.text import clean_text
from sentinela.operators.region import Region, region_from_members, slice_rows
from sentinela.sqlparts import SLICE_CTE_SQL, TOKENS_SQL
from sentinela.sqlparts import clean as sql_clean


def flag_members(df: DataFrame, region: Region, flags: dict[str, Column]) -> DataFrame:
    """Add one boolean column per entry: whether the expression is a member code.

    A small region tests against its code list inside the scan stage; a large
    one joins its codes (and adaptive execution splits hot codes).
    """
    if region.small:
        return df.withColumns({name: region.is_member(expr) for name, expr in flags.items()})
    out = df
    for name, expr in flags.items():
        codes = region.members.select(F.col("cod6").alias(f"_{name}_cod"))
        out = (
            out.withColumn(f"_{name}_key", expr)
            .join(codes, F.col(f"_{name}_key") == F.col(f"_{name}_cod"), "left")
            .withColumn(name, F.col(f"_{name}_cod").isNotNull())
            .drop(f"_{name}_key", f"_{name}_cod")
        )
    return out


def _slice(notifications: DataFrame, members: DataFrame) -> DataFrame:
    return slice_rows(notifications, region_from_members(members))


def _modal(n: str, year: str = "NU_ANO") -> Column:
    """The most frequent non-null year of a group, ties to the smallest: the least (-count, year)."""
    return F.min(F.when(F.col(year).isNotNull(), F.struct((-F.col(n)).alias("n"), F.col(year).alias("year"))))


def file_modal_year_of(sliced: DataFrame) -> DataFrame:
    """Per file with slice rows: n_slice and the most frequent NU_ANO (ties to the smallest)."""
    per_year = sliced.groupBy("source_file", "NU_ANO").agg(F.count(F.lit(1)).alias("n"))
    return per_year.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("n_slice"), _modal("n").getField("year").alias("modal_year"))


def file_modal_year(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Per file with slice rows: their count and most frequent notification year."""
    return file_modal_year_of(_slice(notifications, members))


def year_mismatch_of(sliced: DataFrame) -> DataFrame:
    """Per file with a modal year: slice rows whose ANO_EPI is null or differs from it."""
    per_years = sliced.groupBy("source_file", "NU_ANO", "ANO_EPI").agg(F.count(F.lit(1)).alias("n"))
    # A file has few different years, so its windows are small.
    found = (
        per_years.withColumn("_year_n", F.sum("n").over(Window.partitionBy("source_file", "NU_ANO")))
        .withColumn("modal_year", _modal("_year_n").over(Window.partitionBy("source_file")).getField("year"))
        .where(F.col("modal_year").isNotNull())
    )
    differs = F.col("ANO_EPI").isNull() | (F.col("ANO_EPI") != F.col("modal_year"))
    return found.groupBy("source_file", "modal_year").agg(
        F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("bigint").alias("mismatches"))


def year_mismatch(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Per file: slice rows whose onset year differs from the modal notification year."""
    return year_mismatch_of(_slice(notifications, members))


def file_funnel(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """National and regional rows of every source file, in one pass."""
    region = region_from_members(members)
    flagged = flag_members(
        notifications.select("source_file", clean_text("ID_MUNICIP").alias("n"), clean_text("ID_MN_RESI").alias("r")),
        region, {"_nm": F.col("n"), "_rm": F.col("r")})
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("national_rows"),
        F.count_if(F.col("_nm") | F.col("_rm")).alias("regional_rows"),
    )


def region_share_by_year(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Per notification year: national rows, regional rows and their share."""
    region = region_from_members(members)
    flagged = flag_members(
        notifications.select("NU_ANO", clean_text("ID_MUNICIP").alias("n"), clean_text("ID_MN_RESI").alias("r")),
        region, {"_nm": F.col("n"), "_rm": F.col("r")})
    counts = flagged.groupBy(F.col("NU_ANO").alias("nu_ano")).agg(
        F.count(F.lit(1)).alias("national_rows"),
        F.count_if(F.col("_nm") | F.col("_rm")).alias("regional_rows"),
    )
    return counts.withColumn("share", F.col("regional_rows") / F.col("national_rows"))


def _member_codes_seen(notifications: DataFrame, region: Region) -> DataFrame:
    codes = notifications.select(F.explode(F.array("ID_MUNICIP", "ID_MN_RESI")).alias("code"))
    if region.small:
        codes = codes.where(region.is_member(F.col("code")))
    return codes.where(F.col("code").isNotNull()).distinct()


def silent_members(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Members whose code appears in neither role of any notification row."""
    region = region_from_members(members)
    seen = _member_codes_seen(notifications, region)
    return (
        region.members.join(seen, region.members["cod6"] == seen["code"], "left_anti")
        .select("cod6", "nome", "uf")
    )


def codes_present(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct non-missing codes of both roles among slice rows, with membership."""
    region = region_from_members(members)
    sliced = slice_rows(notifications, region)
    codes = (
        sliced.select(F.explode(F.array("ID_MUNICIP", "ID_MN_RESI")).alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    return flag_members(codes, region, {"in_region": F.col("code")}).select("code", "in_region")


def cases_by_epi_year_of(sliced: DataFrame) -> DataFrame:
    """Slice rows per non-null epidemiological year."""
    return (
        sliced.where(F.col("ANO_EPI").isNotNull())
        .groupBy(F.col("ANO_EPI").alias("ano_epi"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cases_by_epi_year(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Slice rows per epidemiological year of onset (null years left out)."""
    return cases_by_epi_year_of(_slice(notifications, members))


def slice_size_of(sliced: DataFrame) -> DataFrame:
    """Slice size and status ('empty' stops a run)."""
    return sliced.agg(F.count(F.lit(1)).alias("slice_rows")).withColumn(
        "status", F.when(F.col("slice_rows") == 0, F.lit("empty")).otherwise(F.lit("ok")))


def slice_size(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Size of the combined slice, and whether a run may write it."""
    return slice_size_of(_slice(notifications, members))


def region_dimension_audit(members: DataFrame) -> DataFrame:
    """One row per problem of a region dimension; none for a clean one."""
    cod6, cod7 = F.col("cod6"), F.col("cod7")
    good_cod6 = F.coalesce(cod6.rlike(r"^[0-9]{6}\z"), F.lit(False))
    good_cod7 = F.coalesce(cod7.rlike(r"^[0-9]{7}\z") & (F.substring(cod7, 1, 6) == cod6), F.lit(False))
    any_null = F.lit(False)
    for c in members.columns:
        any_null = any_null | F.col(c).isNull()
    dup = (
        members.where(cod6.isNotNull()).groupBy("cod6").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select("cod6", F.lit("duplicate_cod6").alias("kind"))
    )
    problems = members.select(
        "cod6",
        F.explode(F.array_compact(F.array(
            F.when(~good_cod6, F.lit("bad_cod6")),
            F.when(~good_cod7, F.lit("cod7_mismatch")),
            F.when(any_null, F.lit("missing_value")),
        ))).alias("kind"),
    )
    return problems.unionByName(dup).distinct()


def membership_rule_diff(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Codes that the lenient rule accepts and the exact rule rejects, per file and role."""
    region = region_from_members(members)
    roles = notifications.select(
        "source_file",
        F.inline(F.array(
            F.struct(F.lit("notifier").alias("role"), F.col("ID_MUNICIP").alias("code")),
            F.struct(F.lit("residence").alias("role"), F.col("ID_MN_RESI").alias("code")),
        )),
    )
    keyed = roles.withColumn("member_cod6", lenient_key("code"))
    flagged = flag_members(keyed, region, {"_exact": clean_text("code"), "_lenient": F.col("member_cod6")})
    return (
        flagged.where(F.col("_lenient") & ~F.col("_exact"))
        .groupBy("source_file", "role", "code", "member_cod6")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Expected-result SQL ----------------------------------------------------------

FILE_MODAL_YEAR_SQL = f"""
WITH {SLICE_CTE_SQL},
per_year AS (SELECT source_file, NU_ANO, count(*) AS n FROM s GROUP BY ALL),
modal AS (
  SELECT source_file, NU_ANO AS modal_year FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, NU_ANO) AS r
    FROM per_year WHERE NU_ANO IS NOT NULL) WHERE r = 1
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS n_slice, any_value(modal_year) AS modal_year
FROM per_year LEFT JOIN modal USING (source_file) GROUP BY source_file
"""

YEAR_MISMATCH_SQL = f"""
WITH {SLICE_CTE_SQL},
per_year AS (SELECT source_file, NU_ANO, count(*) AS n FROM s GROUP BY ALL),
modal AS (
  SELECT source_file, NU_ANO AS modal_year FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, NU_ANO) AS r
    FROM per_year WHERE NU_ANO IS NOT NULL) WHERE r = 1
)
SELECT s.source_file, modal_year,
       CAST(count(*) FILTER (WHERE ANO_EPI IS NULL OR ANO_EPI <> modal_year) AS BIGINT) AS mismatches
FROM s JOIN modal ON s.source_file = modal.source_file
GROUP BY s.source_file, modal_year
"""

FILE_FUNNEL_SQL = f"""
WITH {SLICE_CTE_SQL},
nat AS (SELECT source_file, count(*) AS national_rows FROM notifications GROUP BY 1),
reg AS (SELECT source_file, count(*) AS regional_rows FROM s GROUP BY 1)
SELECT source_file, CAST(national_rows AS BIGINT) AS national_rows,
       CAST(coalesce(regional_rows, 0) AS BIGINT) AS regional_rows
FROM nat LEFT JOIN reg USING (source_file)
"""

REGION_SHARE_BY_YEAR_SQL = f"""
WITH {SLICE_CTE_SQL},
nat AS (SELECT NU_ANO AS nu_ano, count(*) AS national_rows FROM notifications GROUP BY 1),
reg AS (SELECT n.NU_ANO AS nu_ano, count(*) AS regional_rows
        FROM notifications n
        WHERE {sql_clean('n.ID_MUNICIP')} IN (SELECT cod6 FROM region_members)
           OR {sql_clean('n.ID_MN_RESI')} IN (SELECT cod6 FROM region_members)
        GROUP BY 1)
SELECT nu_ano, CAST(national_rows AS BIGINT) AS national_rows,
       CAST(coalesce(regional_rows, 0) AS BIGINT) AS regional_rows,
       coalesce(regional_rows, 0) / national_rows AS share
FROM nat LEFT JOIN reg USING (nu_ano)
"""

SILENT_MEMBERS_SQL = """
SELECT cod6, nome, uf FROM region_members m
WHERE NOT EXISTS (SELECT 1 FROM notifications n WHERE n.ID_MUNICIP = m.cod6 OR n.ID_MN_RESI = m.cod6)
"""

CODES_PRESENT_SQL = f"""
WITH {SLICE_CTE_SQL},
codes AS (SELECT ID_MUNICIP AS code FROM s UNION SELECT ID_MN_RESI FROM s)
SELECT code, code IN (SELECT cod6 FROM region_members) AS in_region FROM codes WHERE code IS NOT NULL
"""

CASES_BY_EPI_YEAR_SQL = f"""
WITH {SLICE_CTE_SQL}
SELECT ANO_EPI AS ano_epi, count(*) AS n FROM s WHERE ANO_EPI IS NOT NULL GROUP BY 1
"""

SLICE_SIZE_SQL = f"""
WITH {SLICE_CTE_SQL}
SELECT count(*) AS slice_rows, CASE WHEN count(*) = 0 THEN 'empty' ELSE 'ok' END AS status FROM s
"""

REGION_DIMENSION_AUDIT_SQL = """
SELECT DISTINCT cod6, kind FROM (
  SELECT cod6, 'duplicate_cod6' AS kind FROM region_members WHERE cod6 IS NOT NULL
    GROUP BY cod6 HAVING count(*) > 1
  UNION ALL
  SELECT cod6, 'bad_cod6' FROM region_members WHERE NOT coalesce(regexp_full_match(cod6, '[0-9]{6}'), FALSE)
  UNION ALL
  SELECT cod6, 'cod7_mismatch' FROM region_members
    WHERE NOT coalesce(regexp_full_match(cod7, '[0-9]{7}') AND substr(cod7, 1, 6) = cod6, FALSE)
  UNION ALL
  SELECT cod6, 'missing_value' FROM region_members
    WHERE cod6 IS NULL OR cod7 IS NULL OR nome IS NULL OR uf IS NULL OR populacao IS NULL OR fonte IS NULL
)
"""

MEMBERSHIP_RULE_DIFF_SQL = f"""
WITH roles AS (
  SELECT source_file, 'notifier' AS role, ID_MUNICIP AS code FROM notifications
  UNION ALL
  SELECT source_file, 'residence', ID_MN_RESI FROM notifications
), keyed AS (
  SELECT *, CASE WHEN code IS NULL OR code IN {TOKENS_SQL} THEN NULL
                 ELSE substr(regexp_replace(code, '^\\s+|\\s+$', '', 'g'), 1, 6) END AS member_cod6
  FROM roles
)
SELECT source_file, role, code, member_cod6, count(*) AS n FROM keyed
WHERE member_cod6 IN (SELECT cod6 FROM region_members)
  AND NOT coalesce(code IN (SELECT cod6 FROM region_members), FALSE)
GROUP BY ALL
"""
