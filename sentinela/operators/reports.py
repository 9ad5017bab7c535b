"""Situation-report tables over the regional slice.

All of them group slice rows by small keys (member, epidemiological year
and week, codes), so partial aggregation collapses each task's rows before
the shuffle.  The nowcasts join the 201-row national curve, a table whose
size is fixed by the delay cap and which is therefore broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.dates import lenient_date
from sentinela.functions.text import sql_name, sql_string
from sentinela.operators.delay import curve_cells, curve_from_cells
from sentinela.operators.region import region_from_members, slice_rows
from sentinela.schema import COMORBIDITY_COLUMNS, LAB_COLUMNS, MATURITY_DAYS, MAX_DELAY, SYMPTOM_COLUMNS
from sentinela.sqlparts import SLICE_CTE_SQL, cohort_ctes
from sentinela.sqlparts import date as sql_date


def _slice(notifications: DataFrame, members: DataFrame) -> DataFrame:
    return slice_rows(notifications, region_from_members(members))


def _count() -> Column:
    return F.count(F.lit(1)).alias("n")


def weekly_counts(sliced: DataFrame, role: str = "residence") -> DataFrame:
    """Slice rows per member of ``role`` and epidemiological week (non-null year)."""
    cod, nome = (("residence_cod6", "MUN_RESI_NOME") if role == "residence"
                 else ("notifier_cod6", "MUN_NOTIF_NOME"))
    return (
        sliced.where(F.col(cod).isNotNull() & F.col("ANO_EPI").isNotNull())
        .groupBy(F.col(cod).alias("cod6"), F.col("ANO_EPI").alias("ano_epi"), F.col("SE").alias("se"))
        .agg(F.first(nome).alias("nome"), _count())
        .select("cod6", "nome", "ano_epi", "se", "n")
    )


def weekly_counts_by_residence(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Slice rows per member of residence and epidemiological week."""
    return weekly_counts(_slice(notifications, members), "residence")


def weekly_counts_by_notifier(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Slice rows per notifying member and epidemiological week."""
    return weekly_counts(_slice(notifications, members), "notifier")


def incidence_per_100k(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Cases per 100,000 residents per member of residence and epidemiological year."""
    region = region_from_members(members)
    sliced = slice_rows(notifications, region)
    cases = (
        sliced.where(F.col("residence_cod6").isNotNull() & F.col("ANO_EPI").isNotNull())
        .groupBy(F.col("residence_cod6").alias("cod6"), F.col("ANO_EPI").alias("ano_epi"))
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    return (
        cases.join(region.lookup("cod6", "nome", "populacao"), "cod6")
        .select("cod6", "ano_epi", "nome", "populacao", "cases",
                F.try_divide(F.col("cases") * 100000, F.col("populacao")).cast("double").alias("incidence"))
    )


def _national_curve(notifications: DataFrame, maturity: int, max_delay: int) -> DataFrame:
    """The 201-row national curve with its snapshot as a date column ``snap``.

    Its rows carry the snapshot, so joining regional counts to them needs no
    separate snapshot query over the national table.
    """
    curve = curve_from_cells(curve_cells(notifications, max_delay), None, maturity, max_delay)
    return F.broadcast(curve.select("dias", "f", F.col("snapshot").cast("date").alias("snap")))


def nowcast_daily_onsets(notifications: DataFrame, members: DataFrame, maturity: int = MATURITY_DAYS,
                         max_delay: int = MAX_DELAY) -> DataFrame:
    """Regional cases per recent onset day, scaled up by the share not yet entered.

    Onset-day counts (at most one row per calendar day) meet the 201 broadcast
    curve rows where the onset's age equals ``dias``, which keeps exactly the
    onsets within the delay cap of the snapshot.
    """
    curve = _national_curve(notifications, maturity, max_delay)
    daily = (
        _slice(notifications, members)
        .select(lenient_date("DT_SIN_PRI").alias("onset"))
        .where(F.col("onset").isNotNull())
        .groupBy("onset").agg(F.count(F.lit(1)).alias("observed"))
    )
    joined = daily.join(curve, F.datediff(curve["snap"], daily["onset"]) == curve["dias"])
    return joined.select(
        "onset", "observed", F.col("dias").cast("int").alias("age"), "f",
        F.when(F.col("f") != 0, F.col("observed") / F.col("f")).alias("nowcast"))


def _nowcast_weekly(notifications: DataFrame, members: DataFrame, keys: Sequence[Column],
                    maturity: int, max_delay: int) -> DataFrame:
    curve = _national_curve(notifications, maturity, max_delay)
    per_day = (
        _slice(notifications, members)
        .select(*keys, F.col("ANO_EPI").alias("ano_epi"), F.col("SE").alias("se"),
                lenient_date("DT_SIN_PRI").alias("onset"))
        .where(F.col("ano_epi").isNotNull() & F.col("onset").isNotNull())
    )
    group = [c for c in per_day.columns if c != "onset"]
    per_day = per_day.groupBy(*group, "onset").agg(F.count(F.lit(1)).alias("observed"))
    age = F.least(F.datediff(curve["snap"], per_day["onset"]), F.lit(max_delay))
    weighted = per_day.join(curve, age == curve["dias"])
    weight = F.when(F.col("f") != 0, F.col("observed") / F.col("f"))
    return weighted.groupBy(*group).agg(
        F.sum("observed").cast("bigint").alias("observed"),
        F.when(F.count_if(weight.isNull()) > 0, F.lit(None)).otherwise(F.sum(weight)).cast("double").alias("nowcast"),
    )


def nowcast_weekly_region(notifications: DataFrame, members: DataFrame, maturity: int = MATURITY_DAYS,
                          max_delay: int = MAX_DELAY) -> DataFrame:
    """Regional cases per onset week, each weighted by 1 / F(age), age capped at the delay cap.

    Counts per (week, onset day) meet the broadcast curve row of their capped
    age; onsets after the snapshot have a negative age and meet none.
    """
    return _nowcast_weekly(notifications, members, [], maturity, max_delay)


def nowcast_weekly_by_residence(notifications: DataFrame, members: DataFrame, maturity: int = MATURITY_DAYS,
                                max_delay: int = MAX_DELAY) -> DataFrame:
    """The weekly nowcast per member of residence (slice rows whose residence is a member)."""
    nowcast = _nowcast_weekly(
        notifications, members,
        [F.col("residence_cod6").alias("cod6"), F.col("MUN_RESI_NOME").alias("nome")], maturity, max_delay)
    return nowcast.where(F.col("cod6").isNotNull())


def reporting_triangle(notifications: DataFrame, members: DataFrame, max_delay: int = MAX_DELAY) -> DataFrame:
    """Slice rows per onset week and whole weeks of entry delay."""
    delay = F.datediff(lenient_date("DT_DIGITA"), lenient_date("DT_SIN_PRI"))
    return (
        _slice(notifications, members)
        .select(F.col("ANO_EPI").alias("ano_epi"), F.col("SE").alias("se"), delay.alias("delay"))
        .where(F.col("ano_epi").isNotNull() & F.col("delay").between(0, max_delay))
        .groupBy("ano_epi", "se", F.floor(F.col("delay") / 7).cast("int").alias("delay_week"))
        .agg(_count())
    )


def residence_notifier_flows(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Slice rows notified away from home, per (notifier, residence) code pair."""
    return (
        _slice(notifications, members)
        .where((F.col("FORA_DO_MUN") == "1") & F.col("ID_MUNICIP").isNotNull() & F.col("ID_MN_RESI").isNotNull())
        .groupBy(
            F.col("ID_MUNICIP").alias("notifier"),
            F.col("ID_MN_RESI").alias("residence"),
            F.col("notifier_cod6").isNotNull().alias("notifier_member"),
            F.col("residence_cod6").isNotNull().alias("residence_member"),
        )
        .agg(_count())
    )


def classification_breakdown(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Slice rows per epidemiological year and final classification, nulls grouped."""
    return (
        _slice(notifications, members)
        .groupBy(F.col("ANO_EPI").alias("ano_epi"), F.col("CLASSI_FIN").alias("classi_fin"))
        .agg(_count())
    )


def epi_year_reassignment(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Slice rows per (notification year, epidemiological year)."""
    return (
        _slice(notifications, members)
        .groupBy(F.col("NU_ANO").alias("nu_ano"), F.col("ANO_EPI").alias("ano_epi"))
        .agg(_count())
    )


def _prevalence(sliced: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    aggs = []
    for c in columns:
        n = sql_name(c)
        aggs.append(F.expr(f"count_if({n} = '1')").alias(f"{c}__yes"))
        aggs.append(F.expr(f"count_if({n} IN ('1', '2'))").alias(f"{c}__answered"))
    per_year = sliced.where(F.col("ANO_EPI").isNotNull()).groupBy(F.col("ANO_EPI").alias("ano_epi")).agg(*aggs)
    structs = ", ".join(
        f"named_struct({sql_string(label)}, {sql_string(c)}, 'n_yes', `{c}__yes`, 'n_answered', `{c}__answered`)"
        for c in columns)
    long = per_year.select("ano_epi", F.expr(f"inline(array({structs}))"))
    return long.withColumn("share", F.try_divide(F.col("n_yes"), F.col("n_answered")).cast("double"))


def symptom_prevalence(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Share answering yes for each of the ten symptoms, per epidemiological year."""
    return _prevalence(_slice(notifications, members), SYMPTOM_COLUMNS, "symptom")


def comorbidity_prevalence(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Share answering yes for each of the seven comorbidities, per epidemiological year."""
    return _prevalence(_slice(notifications, members), COMORBIDITY_COLUMNS, "comorbidity")


def lab_result_summary(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Slice rows per laboratory test and recorded result (null for missing)."""
    tests = _slice(notifications, members).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("test"), F.col(c).alias("result")) for c in LAB_COLUMNS
    ])))
    return tests.groupBy("test", "result").agg(_count())


def member_activity(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Per member and epidemiological year: rows notified there, resident there, and both."""
    sliced = _slice(notifications, members).where(F.col("ANO_EPI").isNotNull())
    n, r = F.col("notifier_cod6"), F.col("residence_cod6")
    same = n.isNotNull() & r.isNotNull() & (n == r)
    roles = sliced.select(
        F.col("ANO_EPI").alias("ano_epi"),
        F.inline(F.array(
            F.struct(n.alias("cod6"), F.col("MUN_NOTIF_NOME").alias("nome"),
                     F.lit(1).alias("notified"), F.when(same, 1).otherwise(0).alias("resident")),
            F.struct(F.when(~same, r).alias("cod6"), F.col("MUN_RESI_NOME").alias("nome"),
                     F.lit(0).alias("notified"), F.lit(1).alias("resident")),
        )),
    ).where(F.col("cod6").isNotNull())
    return roles.groupBy("cod6", "ano_epi").agg(
        F.first("nome").alias("nome"),
        F.sum("notified").cast("bigint").alias("n_notified"),
        F.sum("resident").cast("bigint").alias("n_resident"),
        F.sum(F.col("notified") * F.col("resident")).cast("bigint").alias("n_both"),
    )


def outcome_breakdown(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Per epidemiological year: cases, confirmed, discarded, hospitalised and deaths."""
    return (
        _slice(notifications, members)
        .where(F.col("ANO_EPI").isNotNull())
        .groupBy(F.col("ANO_EPI").alias("ano_epi"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("CLASSI_FIN") == "13").alias("n_confirmed"),
            F.count_if(F.col("CLASSI_FIN") == "5").alias("n_discarded"),
            F.count_if(F.col("HOSPITALIZ") == "1").alias("n_hospitalised"),
            F.count_if(F.col("EVOLUCAO") == "2").alias("n_deaths"),
        )
    )


def age_band(coded_age: Column | str) -> Column:
    """Ten-year band of a coded age: unit digit then value; 4 = years, 1-3 = under a year."""
    c = F.col(coded_age) if isinstance(coded_age, str) else coded_age
    well_formed = F.coalesce(c.rlike(r"^[0-9]{4}\z"), F.lit(False))
    unit = F.substring(c, 1, 1)
    years = F.when(unit == "4", F.substring(c, 2, 3).cast("int")).when(unit.isin("1", "2", "3"), F.lit(0))
    decade = F.floor(years / 10).cast("int")
    band = F.when(years >= 80, F.lit("80+")).otherwise(
        F.format_string("%d-%d", decade * 10, decade * 10 + 9))
    return F.when(well_formed & years.isNotNull(), band).otherwise(F.lit("unknown"))


def age_sex_profile(notifications: DataFrame, members: DataFrame) -> DataFrame:
    """Slice rows per epidemiological year, sex and ten-year age band."""
    return (
        _slice(notifications, members)
        .where(F.col("ANO_EPI").isNotNull())
        .groupBy(F.col("ANO_EPI").alias("ano_epi"), F.col("CS_SEXO").alias("cs_sexo"),
                 age_band("NU_IDADE_N").alias("age_band"))
        .agg(_count())
    )


# Expected-result SQL ----------------------------------------------------------

def _weekly_sql(cod: str, nome: str) -> str:
    return f"""
WITH {SLICE_CTE_SQL}
SELECT {cod} AS cod6, any_value({nome}) AS nome, ANO_EPI AS ano_epi, SE AS se, count(*) AS n
FROM s WHERE {cod} IS NOT NULL AND ANO_EPI IS NOT NULL GROUP BY {cod}, ANO_EPI, SE
"""


WEEKLY_COUNTS_BY_RESIDENCE_SQL = _weekly_sql("residence_cod6", "MUN_RESI_NOME")
WEEKLY_COUNTS_BY_NOTIFIER_SQL = _weekly_sql("notifier_cod6", "MUN_NOTIF_NOME")

INCIDENCE_PER_100K_SQL = f"""
WITH {SLICE_CTE_SQL}
SELECT m.cod6, ANO_EPI AS ano_epi, m.nome, m.populacao, count(*) AS cases,
       count(*) * 100000.0 / m.populacao AS incidence
FROM s JOIN region_members m ON s.residence_cod6 = m.cod6
WHERE ANO_EPI IS NOT NULL GROUP BY m.cod6, ANO_EPI, m.nome, m.populacao
"""

_CURVE_CTE = f"""{cohort_ctes()},
nb AS (SELECT count(*) AS n_base FROM cohort),
curve AS (SELECT CAST(range AS INTEGER) AS dias,
                 CAST((SELECT count(*) FROM cohort WHERE delay <= range) AS DOUBLE) / (SELECT n_base FROM nb) AS f
          FROM range(0, 201))"""

NOWCAST_DAILY_ONSETS_SQL = f"""
WITH {SLICE_CTE_SQL}, {_CURVE_CTE},
daily AS (
  SELECT {sql_date('DT_SIN_PRI')} AS onset, count(*) AS observed FROM s GROUP BY 1
)
SELECT onset, observed, CAST(snap_day - onset AS INTEGER) AS age, f,
       CASE WHEN f <> 0 THEN observed / f END AS nowcast
FROM daily CROSS JOIN snap LEFT JOIN curve ON curve.dias = snap_day - onset
WHERE onset BETWEEN snap_day - 200 AND snap_day
"""

NOWCAST_WEEKLY_REGION_SQL = f"""
WITH {SLICE_CTE_SQL}, {_CURVE_CTE},
rows_ AS (
  SELECT ANO_EPI AS ano_epi, SE AS se, least(snap_day - {sql_date('DT_SIN_PRI')}, 200) AS age
  FROM s CROSS JOIN snap WHERE ANO_EPI IS NOT NULL AND {sql_date('DT_SIN_PRI')} <= snap_day
)
SELECT ano_epi, se, count(*) AS observed,
       CASE WHEN count(*) FILTER (WHERE f IS NULL OR f = 0) > 0 THEN NULL
            ELSE sum(1.0 / f) END AS nowcast
FROM rows_ LEFT JOIN curve ON curve.dias = rows_.age GROUP BY ano_epi, se
"""

REPORTING_TRIANGLE_SQL = f"""
WITH {SLICE_CTE_SQL},
d AS (SELECT ANO_EPI, SE, {sql_date('DT_DIGITA')} - {sql_date('DT_SIN_PRI')} AS delay FROM s)
SELECT ANO_EPI AS ano_epi, SE AS se, CAST(floor(delay / 7) AS INTEGER) AS delay_week, count(*) AS n
FROM d WHERE ANO_EPI IS NOT NULL AND delay BETWEEN 0 AND 200 GROUP BY ALL
"""

RESIDENCE_NOTIFIER_FLOWS_SQL = f"""
WITH {SLICE_CTE_SQL}
SELECT ID_MUNICIP AS notifier, ID_MN_RESI AS residence,
       notifier_cod6 IS NOT NULL AS notifier_member, residence_cod6 IS NOT NULL AS residence_member,
       count(*) AS n
FROM s WHERE FORA_DO_MUN = '1' AND ID_MUNICIP IS NOT NULL AND ID_MN_RESI IS NOT NULL GROUP BY ALL
"""

CLASSIFICATION_BREAKDOWN_SQL = f"""
WITH {SLICE_CTE_SQL}
SELECT ANO_EPI AS ano_epi, CLASSI_FIN AS classi_fin, count(*) AS n FROM s GROUP BY ALL
"""

EPI_YEAR_REASSIGNMENT_SQL = f"""
WITH {SLICE_CTE_SQL}
SELECT NU_ANO AS nu_ano, ANO_EPI AS ano_epi, count(*) AS n FROM s GROUP BY ALL
"""


def _prevalence_sql(columns: Sequence[str], label: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT ANO_EPI AS ano_epi, '{c}' AS {label}, count(*) FILTER (WHERE {c} = '1') AS n_yes, "
        f"count(*) FILTER (WHERE {c} IN ('1', '2')) AS n_answered FROM s WHERE ANO_EPI IS NOT NULL GROUP BY 1"
        for c in columns)
    return f"""
WITH {SLICE_CTE_SQL}, p AS ({parts})
SELECT ano_epi, {label}, n_yes, n_answered,
       CASE WHEN n_answered > 0 THEN n_yes / n_answered END AS share FROM p
"""


SYMPTOM_PREVALENCE_SQL = _prevalence_sql(SYMPTOM_COLUMNS, "symptom")
COMORBIDITY_PREVALENCE_SQL = _prevalence_sql(COMORBIDITY_COLUMNS, "comorbidity")

LAB_RESULT_SUMMARY_SQL = f"""
WITH {SLICE_CTE_SQL}, t AS ({" UNION ALL ".join(f"SELECT '{c}' AS test, {c} AS result FROM s" for c in LAB_COLUMNS)})
SELECT test, result, count(*) AS n FROM t GROUP BY ALL
"""

MEMBER_ACTIVITY_SQL = f"""
WITH {SLICE_CTE_SQL}
SELECT m.cod6, ANO_EPI AS ano_epi, m.nome,
       count(*) FILTER (WHERE s.ID_MUNICIP = m.cod6) AS n_notified,
       count(*) FILTER (WHERE s.ID_MN_RESI = m.cod6) AS n_resident,
       count(*) FILTER (WHERE s.ID_MUNICIP = m.cod6 AND s.ID_MN_RESI = m.cod6) AS n_both
FROM s JOIN region_members m ON s.ID_MUNICIP = m.cod6 OR s.ID_MN_RESI = m.cod6
WHERE ANO_EPI IS NOT NULL GROUP BY m.cod6, ANO_EPI, m.nome
"""

OUTCOME_BREAKDOWN_SQL = f"""
WITH {SLICE_CTE_SQL}
SELECT ANO_EPI AS ano_epi, count(*) AS n,
       count(*) FILTER (WHERE CLASSI_FIN = '13') AS n_confirmed,
       count(*) FILTER (WHERE CLASSI_FIN = '5') AS n_discarded,
       count(*) FILTER (WHERE HOSPITALIZ = '1') AS n_hospitalised,
       count(*) FILTER (WHERE EVOLUCAO = '2') AS n_deaths
FROM s WHERE ANO_EPI IS NOT NULL GROUP BY 1
"""

AGE_SEX_PROFILE_SQL = f"""
WITH {SLICE_CTE_SQL},
a AS (
  SELECT ANO_EPI, CS_SEXO,
         CASE WHEN regexp_full_match(NU_IDADE_N, '[0-9]{{4}}') AND substr(NU_IDADE_N, 1, 1) = '4'
                THEN CAST(substr(NU_IDADE_N, 2, 3) AS INTEGER)
              WHEN regexp_full_match(NU_IDADE_N, '[0-9]{{4}}') AND substr(NU_IDADE_N, 1, 1) IN ('1', '2', '3')
                THEN 0 END AS years
  FROM s WHERE ANO_EPI IS NOT NULL
)
SELECT ANO_EPI AS ano_epi, CS_SEXO AS cs_sexo,
       CASE WHEN years IS NULL THEN 'unknown' WHEN years >= 80 THEN '80+'
            ELSE printf('%d-%d', (years // 10) * 10, (years // 10) * 10 + 9) END AS age_band,
       count(*) AS n
FROM a GROUP BY ALL
"""


def endemic_channel(notifications: DataFrame, members: DataFrame, min_years: int = 3) -> DataFrame:
    """Weekly regional cases against the quartiles of the same week in earlier years.

    The endemic channel of surveillance reports: for every epidemiological
    year and week (four-digit year, week 01..53) the slice count ``n`` is set
    against the quartiles (linear interpolation) of that week's counts in all
    earlier years present in the slice, zero-filled for years without a case
    that week.  Only weeks that exist count: week 53 only in years with 53
    Wednesdays, and no week that begins after the data snapshot (the latest
    entry date).  ``zone`` is 'epidemic' above the third quartile, 'alert' above
    the median, 'safety' above the first quartile and 'success' otherwise;
    null with fewer than ``min_years`` earlier years.

    The year and week sets are bounded (at most 53 weeks, four-digit years),
    so the grid is built from one row of two arrays rather than a cross join,
    and each week's history is a window over at most one row per year.
    """
    valid = (F.col("ANO_EPI").rlike(r"^[0-9]{4}\z")
             & F.col("SE").rlike(r"^(0[1-9]|[1-4][0-9]|5[0-3])\z"))
    weekly = (
        _slice(notifications, members).where(valid)
        .groupBy(F.col("ANO_EPI").alias("ano_epi"), F.col("SE").alias("se"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = (
        weekly.agg(F.collect_set("ano_epi").alias("_years"), F.collect_set("se").alias("_weeks"))
        .select(F.explode("_years").alias("ano_epi"), "_weeks")
        .select("ano_epi", F.explode("_weeks").alias("se"))
    )
    new_year = F.make_date(F.col("ano_epi").cast("int"), F.lit(1), F.lit(1))
    first_wednesday = F.date_add(new_year, F.pmod(F.lit(4) - F.dayofweek(new_year), F.lit(7)))
    wednesday = F.date_add(first_wednesday, 7 * (F.col("se").cast("int") - 1))
    snapshot = notifications.agg(F.max(lenient_date("DT_DIGITA")).alias("_snapshot"))
    # One row: a bounded broadcast.
    begun = (grid.where(F.year(wednesday) == F.col("ano_epi").cast("int"))
             .join(F.broadcast(snapshot), F.date_sub(wednesday, 3) <= F.col("_snapshot")).drop("_snapshot"))
    dense = begun.join(weekly, ["ano_epi", "se"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    earlier = Window.partitionBy("se").orderBy("ano_epi").rowsBetween(Window.unboundedPreceding, -1)
    with_history = dense.select(
        "ano_epi", "se", "n",
        F.count(F.lit(1)).over(earlier).alias("n_years"),
        F.percentile(F.col("n"), [0.25, 0.5, 0.75]).over(earlier).alias("_q"),
    )
    q1, median, q3 = (F.col("_q")[i] for i in range(3))
    zone = (F.when(F.col("n_years") < min_years, F.lit(None).cast("string"))
            .when(F.col("n") > q3, "epidemic").when(F.col("n") > median, "alert")
            .when(F.col("n") > q1, "safety").otherwise("success"))
    return with_history.select(
        "ano_epi", "se", "n", F.col("n_years").cast("int").alias("n_years"),
        F.when(F.col("n_years") > 0, q1).alias("q1"), F.when(F.col("n_years") > 0, median).alias("median"),
        F.when(F.col("n_years") > 0, q3).alias("q3"), zone.alias("zone"))


ENDEMIC_CHANNEL_SQL = f"""
WITH {SLICE_CTE_SQL},
weekly AS (
  SELECT ANO_EPI AS ano_epi, SE AS se, count(*) AS n FROM s
  WHERE regexp_full_match(ANO_EPI, '[0-9]{{4}}') AND regexp_full_match(SE, '0[1-9]|[1-4][0-9]|5[0-3]')
  GROUP BY ALL
),
snap AS (SELECT max({sql_date('DT_DIGITA')}) AS day FROM notifications),
jan AS (SELECT DISTINCT ano_epi, make_date(CAST(ano_epi AS INTEGER), 1, 1) AS first FROM weekly),
grid AS (
  SELECT ano_epi, se
  FROM (SELECT ano_epi, se, first + CAST((10 - dayofweek(first)) % 7 + 7 * (CAST(se AS INTEGER) - 1) AS INTEGER) AS wed
        FROM jan, (SELECT DISTINCT se FROM weekly)), snap
  WHERE year(wed) = CAST(ano_epi AS INTEGER) AND wed - 3 <= snap.day
),
dense AS (SELECT grid.ano_epi, grid.se, coalesce(weekly.n, 0) AS n FROM grid LEFT JOIN weekly USING (ano_epi, se)),
hist AS (
  SELECT ano_epi, se, n,
         count(*) OVER w AS n_years,
         quantile_cont(n, 0.25) OVER w AS q1,
         quantile_cont(n, 0.5) OVER w AS median,
         quantile_cont(n, 0.75) OVER w AS q3
  FROM dense
  WINDOW w AS (PARTITION BY se ORDER BY ano_epi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT ano_epi, se, CAST(n AS BIGINT) AS n, CAST(n_years AS INTEGER) AS n_years, q1, median, q3,
       CASE WHEN n_years < 3 THEN NULL WHEN n > q3 THEN 'epidemic' WHEN n > median THEN 'alert'
            WHEN n > q1 THEN 'safety' ELSE 'success' END AS zone
FROM hist
"""


NOWCAST_WEEKLY_BY_RESIDENCE_SQL = f"""
WITH {SLICE_CTE_SQL}, {_CURVE_CTE},
rows_ AS (
  SELECT residence_cod6 AS cod6, MUN_RESI_NOME AS nome, ANO_EPI AS ano_epi, SE AS se,
         least(snap_day - {sql_date('DT_SIN_PRI')}, 200) AS age
  FROM s CROSS JOIN snap
  WHERE residence_cod6 IS NOT NULL AND ANO_EPI IS NOT NULL AND {sql_date('DT_SIN_PRI')} <= snap_day
)
SELECT cod6, nome, ano_epi, se, count(*) AS observed,
       CASE WHEN count(*) FILTER (WHERE f IS NULL OR f = 0) > 0 THEN NULL ELSE sum(1.0 / f) END AS nowcast
FROM rows_ LEFT JOIN curve ON curve.dias = rows_.age GROUP BY cod6, nome, ano_epi, se
"""
