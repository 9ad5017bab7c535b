"""How far the nowcasts can be trusted: a range for each week, and a test of them on the past.

A nowcast divides the cases known so far by F(age), the share of cases that the
national delay curve expects to be entered by now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.dates import lenient_date
from sentinela.operators.delay import curve_cells, dense_curve, national_delay_curve
from sentinela.operators.region import regional_slice
from sentinela.schema import MATURITY_DAYS, MAX_DELAY
from sentinela.sqlparts import SLICE_CTE_SQL, cohort_ctes
from sentinela.sqlparts import date as sql_date

#: Standard errors on either side of a nowcast that hold 95% of a normal distribution.
Z95 = 1.96
#: The first month end that a nowcast is tested on; earlier ones have too few years behind them.
FIRST_MONTH_END = "2021-12-31"


def nowcast_weekly_interval(notifications: DataFrame, members: DataFrame, maturity: int = MATURITY_DAYS,
                            max_delay: int = MAX_DELAY) -> DataFrame:
    """Regional cases per onset week as the weekly nowcast estimates them, with a 95% range.

    Two errors add up.  The delay curve is an estimate from ``n_base`` cases, and
    all cases of a week share it, so their errors go together: ``se_curve`` sums
    the covariance of every ordered pair of cases, f(p) (1 - f(q)) / (n_base f(p)^2 f(q)^2)
    for ages p <= q.  And it is chance which cases are entered so far: ``se_entry``.

    The covariance splits into a factor for the younger and one for the older
    case.  So a week's cases are counted by age, at most ``max_delay`` + 1
    numbers, and one walk through them with a running sum replaces the pairs.
    All errors are null where the nowcast is: a case of an age by which no
    mature case was entered.
    """
    curve = national_delay_curve(notifications, maturity, max_delay)
    per_day = (
        regional_slice(notifications, members)
        .select(F.col("ANO_EPI").alias("ano_epi"), F.col("SE").alias("se"), lenient_date("DT_SIN_PRI").alias("onset"))
        .where(F.col("ano_epi").isNotNull() & F.col("onset").isNotNull())
        .groupBy("ano_epi", "se", "onset").agg(F.count(F.lit(1)).alias("n"))
    )
    age = F.least(F.datediff(curve["snapshot"].cast("date"), per_day["onset"]), F.lit(max_delay))
    # At most max_delay + 1 rows: the whole curve.
    aged = (per_day.join(F.broadcast(curve), age == curve["dias"])
            .groupBy("ano_epi", "se", "dias").agg(F.sum("n").alias("n"), F.max("f").alias("f"), F.max("n_base").alias("n_base")))
    weight = F.try_divide(F.col("n"), F.col("f"))
    spread = F.try_divide(F.col("n") * (1 - F.col("f")), F.col("f") * F.col("f"))
    weeks = aged.groupBy("ano_epi", "se").agg(
        F.sum("n").cast("bigint").alias("observed"),
        F.when(F.count_if(F.col("f") == 0) == 0, F.sum(weight)).alias("nowcast"),
        F.sum(spread).alias("entry"),
        F.max("n_base").alias("n_base"),
        F.sort_array(F.collect_list(F.struct("dias", weight.alias("weight"), spread.alias("spread")))).alias("ages"),
    )

    def add(total: Column, x: Column) -> Column:
        # Pairs with each younger case count twice, as (p, q) and as (q, p).
        return F.struct((total["younger"] + x["weight"]).alias("younger"),
                        (total["pairs"] + x["spread"] * (2 * total["younger"] + x["weight"])).alias("pairs"))

    pairs = F.aggregate("ages", F.struct(F.lit(0.0).alias("younger"), F.lit(0.0).alias("pairs")), add)["pairs"]
    known = F.col("nowcast").isNotNull()
    errors = weeks.select(
        "ano_epi", "se", "observed", "nowcast",
        F.when(known, F.sqrt(pairs / F.col("n_base"))).alias("se_curve"),
        F.when(known, F.sqrt("entry")).alias("se_entry"))
    half = Z95 * F.sqrt(F.col("se_curve") * F.col("se_curve") + F.col("se_entry") * F.col("se_entry"))
    return errors.select("*", F.when(known, F.greatest(F.col("observed").cast("double"), F.col("nowcast") - half)).alias("low"),
                         (F.col("nowcast") + half).alias("high"))


def month_ends(first: Column, last: Column) -> Column:
    """The last days of all months from the one of ``first`` on that are not after ``last``, as an array."""
    starts = F.sequence(F.trunc(first, "month"), F.trunc(F.greatest(first, last), "month"), F.expr("interval 1 month"))
    return F.filter(F.transform(starts, F.last_day), lambda d: d <= last)


def curves_at_month_ends(notifications: DataFrame, first: str = FIRST_MONTH_END, maturity: int = MATURITY_DAYS,
                         max_delay: int = MAX_DELAY) -> DataFrame:
    """(as_of, dias, f): the delay curve as it could have been computed on every month end from ``first`` on.

    Only month ends at least ``max_delay`` days before the snapshot are kept.
    A case belongs to the curves of all month ends from the first on which it is
    both entered and mature.  So each case is counted once, under that month end
    and its delay; these counts, at most months x delays, are summed up for
    every later month end.  The notifications are read once for all curves.
    ``f`` is null where no case was mature.
    """
    start = F.lit(first).cast("date")
    joined = F.greatest(F.date_add("onset", F.greatest(F.col("delay"), F.lit(maturity))), start)
    counts = curve_cells(notifications, max_delay).groupBy(F.last_day(joined).alias("joined"), "delay").agg(
        F.sum("n").alias("n"), F.max("max_entry").alias("max_entry"))
    packed = counts.agg(F.collect_list(F.struct("joined", "delay", "n")).alias("counts"), F.max("max_entry").alias("snapshot"))
    # A count of 0 keeps month ends without a mature case.
    none = F.struct(start.alias("joined"), F.lit(None).cast("int").alias("delay"), F.lit(0).cast("bigint").alias("n"))
    ends = packed.select(F.explode(month_ends(start, F.date_sub("snapshot", max_delay))).alias("as_of"),
                         F.array_append("counts", none).alias("counts"))
    hist = (ends.select("as_of", F.explode(F.filter("counts", lambda c: c["joined"] <= F.col("as_of"))).alias("c"))
            .groupBy("as_of", F.col("c.delay").alias("delay")).agg(F.sum("c.n").alias("n")))
    return dense_curve(hist, ["as_of"], max_delay).select("as_of", "dias", "f")


def nowcast_backtest(notifications: DataFrame, members: DataFrame, first: str = FIRST_MONTH_END,
                     maturity: int = MATURITY_DAYS, max_delay: int = MAX_DELAY) -> DataFrame:
    """What the nowcast would have said at past month ends, beside the cases that were finally entered.

    One row per month end ``as_of`` and ``weeks_ago`` of onset, over regional cases
    with a delay of at most ``max_delay`` days: ``n_known`` of ``n_final`` cases were
    entered by then, and ``nowcast`` is their estimate from the curve of that day.
    It is 0 if no case was known, and null if a known one has an age by which
    that curve expects none.
    """
    curves = curves_at_month_ends(notifications, first, maturity, max_delay)
    cases = (regional_slice(notifications, members)
             .select(lenient_date("DT_SIN_PRI").alias("onset"), lenient_date("DT_DIGITA").alias("entry"))
             .where(F.datediff("entry", "onset").between(0, max_delay))
             .groupBy("onset", "entry").agg(F.count(F.lit(1)).alias("n")))
    from_day = F.greatest("onset", F.lit(first).cast("date"))
    seen = cases.select("onset", "entry", "n", F.explode(month_ends(from_day, F.date_add("onset", max_delay))).alias("as_of"))
    seen = seen.withColumn("dias", F.datediff("as_of", "onset")).withColumn("known", F.col("entry") <= F.col("as_of"))
    share = F.when(F.col("known"), F.when(F.col("f") > 0, F.col("n") / F.col("f")))
    # A row for each month end and delay, so the curves are small whatever the number of notifications.
    return (seen.join(F.broadcast(curves), ["as_of", "dias"])
            .groupBy("as_of", F.floor(F.col("dias") / 7).cast("int").alias("weeks_ago"))
            .agg(F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).cast("bigint").alias("n_known"),
                 F.when(F.count_if(F.col("known") & share.isNull()) == 0, F.coalesce(F.sum(share), F.lit(0.0))).alias("nowcast"),
                 F.sum("n").cast("bigint").alias("n_final")))


# Expected-result SQL: the range of every week, from all pairs of its cases.
NOWCAST_WEEKLY_INTERVAL_SQL = f"""
WITH {SLICE_CTE_SQL}, {cohort_ctes()},
nb AS (SELECT count(*) AS n_base FROM cohort),
curve AS (SELECT CAST(range AS INTEGER) AS dias, n_base,
                 CAST((SELECT count(*) FROM cohort WHERE delay <= range) AS DOUBLE) / n_base AS f
          FROM range(0, 201), nb),
r AS (
  SELECT ANO_EPI AS ano_epi, SE AS se, row_number() OVER () AS id, c.dias AS age, c.f, c.n_base
  FROM s CROSS JOIN snap JOIN curve c ON c.dias = least(snap_day - {sql_date('DT_SIN_PRI')}, 200)
  WHERE ANO_EPI IS NOT NULL AND {sql_date('DT_SIN_PRI')} <= snap_day
),
w AS (
  SELECT ano_epi, se, count(*) AS observed, min(f) > 0 AS ok,
         CASE WHEN min(f) > 0 THEN sum(1 / f) END AS nowcast,
         CASE WHEN min(f) > 0 THEN sqrt(sum((1 - f) / (f * f))) END AS se_entry
  FROM r GROUP BY ALL
),
c AS (
  SELECT a.ano_epi, a.se,
         sqrt(sum(CASE WHEN a.age <= b.age THEN a.f * (1 - b.f) ELSE b.f * (1 - a.f) END
                  / (a.n_base * a.f * a.f * b.f * b.f))) AS se_curve
  FROM r a JOIN r b ON a.ano_epi = b.ano_epi AND a.se IS NOT DISTINCT FROM b.se
  WHERE a.f > 0 AND b.f > 0 GROUP BY ALL
),
e AS (SELECT w.*, CASE WHEN ok THEN se_curve END AS se_curve
      FROM w LEFT JOIN c ON w.ano_epi = c.ano_epi AND w.se IS NOT DISTINCT FROM c.se)
SELECT ano_epi, se, observed, nowcast, se_curve, se_entry,
       CASE WHEN ok THEN greatest(observed, nowcast - 1.96 * sqrt(se_curve ** 2 + se_entry ** 2)) END AS low,
       nowcast + 1.96 * sqrt(se_curve ** 2 + se_entry ** 2) AS high
FROM e
"""

# Expected-result SQL: each month end's own cohort, counted from the rows entered by then.
NOWCAST_BACKTEST_SQL = f"""
WITH {SLICE_CTE_SQL},
p AS (SELECT {sql_date('DT_SIN_PRI')} AS onset, {sql_date('DT_DIGITA')} AS entry FROM notifications),
m AS (SELECT last_day(CAST(range AS DATE)) AS as_of FROM range(DATE '2021-12-01', DATE '2100-01-01', INTERVAL 1 MONTH)
      WHERE last_day(CAST(range AS DATE)) <= (SELECT max(entry) FROM p) - 200),
cohort AS (
  SELECT as_of, entry - onset AS delay FROM p JOIN m ON entry <= as_of AND as_of - onset >= 120
  WHERE entry - onset BETWEEN 0 AND 200
),
f AS (
  SELECT as_of, CAST(d.range AS INTEGER) AS dias, count(*) FILTER (WHERE delay <= d.range) / CAST(count(*) AS DOUBLE) AS f
  FROM cohort, range(0, 201) d GROUP BY ALL
),
k AS (
  SELECT as_of, as_of - onset AS age, entry <= as_of AS known
  FROM (SELECT {sql_date('DT_SIN_PRI')} AS onset, {sql_date('DT_DIGITA')} AS entry FROM s)
  JOIN m ON as_of - onset BETWEEN 0 AND 200 WHERE entry - onset BETWEEN 0 AND 200
)
SELECT k.as_of, CAST(age // 7 AS INTEGER) AS weeks_ago, count(*) FILTER (WHERE known) AS n_known,
       CASE WHEN count(*) FILTER (WHERE known AND coalesce(f, 0) = 0) > 0 THEN NULL
            ELSE coalesce(sum(1 / f) FILTER (WHERE known), 0) END AS nowcast,
       count(*) AS n_final
FROM k LEFT JOIN f ON f.as_of = k.as_of AND f.dias = k.age
GROUP BY ALL
"""
