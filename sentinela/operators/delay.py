"""Reporting-delay curve F(d): the share of mature cases entered within d days of onset.

Plan.  One scan of the notification table reduces every row to a *cell*:
(group keys, onset day, delay in days) when the delay is usable, or one
catch-all cell otherwise, each with a row count and the latest entry date.
Partial aggregation runs before the shuffle, so the shuffled data is
bounded by calendar days x 201 delays x groups, whatever the row count or
skew.  The snapshot (latest entry date over all rows, before any filter)
is the one-row aggregate of the same cells, broadcast back onto them; both
sides share the cell exchange, so the table is scanned once.  The cohort
and histogram then run on at most a few hundred thousand cells, and each
group's 201-row curve is read from its packed histogram (at most 202
entries) without a join or a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.dates import lenient_date
from sentinela.functions.text import clean_text
from sentinela.functions.weeks import epi_year
from sentinela.schema import MATURITY_DAYS, MAX_DELAY
from sentinela.sqlparts import cohort_ctes, curve_sql
from sentinela.sqlparts import clean as sql_clean
from sentinela.sqlparts import date as sql_date

CURVE_COLUMNS = ("dias", "f", "n_base", "snapshot")


def delay_pairs(notifications: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Onset and entry dates of every notification row, plus ``keep``."""
    return notifications.select(
        *keep,
        lenient_date("DT_SIN_PRI").alias("onset"),
        lenient_date("DT_DIGITA").alias("entry"),
    )


def delay_cells(pairs: DataFrame, group_cols: Sequence[str] = (), max_delay: int = MAX_DELAY) -> DataFrame:
    """Count rows per (groups, complete, onset, delay) cell.

    ``complete`` says both dates exist; ``onset`` and ``delay`` are set only
    when 0 <= delay <= ``max_delay``.  ``max_entry`` is the latest entry date
    of the cell, so the snapshot can be taken over all rows from the cells.
    """
    delay = F.datediff("entry", "onset")
    complete = F.col("onset").isNotNull() & F.col("entry").isNotNull()
    in_bounds = complete & delay.between(0, max_delay)
    return pairs.groupBy(
        *group_cols,
        complete.alias("complete"),
        F.when(in_bounds, F.col("onset")).alias("onset"),
        F.when(in_bounds, delay).alias("delay"),
    ).agg(F.count(F.lit(1)).alias("n"), F.max("entry").alias("max_entry"))


def snapshot_of(cells: DataFrame) -> Column:
    """Latest entry date over all rows, as a scalar subquery column."""
    return cells.agg(F.max("max_entry")).scalar()


def with_snapshot(cells: DataFrame) -> DataFrame:
    """The cells plus ``_snapshot``, the latest entry date over all of them.

    The snapshot is the one-row global aggregate of the same cells, joined
    back by broadcast: both sides share the cells' exchange, so the input is
    scanned once, and the broadcast side is a single row by construction.
    """
    # Both sides read n and max_entry (a row count is never negative), so column
    # pruning leaves the two cell aggregations identical and their exchange is reused.
    snap = cells.agg(F.when(F.sum("n") >= 0, F.max("max_entry")).alias("_snapshot"))
    return cells.withColumn("_key", F.lit(0)).join(
        F.broadcast(snap.withColumn("_key", F.lit(0))), "_key").drop("_key")


def delay_histogram_of(cells: DataFrame, snapshot: Column | None = None, group_cols: Sequence[str] = (),
                       maturity: int = MATURITY_DAYS, keep: Column | None = None) -> DataFrame:
    """Mature rows per (groups, delay), with the snapshot as ``_snapshot``; non-mature cells count zero.

    ``snapshot`` defaults to the latest entry date over all cells; ``keep``
    restricts which cells count.  Both are applied inside the sum rather than
    as filters, so the optimizer cannot push them below the cell aggregation,
    where they would run once per input row and stop the snapshot branch from
    sharing that aggregation.
    """
    cells = with_snapshot(cells) if snapshot is None else cells.withColumn("_snapshot", snapshot)
    # A cell inside the delay bounds always has an entry date; testing it keeps
    # max_entry in this branch's cell aggregation (see with_snapshot).
    mature = (F.col("delay").isNotNull() & F.col("max_entry").isNotNull()
              & (F.datediff(F.col("_snapshot"), F.col("onset")) >= maturity))
    if keep is not None:
        mature = mature & keep
    return cells.groupBy(*group_cols, "delay").agg(
        F.sum(F.when(mature, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("n"),
        F.max("_snapshot").alias("_snapshot"))


def dense_curve(hist: DataFrame, group_cols: Sequence[str] = (), max_delay: int = MAX_DELAY) -> DataFrame:
    """One row per (group, dias) for dias 0..max_delay with n, cum, n_base and f.

    Each group's histogram has at most ``max_delay`` + 2 entries (one per
    delay and the out-of-bounds cell), so it is packed into one array per
    group and every dias is read from it directly: no join and no window.
    Without groups there is always one group, so an empty cohort yields 201
    rows with n_base 0 and a null f.
    """
    carried = [F.max("_snapshot").alias("_snapshot")] if "_snapshot" in hist.columns else []
    packed = hist.groupBy(*group_cols).agg(F.collect_list(F.struct("delay", "n")).alias("_h"), *carried)
    zero = F.lit(0).cast("bigint")

    def total(keep) -> Column:
        return F.aggregate(F.filter("_h", keep), zero, lambda acc, x: acc + x["n"])

    extra = ["_snapshot"] if carried else []
    grid = packed.select(*group_cols, "_h", *extra, F.explode(F.sequence(F.lit(0), F.lit(max_delay))).alias("dias"))
    dias = F.col("dias")
    return grid.select(
        *group_cols, *extra,
        dias.cast("int").alias("dias"),
        total(lambda x: x["delay"] == dias).alias("n"),
        total(lambda x: x["delay"] <= dias).alias("cum"),
        total(lambda x: x["delay"].isNotNull()).alias("n_base"),
    ).withColumn("f", F.try_divide(F.col("cum"), F.col("n_base")))


def require_cohort(curve: DataFrame, message: str = "no mature case: the delay curve has no cohort") -> DataFrame:
    """Fail at execution when the cohort is empty, whichever columns are read."""
    return curve.where(F.when(F.col("n_base") == 0, F.raise_error(F.lit(message)).cast("boolean")).otherwise(True))


def curve_cells(notifications: DataFrame, max_delay: int = MAX_DELAY) -> DataFrame:
    """Histogram cells of all national rows."""
    return delay_cells(delay_pairs(notifications), max_delay=max_delay)


def curve_from_cells(cells: DataFrame, snapshot: Column | None = None, maturity: int = MATURITY_DAYS,
                     max_delay: int = MAX_DELAY, require: bool = True) -> DataFrame:
    """The national curve (dias, f, n_base, snapshot) from cells.

    ``snapshot`` defaults to the latest entry date over all cells.  With
    ``require`` an empty cohort fails the query; without it the curve has
    n_base 0 and null shares.
    """
    hist = delay_histogram_of(cells, snapshot, maturity=maturity)
    curve = dense_curve(hist, max_delay=max_delay)
    if require:
        curve = require_cohort(curve)
    return curve.select(
        "dias", "f", "n_base", F.date_format("_snapshot", "yyyy-MM-dd").alias("snapshot"))


def national_delay_curve(notifications: DataFrame, maturity: int = MATURITY_DAYS,
                         max_delay: int = MAX_DELAY, snapshot: str | None = None) -> DataFrame:
    """F(d) for d = 0..max_delay over all national rows.

    The snapshot defaults to the latest entry date in the data; pass
    ``snapshot`` (yyyy-MM-dd) to fix it.  Execution fails when no case is
    mature.
    """
    cells = curve_cells(notifications, max_delay)
    snap = F.lit(snapshot).cast("date") if snapshot else None
    return curve_from_cells(cells, snap, maturity, max_delay)


def delay_curve_as_of(notifications: DataFrame, as_of: str = "2025-12-31",
                      maturity: int = MATURITY_DAYS, max_delay: int = MAX_DELAY) -> DataFrame:
    """The curve as it could have been computed on ``as_of``.

    Only rows entered on or before ``as_of`` are used, and ``as_of`` is the
    snapshot, which makes the curve reproducible for back-testing.
    """
    day = F.lit(as_of).cast("date")
    pairs = delay_pairs(notifications).where(F.col("entry") <= day)
    cells = delay_cells(pairs, max_delay=max_delay)
    return curve_from_cells(cells, day, maturity, max_delay)


def delay_histogram(notifications: DataFrame, maturity: int = MATURITY_DAYS,
                    max_delay: int = MAX_DELAY) -> DataFrame:
    """Mature national cases per exact delay, 201 rows, zeros included."""
    cells = curve_cells(notifications, max_delay)
    hist = delay_histogram_of(cells, maturity=maturity)
    return dense_curve(hist, max_delay=max_delay).select("dias", "n")


def cohort_size(notifications: DataFrame, maturity: int = MATURITY_DAYS, max_delay: int = MAX_DELAY,
                small: int = 1000) -> DataFrame:
    """Rows surviving each cohort filter, and whether the cohort is usable."""
    cells = with_snapshot(curve_cells(notifications, max_delay))
    mature = (F.col("delay").isNotNull() & F.col("max_entry").isNotNull()
              & (F.datediff(F.col("_snapshot"), F.col("onset")) >= maturity))

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n")).otherwise(0)), F.lit(0)).cast("bigint")

    sizes = cells.agg(
        total(F.col("complete")).alias("n_complete"),
        total(F.col("delay").isNotNull()).alias("n_in_bounds"),
        total(mature).alias("n_mature"),
    )
    return sizes.withColumn(
        "status",
        F.when(F.col("n_mature") == 0, F.lit("empty"))
        .when(F.col("n_mature") < small, F.lit("small"))
        .otherwise(F.lit("ok")),
    )


def snapshot_date(notifications: DataFrame) -> DataFrame:
    """Latest valid entry date over all rows, and how many rows have one."""
    entry = lenient_date("DT_DIGITA")
    return notifications.agg(F.max(entry).alias("snapshot"), F.count(entry).alias("n_entry_dates"))


def delay_checkpoints(curve: DataFrame, days: Sequence[int] = (7, 14, 21, 28, 42)) -> DataFrame:
    """100 * F(d) at the given days, unrounded."""
    return curve.where(F.col("dias").isin(*days)).select("dias", (F.col("f") * 100).alias("pct"))


def delay_quantiles(notifications: DataFrame, maturity: int = MATURITY_DAYS,
                    max_delay: int = MAX_DELAY) -> DataFrame:
    """Median, 90th and 95th percentile delays (smallest d with F(d) >= q) and the mean."""
    cells = curve_cells(notifications, max_delay)
    hist = delay_histogram_of(cells, maturity=maturity)
    curve = require_cohort(dense_curve(hist, max_delay=max_delay))

    def first_day(q: float) -> Column:
        return F.min(F.when(F.col("f") >= q, F.col("dias")))

    return curve.agg(
        first_day(0.5).alias("median_delay"),
        first_day(0.9).alias("p90_delay"),
        first_day(0.95).alias("p95_delay"),
        F.try_divide(F.sum(F.col("dias") * F.col("n")), F.max("n_base")).cast("double").alias("mean_delay"),
        F.max("n_base").alias("n_base"),
    )


def grouped_delay_curve(notifications: DataFrame, group: Column, name: str,
                        maturity: int = MATURITY_DAYS, max_delay: int = MAX_DELAY) -> DataFrame:
    """One curve per non-null value of ``group``, under the national snapshot.

    The snapshot is taken over every row (whatever its group), so all curves
    share one snapshot day.  Groups whose cohort is empty have no rows.
    """
    pairs = delay_pairs(notifications, keep=[group.alias(name)])
    cells = delay_cells(pairs, group_cols=[name], max_delay=max_delay)
    hist = delay_histogram_of(cells, None, [name], maturity, keep=F.col(name).isNotNull())
    curve = dense_curve(hist, [name], max_delay)
    return curve.where(F.col("n_base") > 0).select(name, "dias", "f", "n_base")


def truncation_corrected_curve(notifications: DataFrame, maturity: int = MATURITY_DAYS,
                               max_delay: int = MAX_DELAY) -> DataFrame:
    """The national curve beside one corrected for cases too young to show their longest delays.

    A case can only show a delay up to its age, so cases younger than
    ``max_delay`` days pull the plain curve towards short delays.  The
    product-limit estimate for right-truncated data goes backwards in time:
    of the cases ``at_risk`` for a delay s (delay at most s, age at least s) the
    share with exactly that delay is compared only with cases that could
    show it, and f(d) is the product of the complements over s > d.

    ``at_risk(s)`` is the number of delays up to s less the number of ages under
    s, so two histograms of at most ``max_delay`` + 1 numbers are all that is kept
    of the notifications.  Execution fails when no case is mature.
    """
    cells = with_snapshot(curve_cells(notifications, max_delay))
    age = F.datediff("_snapshot", "onset")
    mature = F.col("delay").isNotNull() & F.col("max_entry").isNotNull() & (age >= maturity)
    counted = cells.groupBy("delay", F.least(age, F.lit(max_delay)).alias("age")).agg(
        F.sum(F.when(mature, F.col("n")).otherwise(0)).alias("n"), F.max("_snapshot").alias("_snapshot"))
    packed = counted.agg(F.collect_list(F.struct("delay", "age", "n")).alias("counts"), F.max("_snapshot").alias("_snapshot"),
                         F.sum("n").alias("n_base"))
    days = F.sequence(F.lit(0), F.lit(max_delay))

    def cases(keep) -> Column:
        return F.aggregate(F.filter("counts", keep), F.lit(0).cast("bigint"), lambda total, c: total + c["n"])

    steps = F.transform(days, lambda s: F.struct(
        s.alias("s"), cases(lambda c: c["delay"] == s).alias("n"),
        cases(lambda c: (c["delay"] <= s) & (c["age"] >= s)).alias("at_risk"), cases(lambda c: c["delay"] <= s).alias("up_to")))
    curve = require_cohort(packed.select("n_base", "_snapshot", steps.alias("steps"))).select(
        "n_base", "_snapshot", "steps", F.explode("steps").alias("d"))
    share = F.aggregate(
        F.filter("steps", lambda x: (x["s"] > F.col("d.s")) & (x["at_risk"] > 0)), F.lit(1.0),
        lambda f, x: f * ((x["at_risk"] - x["n"]) / x["at_risk"]))
    return curve.select(
        F.col("d.s").alias("dias"), share.alias("f"), (F.col("d.up_to") / F.col("n_base")).alias("f_uncorrected"),
        F.col("d.at_risk").alias("n_at_risk"), "n_base", F.date_format("_snapshot", "yyyy-MM-dd").alias("snapshot"))


def delay_outliers_report(notifications: DataFrame, max_delay: int = MAX_DELAY) -> DataFrame:
    """Per file: rows lacking a date, entered before onset, beyond the cap, and usable."""
    pairs = delay_pairs(notifications, keep=["source_file"])
    delay = F.datediff("entry", "onset")
    complete = F.col("onset").isNotNull() & F.col("entry").isNotNull()
    return pairs.groupBy("source_file").agg(
        F.count_if(~complete).alias("n_incomplete"),
        F.count_if(complete & (delay < 0)).alias("n_negative"),
        F.count_if(complete & (delay > max_delay)).alias("n_over_cap"),
        F.count_if(complete & delay.between(0, max_delay)).alias("n_in_bounds"),
    )


# Expected-result SQL: the national curve, counting the cohort once per day.
NATIONAL_DELAY_CURVE_SQL = curve_sql()

# Expected-result SQL: the back-testing curve on 2025-12-31, from rows entered by then.
DELAY_CURVE_AS_OF_SQL = curve_sql(where=f"{sql_date('DT_DIGITA')} <= DATE '2025-12-31'", snapshot="2025-12-31")

DELAY_HISTOGRAM_SQL = f"""
WITH {cohort_ctes()}
SELECT CAST(range AS INTEGER) AS dias, CAST((SELECT count(*) FROM cohort WHERE delay = range) AS BIGINT) AS n
FROM range(0, 201)
"""

COHORT_SIZE_SQL = f"""
WITH {cohort_ctes()},
sizes AS (
  SELECT count(*) FILTER (WHERE onset IS NOT NULL AND entry IS NOT NULL) AS n_complete,
         count(*) FILTER (WHERE onset IS NOT NULL AND entry IS NOT NULL AND entry - onset BETWEEN 0 AND 200)
           AS n_in_bounds,
         (SELECT count(*) FROM cohort) AS n_mature
  FROM p
)
SELECT CAST(n_complete AS BIGINT) AS n_complete, CAST(n_in_bounds AS BIGINT) AS n_in_bounds,
       CAST(n_mature AS BIGINT) AS n_mature,
       CASE WHEN n_mature = 0 THEN 'empty' WHEN n_mature < 1000 THEN 'small' ELSE 'ok' END AS status
FROM sizes
"""

SNAPSHOT_DATE_SQL = f"""
SELECT max(d) AS snapshot, count(d) AS n_entry_dates
FROM (SELECT {sql_date('DT_DIGITA')} AS d FROM notifications)
"""

DELAY_CHECKPOINTS_SQL = f"""
SELECT dias, 100 * f AS pct FROM ({NATIONAL_DELAY_CURVE_SQL}) WHERE dias IN (7, 14, 21, 28, 42)
"""

DELAY_QUANTILES_SQL = f"""
WITH curve AS ({NATIONAL_DELAY_CURVE_SQL}), {cohort_ctes()}
SELECT CAST(min(dias) FILTER (WHERE f >= 0.5) AS INTEGER) AS median_delay,
       CAST(min(dias) FILTER (WHERE f >= 0.9) AS INTEGER) AS p90_delay,
       CAST(min(dias) FILTER (WHERE f >= 0.95) AS INTEGER) AS p95_delay,
       (SELECT avg(delay) FROM cohort) AS mean_delay,
       max(n_base) AS n_base
FROM curve
"""


def _grouped_curve_sql(group_expr: str, name: str) -> str:
    return f"""
WITH {cohort_ctes(extra=f"{group_expr} AS g")},
c AS (SELECT g, delay FROM cohort WHERE g IS NOT NULL),
nb AS (SELECT g, count(*) AS n_base FROM c GROUP BY g),
grid AS (SELECT g, n_base, CAST(range AS INTEGER) AS dias FROM nb, range(0, 201))
SELECT g AS {name}, dias,
       CAST((SELECT count(*) FROM c WHERE c.g = grid.g AND c.delay <= grid.dias) AS DOUBLE) / n_base AS f,
       CAST(n_base AS BIGINT) AS n_base
FROM grid
"""


DELAY_CURVE_BY_STATE_SQL = _grouped_curve_sql(sql_clean("SG_UF_NOT"), "sg_uf_not")
DELAY_CURVE_BY_EPI_YEAR_SQL = _grouped_curve_sql(f"substr({sql_clean('SEM_PRI')}, 1, 4)", "ano_epi")

# Expected-result SQL: the corrected curve, each factor counted from the cohort.
TRUNCATION_CORRECTED_CURVE_SQL = f"""
WITH {cohort_ctes()},
r AS (
  SELECT CAST(s.range AS INTEGER) AS s, count(*) FILTER (WHERE delay = s.range) AS n,
         count(*) FILTER (WHERE delay <= s.range AND snap_day - onset >= s.range) AS at_risk,
         count(*) FILTER (WHERE delay <= s.range) AS up_to, count(*) AS n_base
  FROM cohort, snap, range(0, 201) s GROUP BY 1
)
SELECT d.s AS dias,
       coalesce((SELECT product(1 - CAST(n AS DOUBLE) / at_risk) FROM r WHERE r.s > d.s AND at_risk > 0), 1) AS f,
       CAST(up_to AS DOUBLE) / n_base AS f_uncorrected, at_risk AS n_at_risk, n_base,
       strftime(snap_day, '%Y-%m-%d') AS snapshot
FROM r d, snap
"""

DELAY_OUTLIERS_REPORT_SQL = f"""
WITH d AS (
  SELECT source_file, {sql_date('DT_DIGITA')} - {sql_date('DT_SIN_PRI')} AS delay FROM notifications
)
SELECT source_file,
       count(*) FILTER (WHERE delay IS NULL) AS n_incomplete,
       count(*) FILTER (WHERE delay < 0) AS n_negative,
       count(*) FILTER (WHERE delay > 200) AS n_over_cap,
       count(*) FILTER (WHERE delay BETWEEN 0 AND 200) AS n_in_bounds
FROM d GROUP BY 1
"""


def delay_curve_by_state(notifications: DataFrame, maturity: int = MATURITY_DAYS,
                         max_delay: int = MAX_DELAY) -> DataFrame:
    """One curve per notifying state (non-missing SG_UF_NOT)."""
    return grouped_delay_curve(notifications, clean_text("SG_UF_NOT"), "sg_uf_not", maturity, max_delay)


def delay_curve_by_epi_year(notifications: DataFrame, maturity: int = MATURITY_DAYS,
                            max_delay: int = MAX_DELAY) -> DataFrame:
    """One curve per epidemiological onset year (first four characters of SEM_PRI)."""
    return grouped_delay_curve(notifications, epi_year(clean_text("SEM_PRI")), "ano_epi", maturity, max_delay)
