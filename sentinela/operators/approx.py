"""Approximate summaries with stated error bounds.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``),
distinct counts its HyperLogLog++ estimator; both merge partial states
across tasks, so memory per task stays fixed however large the table.
Heavy hitters are counted exactly: per-code counts pre-aggregate inside
each task and the number of distinct codes is bounded by the number of
municipalities, so the exact answer costs no more than a sketch would and
trivially meets the error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.text import clean_text
from sentinela.operators.delay import curve_cells, delay_pairs, snapshot_of
from sentinela.schema import MATURITY_DAYS, MAX_DELAY

QUANTILES = (0.5, 0.9, 0.95, 0.99)


def approx_delay_quantiles(notifications: DataFrame, quantiles: Sequence[float] = QUANTILES,
                           accuracy: int = 10_000, maturity: int = MATURITY_DAYS,
                           max_delay: int = MAX_DELAY) -> DataFrame:
    """Delay percentiles of the mature national cohort, rank error at most 1 / ``accuracy``."""
    snap = snapshot_of(curve_cells(notifications, max_delay))
    delay = F.datediff("entry", "onset")
    cohort = delay_pairs(notifications).where(
        F.col("onset").isNotNull() & F.col("entry").isNotNull()
        & delay.between(0, max_delay) & (F.datediff(snap, F.col("onset")) >= maturity))
    estimate = cohort.agg(F.percentile_approx(delay, list(quantiles), accuracy).alias("v"))
    return estimate.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
        F.col("v").cast("array<int>").alias("delay"),
    )))


def approx_distinct_codes(notifications: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct residence codes per file (relative standard deviation ``rsd``)."""
    return notifications.groupBy("source_file").agg(
        F.approx_count_distinct(clean_text("ID_MN_RESI"), rsd).cast("double").alias("n_distinct_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_top_municipalities(notifications: DataFrame, share: float = 0.01) -> DataFrame:
    """Notifying codes holding at least ``share`` of all national rows, with their counts."""
    total = notifications.agg(F.count(F.lit(1))).scalar()
    counts = (
        notifications.select(clean_text("ID_MUNICIP").alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code").agg(F.count(F.lit(1)).alias("n_est"))
    )
    return counts.where(F.col("n_est") >= total * F.lit(share))
