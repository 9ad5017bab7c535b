"""Quality selection by importance resampling.

Two generative models say how likely hashed words and word pairs are: one of
texts known to be good, one of all texts.  A document's weight is the ratio of
its probabilities under the two.  Adding Gumbel noise to the logarithms and
taking the largest sums draws documents without replacement in proportion to
their weights.

Counts cover all documents.  The models are one number per hash bucket, so what
reaches the driver doesn't grow with the data, and the limit of the draw is
found from histograms, not by sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.batches import by_size, staged
from sentinela.llm.words import Words

BUCKETS = 1 << 18
#: Good texts that the target model learns from, at most.
TARGETS = 20_000
#: Imagined occurrences that pull the ratio of rare features towards 1.
PRIOR = 1.0
BINS = 4096


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words and word pairs, and the text each is in."""
    words = Words([t.lower() for t in texts])
    pairs, at = words.windows(2)
    buckets = np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([words.owner, words.owner[at]])


def fit_ratios(df: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log-ratio of each feature bucket between good texts and all texts.

    ``good`` (key) names good texts; ``TARGETS`` of them, chosen by hash, are used.
    """
    chosen = good.select(F.col(key).alias("__key")).dropna().distinct().orderBy(F.xxhash64("__key"), "__key").limit(TARGETS)
    rows = df.select(F.col(key).alias("__key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("t"))
    marked = rows.join(F.broadcast(chosen.withColumn("good", F.lit(True))), "__key", "left").select("t", "good")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros((2, BUCKETS), np.int64)
        for frame in by_size(frames, "t", 2 << 20):
            buckets, owner = features(list(frame["t"]))
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[frame["good"].notna().to_numpy()[owner]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": seen, "raw": raw[seen], "target": target[seen]})

    sums = (marked.mapInPandas(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    bucket, raw, target = (sums[c].to_numpy() for c in ("bucket", "raw", "target"))
    expected = raw * (target.sum() / max(1, raw.sum()))
    ratios = np.zeros(BUCKETS, np.float32)
    ratios[bucket] = np.log((target + PRIOR) / (expected + PRIOR))
    return ratios


def weigh(df: DataFrame, ratios: np.ndarray, key: str, text: str, seed: int) -> DataFrame:
    """(key, log_weight, draw): each text's log-ratio, and the same with seeded Gumbel noise."""
    chance = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(2**40)) + 0.5) / 2**40
    rows = df.select(F.col(key), (-F.log(-F.log(chance))).alias("__noise"),
                     F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(frames, "__text", 2 << 20):
            buckets, owner = features(list(frame.pop("__text")))
            frame["log_weight"] = np.bincount(owner, ratios[buckets], minlength=len(frame))
            frame["draw"] = frame["log_weight"] + frame.pop("__noise")
            yield frame

    return rows.mapInPandas(score, T.StructType([rows.schema[key]]).add("log_weight", "double").add("draw", "double"))


def limit_of(scored: DataFrame, wanted: int) -> float:
    """The draw that ``wanted`` rows reach, from histograms of ever smaller ranges; ties at the limit are all in."""
    low, high = scored.agg(F.min("draw"), F.max("draw")).first()
    if low is None or wanted <= 0:
        return float("inf")
    for _ in range(5):
        width = (high - low) / BINS
        if width <= 0 or low + width == low:
            break
        inside = scored.where(F.col("draw").between(low, high))
        counts = dict(inside.groupBy(F.least(F.floor((F.col("draw") - low) / width), F.lit(BINS - 1)).alias("b"))
                      .count().collect())
        above = 0
        for b in sorted(counts, reverse=True):
            if above + counts[b] >= wanted:
                break
            above += counts[b]
        wanted -= above
        low, high = low + b * width, high if b == BINS - 1 else low + (b + 1) * width
    return low


def resample(
    df: DataFrame, good: DataFrame, share: float, key: str = "doc_id", text: str = "text", seed: int = 5
) -> DataFrame:
    """(key, log_weight, draw, selected) of every row; about ``share`` of the rows is selected.

    Null and empty texts have log weight 0.  Rows with the same key get the
    same noise.  An empty table gives an empty result.
    """
    scored = staged(weigh(df, fit_ratios(df, good, key, text), key, text, seed), "importance")
    return scored.withColumn("selected", F.col("draw") >= F.lit(limit_of(scored, round(share * scored.count()))))
