"""A corpus made ready for training: judged, freed of near copies, masked, mixed and turned into token ids.

``STAGES`` names each stage with its function of (spark, docs, folder).  A stage
gets the documents that the one before kept; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm import bpe, jobs, mixing, pii, rules, simhash
from sentinela.llm.batches import staged

log = logging.getLogger("sentinela")


def _apart(docs: DataFrame, used: Iterable[str]) -> DataFrame:
    """``docs`` with own names for columns called like one that a stage adds."""
    return docs.toDF(*[f"__own_{c}" if c.lower() in used else c for c in docs.columns])


def _as_before(docs: DataFrame, held: DataFrame, result: DataFrame) -> DataFrame:
    """The columns of ``held``, as :func:`_apart` gave it, under their names in ``docs``."""
    return result.select(held.columns).toDF(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep.  An empty table stays empty; a clashing column keeps its values."""
    held = _apart(docs, rules.ADDED)
    return _as_before(docs, held, rules.judge_quality(held, rules.fit_rules(held)).where("kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows with the same id one is kept; rows without an id are all kept.
    """
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    copies = groups.where("id <> component_id").select(F.col("id").alias("doc_id")).distinct()
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        named = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
        docs = named.union(docs.where("doc_id is null"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def personal_data_masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.mask_personal_data(docs, pii.fit_field(docs))


def sources_mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources uses them: not at all, once, or up to three times.

    An empty table stays empty; a column ``uses`` keeps its values.
    """
    held = _apart(docs, ["uses"])
    used = mixing.use_counts(held, mixing.plan_mix(held)).where("uses > 0")
    repeated = used.withColumn("uses", F.explode(F.sequence(F.lit(1), F.col("uses").cast("int"))))
    return _as_before(docs, held, repeated)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, source, lang, ids, decoded_sha256, round_trip): every document's token ids as little-endian 32-bit numbers.

    The ids are decoded again; ``round_trip`` tells whether that gives the document's text.
    They are written in between: a task that did both would hold the memory of two Python processes.
    """
    words = jobs.vocabulary()
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    named = docs.select("doc_id", "source", "lang", "text", F.sha2(text, 256).alias("text_sha256"))
    encoded = staged(bpe.encode(named, words), "corpus")
    decoded = bpe.digests(encoded.withColumn("packed", F.col("ids")), words)
    return decoded.select("doc_id", "source", "lang", F.col("packed").alias("ids"), "decoded_sha256",
                          (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("personal data", personal_data_masked),
    ("source mixing", sources_mixed),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, starting from ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus")
        log.info("%s: done", name)
    return docs
