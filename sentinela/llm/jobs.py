"""One job per corpus operator: each takes a session and the folder with the tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm import (
    alignment,
    bpe,
    language,
    mixing,
    neighbours,
    ngrams,
    packing,
    pages,
    pii,
    resampling,
    rules,
    simhash,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = language.training_sample(docs.where(~held_out), "text", "lang", "doc_id", per_language=400)
    marked = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(marked, language.train(samples), keep=("doc_id", "held_out"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, beside its source's target."""
    docs = _table(spark, folder, "documents")
    mix = mixing.plan_mix(docs)
    size = mixing.text_size("text")
    used = mixing.use_counts(docs, mix).select(
        "doc_id", F.col("source").alias("of"), size.alias("size"), (size * F.col("uses")).alias("taken"), "uses")
    return (used.join(mix.looked_up(mix.sources), F.col("of").eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", "taken", "uses"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts, quality probability and verdict for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = rules.judge_quality(docs, rules.fit_rules(docs))
    return judged.select("doc_id", *rules.COUNTS, "base_failed", "kept", "quality")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over 4-word shingles and its group of near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), simhash.as_hex("fingerprint").alias("fingerprint"), "component_id")


def vocabulary() -> bytes:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded bytes."""
    words = vocabulary()
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), words)
    return bpe.digests(encoded, words)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = pii.personal_data(docs, pii.fit_field(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's words are, judged by the rest of the corpus."""
    return ngrams.backoff_scores(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in rows of 2,048."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary())


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight and whether it is drawn; as large a share is drawn as of labelled texts is good."""
    labels = _table(spark, folder, "labels").withColumn("good", (F.col("quality") == 1) & (F.col("toxic") == 0))
    share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0] or 0.0
    return resampling.resample(_table(spark, folder, "documents"), labels.where("good"), share)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary fit together in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return alignment.alignment_figures(docs, alignment.read_pair(*files))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages_read = _table(spark, folder, "pages").select("page_id", "url", "html")
    return pages.main_texts(pages_read, pages.learn_weights()).withColumn("n_chars", F.length("text").cast("long"))
