"""Language-model scores of documents by stupid backoff over the corpus's own n-grams.

Each word is scored by how often it follows its last words elsewhere in the
corpus: the count of the n-gram over the count of its history, or, where no
other document has the n-gram, ``BACKOFF`` times the score with a shorter
history.  The document's own n-grams are taken out of the counts first.

The count tables are partitioned by n-gram hash.  Blocks of documents send the
distinct n-grams in them with their counts, once each, to the partitions; each
partition adds them up and sends the totals back; the block then joins them to
its documents' n-grams and sums the logarithms per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.blocks import text_blocks, unpack
from sentinela.llm.words import Words, mix

ORDER = 3
BACKOFF = 0.4
BLOCK = 3 << 20
#: Hash bits kept: among 3e13 different n-grams fewer than one in 2,000 shares its hash.
HASH_BITS = 56
#: Words of the corpus for each partition of the count tables, and the least number of partitions.
PARTITION_WORDS = 2_000_000
MIN_PARTITIONS = 64


def grams(words: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n up to ``order`` the hashes of all n-grams and the word each ends at."""
    found = [words.windows(n) for n in range(1, order + 1)]
    return [(mix(h + np.uint64(n)) >> np.uint64(64 - HASH_BITS), at + n - 1) for n, (h, at) in enumerate(found, 1)]


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, so that bytes which are mostly 0 compress to little."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8)
    return planes.reshape(8, size).T.copy().view("<u8").ravel()


def score_words(words: Words, found: list, counts: list[np.ndarray], total: int) -> np.ndarray:
    """Stupid-backoff score of every word; ``counts`` holds each n-gram's count outside its own document."""
    before = np.zeros(len(words.hashes))
    before[found[0][1]] = counts[0]
    score = np.maximum(before, 0.5) / max(1, total)
    for (_, ends), count in zip(found[1:], counts[1:], strict=True):
        here = np.zeros(len(words.hashes))
        here[ends] = count
        score[ends] = np.where(count > 0, np.minimum(1, count / np.maximum(1, before[ends - 1])), BACKOFF * score[ends])
        before = here
    return score


def backoff_scores(df: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """(key, n_words, log_score, perplexity) of every row.

    ``log_score`` sums the natural logarithms of the word scores.  A null or
    empty text has no words, log score 0 and a null perplexity.  Repeated rows
    count as documents of their own, so copies make each other likely.
    """
    rows = df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    total = rows.agg(F.sum(F.regexp_count("__text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] or 0
    parts = max(MIN_PARTITIONS, total // PARTITION_WORDS)
    edges = np.array([part * 2**HASH_BITS // parts for part in range(1, parts)], np.uint64)
    schema = T.StructType([rows.schema[key], *T.StructType.fromDDL(
        "n_words long, log_score double, perplexity double").fields])

    def read(packed: bytes) -> tuple[pa.Table, Words]:
        table = unpack(packed)
        return table, Words([t.as_py().encode() for t in table["__text"]])

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, packed in zip(frame["block"], frame["rows"], strict=True):
                hashes = np.concatenate([h for h, _ in grams(read(packed)[1], order)])
                hashes, counts = np.unique(hashes, return_counts=True)
                cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
                yield pd.DataFrame([
                    (part, block, b - a, _pack(np.diff(hashes[a:b], prepend=np.uint64(0))), _pack(counts[a:b]))
                    for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a],
                    columns=["part", "block", "size", "grams", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        asked = [np.cumsum(_unpack(g, n), dtype=np.uint64) for g, n in zip(group["grams"], group["size"], strict=True)]
        counts = np.concatenate([_unpack(c, n) for c, n in zip(group["counts"], group["size"], strict=True)])
        _, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(place, counts)[place].astype(np.uint64)
        answers = [_pack(part) for part in np.split(totals, np.cumsum(group["size"])[:-1])]
        return pd.DataFrame({"block": group["block"], "part": group["part"], "size": group["size"], "totals": answers})

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        # Blocks of the same documents share a name and get the same answer each.
        by_part = {a["part"]: a for a in answers.to_pylist()}
        totals = [_unpack(by_part[part]["totals"], by_part[part]["size"]) for part in sorted(by_part)]
        totals = np.concatenate(totals or [np.zeros(0, np.uint64)]).astype(float)
        out = []
        for packed in blocks["rows"].slice(0, 1).to_pylist() * len(blocks):
            table, words = read(packed)
            found = grams(words, order)
            hashes = np.concatenate([h for h, _ in found])
            places = np.unique(hashes, return_inverse=True)[1]
            owners = np.concatenate([words.owner[ends] for _, ends in found]).astype(np.uint64)
            _, own, times = np.unique(mix(hashes + mix(owners)), return_inverse=True, return_counts=True)
            elsewhere = np.split(totals[places] - times[own], np.cumsum([len(h) for h, _ in found])[:-1])
            logs = np.concatenate([[0], np.cumsum(np.log(score_words(words, found, elsewhere, total)))])
            sums = logs[words.bounds[1:]] - logs[words.bounds[:-1]]
            with np.errstate(invalid="ignore", divide="ignore"):
                perplexity = np.exp(-sums / words.sizes)
            out.append(pa.table([table[key], pa.array(words.sizes, pa.int64()), pa.array(sums),
                                 pa.array(perplexity, mask=words.sizes == 0)], names=schema.names))
        return pa.concat_tables(out)

    blocks = text_blocks(rows, "__text", BLOCK)
    answers = (blocks.mapInPandas(ask, "part long, block long, size long, grams binary, counts binary")
               .groupBy("part").applyInPandas(add, "block long, part long, size long, totals binary"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
