"""Byte-level BPE encoding and decoding of a corpus, each distinct word encoded once.

Texts are split into pre-tokens by the vocabulary's pattern.  Consecutive
documents travel in blocks of about ``BLOCK`` bytes of text, which hold their
distinct pre-tokens once and, for every position, the number of the one there.
A shuffle by pre-token (in compressed lists, one for each block and part of the
shuffle) brings the requests of all blocks for it together, it is encoded once,
and its ids go back to the blocks that asked.  There they are put
in the order of the positions.  A frequent word costs one request per block,
however often it occurs.

Ids are stored as little-endian 32-bit numbers in one binary value per text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.batches import give_back_memory, tidy
from sentinela.llm.blocks import cut, named, unpack, write

#: How the byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 16 << 20
#: Pieces that are joined in one step.
JOINED = 1 << 18


def read_vocabulary(path: str) -> bytes:
    """A ``.tiktoken`` file: lines with a token's bytes in base64 and its id, which is also its merge rank."""
    with open(path, "rb") as lines:
        return lines.read()


def ranks_of(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@functools.lru_cache(maxsize=2)
def word_bpe(vocabulary: bytes) -> tiktoken.Encoding:
    """Merges the bytes of single pre-tokens; built once in each Python process.

    Its pattern takes whatever it is given as one pre-token: looking for
    ``PATTERN`` again would overflow its stack on a very long run of white space.
    """
    return tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=ranks_of(vocabulary), special_tokens={})


class WordEncoder(dict):
    """Ids of single pre-tokens as bytes, encoded when first asked for."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.vocabulary = vocabulary

    @functools.cached_property
    def encode(self) -> Callable[[str], list[int]]:
        """Kept here because looking it up by vocabulary compares whole vocabularies, which costs more than a word."""
        return word_bpe(self.vocabulary).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.encode(word)).tobytes()
        return ids


class Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def number_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pre-tokens from the most to the least frequent, the number at every position, positions per text."""
    split, numbers = regex.compile(PATTERN).findall, Numbers()
    found = [np.fromiter(map(numbers.__getitem__, split(t)), np.uint32) for t in texts]
    places = np.concatenate(found or [np.zeros(0, np.uint32)])
    order = np.argsort(-np.bincount(places, minlength=len(numbers)), kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order))
    words = list(numbers)
    return [words[i] for i in order], rank[places], np.array([len(f) for f in found], np.int64)


class Pieces:
    """Byte strings by number, and their joins for arrays of numbers."""

    def __init__(self, pieces: list[bytes], width: int = 1):
        self.lengths = np.array([len(p) for p in pieces], np.int64) // width
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(pieces), f"<u{width}")

    def join(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The joined pieces, and where each number's piece starts (one more entry for the end)."""
        used = self.lengths[numbers]
        ends = np.concatenate([[0], np.cumsum(used)])
        joined = np.empty(ends[-1], self.flat.dtype)
        # In steps, since the places of all elements take several times the memory of the elements.
        for start in range(0, len(numbers), JOINED):
            stop = min(start + JOINED, len(numbers))
            places = np.repeat(self.starts[numbers[start:stop]] - ends[start:stop], used[start:stop])
            places += np.arange(ends[start], ends[stop])
            joined[ends[start]:ends[stop]] = self.flat[places]
        return joined, ends


def encode(df: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Every row of ``df`` with its text replaced by token ids in a binary column ``ids``.

    A null or empty text gives an empty value.  Repeated rows stay repeated.
    No special tokens are recognised: their strings are ordinary text.
    """
    others = [c for c in df.columns if c.lower() not in (ids.lower(), text.lower())]
    rows = df.select(*[F.col(f"`{c}`") for c in others], F.coalesce(F.col(text), F.lit("")).alias("__text"))
    schema = T.StructType(rows.schema.fields[:-1]).add(ids, "binary")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cut(batches, "__text", BLOCK):
            words, places, sizes = number_words(table["__text"].to_pylist())
            # Byte by byte, the high bytes of the numbers, mostly 0, compress to little.
            planes = pa.compress(places.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
            rest = write(table.drop_columns("__text").append_column("__size", pa.array(sizes)))
            listed = write(pa.table({"word": pa.array(words, pa.string())}))
            yield pa.RecordBatch.from_pydict({
                "block": [named(listed + planes + rest)], "words": [listed], "places": [planes], "rows": [rest]})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, listed in zip(batch["block"].to_pylist(), batch["words"], strict=True):
                words = unpack(listed.as_py())
                part = np.fromiter((zlib.crc32(w.encode()) % parts for w in words["word"].to_pylist()), np.int64)
                order = np.argsort(part, kind="stable")
                words = words.append_column("number", pa.array(np.arange(len(words), dtype=np.int32))).take(order)
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                found = np.flatnonzero(np.diff(cuts))
                asked = [write(words.slice(cuts[i], cuts[i + 1] - cuts[i]).combine_chunks()) for i in found]
                yield pa.RecordBatch.from_pydict(
                    {"part": found, "block": np.full(len(found), block), "asked": pa.array(asked, pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            for block, asked in zip(batch["block"].to_pylist(), batch["asked"], strict=True):
                words = unpack(asked.as_py())
                found = pa.array(list(map(encoder.__getitem__, words["word"].to_pylist())), pa.binary())
                yield pa.RecordBatch.from_pydict({
                    "block": [block], "answers": [write(pa.table([words["number"], found], ["number", "ids"]))]})

    def assemble(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        give_back_memory()
        known: dict[int, bytes] = {}
        for packed in answers["answers"].to_pylist():
            table = unpack(packed)
            known.update(zip(table["number"].to_pylist(), table["ids"].to_pylist(), strict=True))
        parts = []
        for block in blocks.to_pylist():
            rest = unpack(block["rows"])
            found = [known[i] for i in range(unpack(block["words"]).num_rows)]
            sizes = rest["__size"].to_numpy()
            places = pa.decompress(block["places"], 4 * int(sizes.sum()), "zstd", asbytes=True)
            places = np.frombuffer(places, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
            joined, ends = Pieces(found, 4).join(places)
            offsets = 4 * ends[np.concatenate([[0], np.cumsum(sizes)])]
            column = pa.Array.from_buffers(
                pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).cast(pa.binary())
            parts.append(rest.drop_columns("__size").append_column(ids, column))
        return pa.concat_tables(parts)

    blocks = rows.mapInArrow(tidy(pack), "block long, words binary, places binary, rows binary").repartition("block")
    # Both uses of the blocks read all columns, so that they share one shuffle.
    answers = (blocks.mapInArrow(tidy(ask), "part long, block long, asked binary")
               .repartition("part").mapInArrow(tidy(answer), "block long, answers binary"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assemble, schema)


@functools.lru_cache(maxsize=2)
def token_bytes(vocabulary: bytes) -> list[bytes]:
    """The token-byte table: what each id stands for; unused ids stand for nothing."""
    ranks = ranks_of(vocabulary)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decode(ids: bytes | None, table: list[bytes]) -> bytes:
    """The bytes that a row of ids stands for; none for null."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def decode_rows(df: DataFrame, vocabulary: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """Every row of ``df`` with the decoded bytes in ``text`` (binary, replacing one of that name).

    The token-byte table is the vocabulary, so its size is fixed; it goes to every task.
    """
    others = [c for c in df.columns if c.lower() != text.lower()]
    rows = df.select(*[F.col(f"`{c}`") for c in others], F.col(ids).alias("__ids"))

    def restore(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            table = token_bytes(vocabulary)
            frame[text] = [decode(i, table) for i in frame.pop("__ids")]
            yield frame

    return rows.mapInPandas(tidy(restore), T.StructType(rows.schema.fields[:-1]).add(text, "binary"))


@functools.lru_cache(maxsize=2)
def _digest_tables(vocabulary: bytes) -> tuple[Pieces, Pieces]:
    """What each id stands for, and its decimal digits with a comma."""
    tokens = token_bytes(vocabulary)
    return Pieces(tokens), Pieces([b"%d," % i for i in range(len(tokens))])


def digests(df: DataFrame, vocabulary: bytes, ids: str = "ids") -> DataFrame:
    """``df`` with the ids replaced by ``n_tokens`` and SHA-256 digests of the decimal ids and of the decoded bytes."""
    others = [c for c in df.columns if c != ids]
    rows = df.select(*[F.col(f"`{c}`") for c in others], F.col(ids).alias("__ids"))
    schema = T.StructType(rows.schema.fields[:-1])
    for name, kind in (("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string")):
        schema = schema.add(name, kind)

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tokens, decimal = _digest_tables(vocabulary)
            found = []
            for packed in frame.pop("__ids"):
                numbers = np.frombuffer(packed, "<u4")
                listed = decimal.join(numbers)[0][:-1]
                found.append((len(numbers), hashlib.sha256(listed).hexdigest(),
                              hashlib.sha256(tokens.join(numbers)[0]).hexdigest()))
            frame[["n_tokens", "ids_sha256", "decoded_sha256"]] = found
            yield frame

    return rows.mapInPandas(tidy(digest), schema)
