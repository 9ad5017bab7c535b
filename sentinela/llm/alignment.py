"""Two tokenizers aligned over the same bytes.

A byte-level vocabulary (A) and a word-piece vocabulary (B) cut the same bytes,
a blank and then the text, into different tokens.  Where tokens of both end at
the same byte the text falls into groups; tokens whose bytes overlap are linked.

The ends of all tokens of a batch lie in two arrays.  Documents advance in
lockstep: one NumPy vector holds the current A and B token of every document,
each step emits one link per document and a cut where both tokens end together,
moves on the token that ends first, and drops documents that are through.  A
long document is dealt to several places of the vector, one for each ``LANE``
bytes, so no document keeps a batch waiting.

How often a pair of ids is linked is counted over the whole corpus.  Documents
travel in blocks that list their distinct pairs once: Spark sums the pairs,
joins the totals back, and each block looks its links up there.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.blocks import cut, named, unpack, write
from sentinela.llm.bpe import PATTERN, ranks_of, token_bytes, word_bpe

BLOCK = 8 << 20
#: Bytes of text tokenized and merged at once.
BATCH = 2 << 20
#: Characters that the piece model gets at once.
PIECE = 400
#: Bytes that one place of the lockstep vector covers.
LANE = 1024
#: Both tokenizers end a token before a blank between two letters or digits.
_SAFE = re.compile(r"(?<=\w) (?=\w)")
_LONG_GAP = re.compile(r"\s{1000}")
_MARK = "▁"


@dataclass(frozen=True)
class TokenizerPair:
    """The files of both vocabularies: ``ranks`` as a byte-level vocabulary's tokens and ids, ``pieces`` as a model file."""

    ranks: bytes
    pieces: bytes


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """Read a byte-level BPE ``.json`` file and a piece BPE ``.model`` file.

    Ids of the first must rise in the order of its merges, as is usual.
    """
    with open(byte_level, encoding="utf-8") as file:
        described = json.load(file)
    model = described["model"]
    vocabulary, of = model["vocab"], _byte_characters()
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{byte_level}: token ids don't follow the order of the merges")
    special = {t["content"] for t in described.get("added_tokens", [])}
    lines = [b"%s %d" % (base64.b64encode(bytes(of[c] for c in token)), i)
             for token, i in vocabulary.items() if token not in special]
    with open(pieces, "rb") as file:
        return TokenizerPair(b"\n".join(lines), file.read())


@functools.lru_cache(maxsize=2)
def _byte_level(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks_of(ranks), special_tokens={})


@functools.lru_cache(maxsize=2)
def _piece_model(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The model, and what each id stands for."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [loaded.id_to_piece(i) for i in range(loaded.vocab_size())]
    if any(re.search(f"[^{_MARK}]{_MARK}", n) for n in names):
        raise ValueError("a piece holds a blank behind another character, so long texts can't be cut at blanks")
    return loaded, [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace(_MARK, " ").encode()
                    for n in names]


def _byte_level_ids(text: str, ranks: bytes) -> list[int]:
    if not _LONG_GAP.search(text):
        return _byte_level(ranks).encode_ordinary(text)
    # The encoder's own search for the pattern overflows its stack on very long runs of white space.
    return [i for word in regex.findall(PATTERN, text) for i in word_bpe(ranks).encode_ordinary(word)]


@dataclass(frozen=True)
class Tokens:
    """The tokens of many texts in a row: ids, the byte each ends at, tokens per text, and whether they give the text."""

    ids: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray
    exact: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], found: list[list[int]], parts: list[int], table: list[bytes], lossless: bool = False) -> Tokens:
        """``found`` has the ids of ``parts[i]`` pieces of text i, in order.

        ``lossless`` tokens stand for all bytes of a text by construction, so their number is proof enough.
        """
        ids = np.fromiter(itertools.chain.from_iterable(found), np.int64)
        sizes = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64))])
        bounds = sizes[np.cumsum([0, *parts])]
        given = b"" if lossless else b"".join(map(table.__getitem__, ids.tolist()))
        ends = np.cumsum(np.array([len(t) for t in table], np.int64)[ids])
        at, exact = 0, []
        for text, last in zip(texts, bounds[1:].tolist(), strict=True):
            end = int(ends[last - 1]) if last else 0
            exact.append(end - at == len(text) if lossless else given[at:end] == text)
            at = end
        return cls(ids, ends, np.diff(bounds), np.array(exact, bool))


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, stops: np.ndarray,
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links as (A token, B token) and whether both end there, in the order of the steps.

    Place i of the vector covers the bytes from ``starts[i]`` to ``stops[i]``;
    a link belongs to the place that holds its first byte.
    """
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    begun = np.maximum(np.where(a > 0, ends_a[a - 1], 0), np.where(b > 0, ends_b[b - 1], 0))
    late = begun < starts
    first_a, first_b = ends_a[a], ends_b[b]
    a, b = a + (late & (first_a <= first_b)), b + (late & (first_b <= first_a))
    going = ~late | (np.minimum(first_a, first_b) < stops)
    a, b, stops = a[going], b[going], stops[going]
    links: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links.append((a, b, end_a == end_b))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = np.minimum(end_a, end_b) < stops
        if not going.all():
            a, b, stops = a[going], b[going], stops[going]
    return tuple(map(np.concatenate, zip(*links, strict=True))) if links else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)


@dataclass(frozen=True)
class Aligned:
    """One text: its number of A and B tokens, its groups as text, and the id pairs of its links, B id first."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    pairs: np.ndarray


@functools.lru_cache(maxsize=2)
def _written_ids(count_a: int, count_b: int) -> np.ndarray:
    """Every id of A followed by ``,`` or ``|``, then every id of B followed by ``,`` or ``;``, each filled up with zero bytes."""
    written = [b"%d%s" % (i, mark) for count, last in ((count_a, b"|"), (count_b, b";")) for i in range(count) for mark in (b",", last)]
    return np.array(written).view(np.uint8).reshape(len(written), -1)


def align(texts: list[str], pair: TokenizerPair) -> list[Aligned | None]:
    """Every text aligned; None where the tokens don't give back the text's bytes."""
    table_a, (model, table_b) = token_bytes(pair.ranks), _piece_model(pair.pieces)
    whole = [f" {t}" for t in texts]
    raw = [t.encode() for t in whole]
    a = Tokens.of(raw, [_byte_level_ids(t, pair.ranks) for t in whole], [1] * len(texts), table_a, lossless=True)
    pieces = [parts_of(t, PIECE) for t in texts]  # the model takes less time for short texts
    b = Tokens.of(raw, model.encode([p for own in pieces for p in own], num_threads=1), list(map(len, pieces)), table_b)
    exact = a.exact & b.exact
    if not exact.all():
        again = iter(align([t for t, ok in zip(texts, exact, strict=True) if ok], pair) if exact.any() else [])
        return [next(again) if ok else None for ok in exact]
    if not texts:
        return []
    after_a, after_b = np.cumsum(a.per_text), np.cumsum(b.per_text)
    stops = a.ends[after_a - 1]
    starts = np.concatenate([[0], stops[:-1]])
    lanes = -(-(stops - starts) // LANE)
    nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    lane_starts = np.repeat(starts, lanes) + nth * LANE
    link_a, link_b, ended = lockstep(a.ends, b.ends, lane_starts, np.minimum(lane_starts + LANE, np.repeat(stops, lanes)))

    last_a, last_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    last_a[link_a[ended]], last_b[link_b[ended]] = True, True
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    # Each step moves on one token or, at a cut, two: so a link's place follows from its tokens.
    pairs = np.empty(len(link_a), np.int64)
    pairs[link_a + link_b - group_a[link_a]] = b.ids[link_b] << 32 | a.ids[link_a]
    # A group's A tokens come first, then its B tokens.
    written = np.empty(len(a.ids) + len(b.ids), np.int64)
    before_b, before_a = np.concatenate([[0], np.flatnonzero(last_b) + 1]), np.flatnonzero(last_a) + 1
    written[np.arange(len(a.ids)) + before_b[group_a]] = a.ids * 2 + last_a
    written[np.arange(len(b.ids)) + before_a[group_b]] = (b.ids + len(table_a)) * 2 + last_b
    digits = _written_ids(len(table_a), len(table_b))[written]
    after = np.cumsum((digits != 0).sum(axis=1))[after_a + after_b - 1].tolist()
    digits = digits[digits != 0].tobytes()
    groups = np.concatenate([[0], np.cumsum(last_a)[after_a - 1]])
    link_ends = after_a + after_b - groups[1:]
    found, at, link = [], 0, 0
    for i, (n_a, n_b) in enumerate(zip(a.per_text.tolist(), b.per_text.tolist(), strict=True)):
        found.append(Aligned(n_a, n_b, int(groups[i + 1] - groups[i]), digits[at:after[i] - 1],
                             pairs[link:link_ends[i]]))
        at, link = after[i], link_ends[i]
    return found


def parts_of(text: str, limit: int = BATCH) -> list[str]:
    """``text`` cut at blanks where both tokenizers end a token anyway, into parts of about ``limit`` characters.

    The blank goes; a part gets it back as the blank put before every text.
    """
    parts, start = [], 0
    while len(text) - start > limit and (place := _SAFE.search(text, start + limit)):
        parts.append(text[start:place.start()])
        start = place.end()
    return [*parts, text[start:]]


def align_whole(texts: list[str | None], pair: TokenizerPair) -> Iterator[list[Aligned]]:
    """The aligned parts of every text, in order; nothing for a null or empty text or one that its tokens don't give back."""
    cuts = [parts_of(t) if t else [] for t in texts]
    parts = [p for c in cuts for p in c]
    found: list[Aligned | None] = []
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= BATCH:
            found += align(held, pair)
            held, size = [], 0
    found += align(held, pair)
    at = 0
    for c in cuts:
        mine = found[at:at + len(c)]
        at += len(c)
        yield [] if None in mine else mine


def _selected(df: DataFrame, text: str, added: T.StructType) -> tuple[DataFrame, T.StructType]:
    """The other columns of ``df`` without those that new ones replace, ``__text``, and the schema with the new ones."""
    taken = {f.name.lower() for f in added} | {text.lower()}
    others = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    rows = df.select(*others, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"))
    return rows, T.StructType([*rows.schema.fields[:-1], *added.fields])


def aligned_groups(df: DataFrame, pair: TokenizerPair, text: str = "text") -> DataFrame:
    """Every row of ``df`` with ``groups`` in place of its text: ``a1,a2|b1;a3|b2,b3``, ids of A and B in order.

    A null or empty text, and one whose tokens of either kind stand for other
    bytes (as U+2581, which B takes for a blank), has no tokens: ''.  Repeated
    rows are aligned alike; a column named ``groups`` is replaced.
    """
    rows, schema = _selected(df, text, T.StructType().add("groups", "string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cut(batches, "__text", BATCH):
            joined = [b";".join(p.groups for p in parts).decode() for parts in align_whole(table["__text"].to_pylist(), pair)]
            yield from table.drop_columns("__text").append_column("groups", pa.array(joined, pa.string())).to_batches()

    return rows.mapInArrow(run, schema)


FIGURES = T.StructType()
for _name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"):
    FIGURES = FIGURES.add(_name, "long")
FIGURES = FIGURES.add("groups_sha256", "string")


def alignment_figures(df: DataFrame, pair: TokenizerPair, text: str = "text") -> DataFrame:
    """Every row of ``df`` with figures of its alignment in place of its text.

    ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and links.  An id
    pair's count is the number of links of all rows that hold it: ``count_sum``
    adds it up over the row's links, ``n_best`` counts the links whose pair is,
    or shares, the most frequent of its B id.  ``groups_sha256`` is the digest of
    ``groups`` (see :func:`aligned_groups`).  Texts without tokens have zeros and
    ''.  Repeated rows stay and count each time; new columns replace others of
    the same name; an empty table gives an empty table.
    """
    rows, schema = _selected(df, text, FIGURES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cut(batches, "__text", BLOCK):
            figures, links = [], []
            for parts in align_whole(table["__text"].to_pylist(), pair):
                links += [p.pairs for p in parts]
                digest = hashlib.sha256(b";".join(p.groups for p in parts)).hexdigest() if parts else ""
                figures.append((sum(p.n_a for p in parts), sum(p.n_b for p in parts), sum(p.n_groups for p in parts),
                                sum(len(p.pairs) for p in parts), digest))
            pairs, places, counts = np.unique(
                np.concatenate(links or [np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
            # Frequent pairs get small numbers; byte by byte, their high bytes compress to little.
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), "<u4")
            rank[order] = np.arange(len(order))
            planes = pa.compress(rank[places].view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
            rest = table.drop_columns("__text")
            for name, column in zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*figures, strict=True), strict=True):
                rest = rest.append_column(f"__{name}", pa.array(column))
            described = write(rest)
            listed = write(pa.table({"pair": pairs, "n": counts, "place": rank}))
            yield pa.RecordBatch.from_pydict({
                "block": [named(described + planes)], "rows": [described], "links": [planes], "pairs": [listed]})

    def listed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"].to_pylist(), batch["pairs"], strict=True):
                for part in unpack(packed.as_py()).to_batches(max_chunksize=1 << 16):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), block)), part["pair"], part["n"], part["place"].cast(pa.int32())],
                        ["block", "pair", "n", "place"])

    def look_up(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        totals = np.zeros(len(answers), np.int64)
        totals[answers["place"].to_numpy()] = answers["total"].to_numpy()
        parts = []
        for block in blocks.to_pylist():
            rest = unpack(block["rows"])
            ends = np.concatenate([[0], np.cumsum(rest["__n_links"].to_numpy())])
            planes = np.frombuffer(pa.decompress(block["links"], 4 * int(ends[-1]), "zstd", asbytes=True), np.uint8)
            of_link = totals[planes.reshape(4, -1).T.copy().view("<u4").ravel()]
            added = {name: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
                     for name, values in (("n_best", of_link < 0), ("count_sum", abs(of_link)))}
            parts.append(pa.table([
                *[rest[f.name] for f in schema.fields[:-len(FIGURES)]],
                *[pa.array(added[f.name]) if f.name in added else rest[f"__{f.name}"] for f in FIGURES]], schema.names))
        return pa.concat_tables(parts)

    # All uses of the blocks read every column, so that they share one shuffle.
    blocks = rows.mapInArrow(pack, "block long, rows binary, links binary, pairs binary").repartition("block")
    asked = blocks.mapInArrow(listed_pairs, "block long, pair long, n long, place int")
    counts = asked.groupBy("pair").agg(F.sum("n").alias("total"))
    # One row for each id of B, so at most as many as its vocabulary has.
    best = counts.groupBy(F.shiftright("pair", 32).alias("b")).agg(F.max("total").alias("most"))
    marked = counts.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("b")).select(
        "pair", F.when(F.col("total") == F.col("most"), -F.col("total")).otherwise(F.col("total")).alias("total"))
    answers = asked.join(marked, "pair").select("block", "place", "total")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(look_up, schema)
