"""Spelling variants grouped: words one edit apart, and the frequent word that a rare one stands for.

A word becomes a vector of letter counts.  One inserted, deleted or replaced
letter moves it by at most two in L1 distance: at most one count rises by one
and at most one falls by one.  K-d trees over these vectors answer which words
can be that near, one tree for each pair of lengths that an edit connects:
words of the same length and words one letter longer.  Whole boxes are passed
over, and the letter order of what is left is compared.

On a cluster the upper levels of a tree deal the words of one length to cells
of about ``CELL`` words.  They are fitted to a bounded sample, which changes
only how even the cells are.  A word is sent to each cell that one edit can
reach, and a cell is searched by a tree of its own in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.batches import staged

#: Letters from A to Z in both cases and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
BINS = 32
LEAF = 64
CELL = 60_000
SAMPLE = 40_000


def letter_runs(df: DataFrame, text: str = "text", min_length: int = 1) -> DataFrame:
    """Every maximal run of at least ``min_length`` letters as a row with ``word`` in place of the text, A-Z in lower case.

    Other columns stay.  A null or empty text has no runs.
    """
    others = [c for c in df.columns if c.lower() not in ("word", text.lower())]
    upper = "".join(map(chr, range(65, 91)))
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return df.select(*[F.col(f"`{c}`") for c in others], F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower()))


@dataclass(frozen=True)
class Split:
    """Words with at most ``most`` of a letter go to ``low``, the others to ``high``."""

    letter: int
    most: int
    low: Split | int
    high: Split | int


def codes_of(words: list[str], length: int) -> np.ndarray:
    """(words, length): the code points of words of one length."""
    return np.array(words, f"U{length}").view(np.uint32).reshape(-1, length)


def count_letters(codes: np.ndarray) -> np.ndarray:
    """(words, BINS): how often each letter occurs; letters other than a to z share the last six bins."""
    bins = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % 6).astype(np.int64)
    flat = np.bincount((bins + np.arange(len(codes))[:, None] * BINS).ravel(), minlength=len(codes) * BINS)
    return flat.reshape(-1, BINS).astype(np.int32)


def grow(counts: np.ndarray, leaf: int) -> tuple[Split | int, int]:
    """A tree whose leaves, numbered from 0, hold at most ``leaf`` of the vectors where splits can part them; its number of leaves."""
    made = 0

    def part(rows: np.ndarray) -> Split | int:
        nonlocal made
        if len(rows) > leaf:
            held = counts[rows]
            shares = np.stack([(held <= most).mean(axis=0) for most in range(4)])
            most, letter = np.unravel_index(np.argmin(abs(shares - 0.5)), shares.shape)
            if 0 < shares[most, letter] < 1:
                low = held[:, letter] <= most
                return Split(int(letter), int(most), part(rows[low]), part(rows[~low]))
        made += 1
        return made - 1

    return part(np.arange(len(counts))), made


def reach(tree: Split | int, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, vectors that may have a neighbour in its box), the neighbour's counts being at most ``more`` higher and ``fewer`` lower."""

    def down(node: Split | int, rows: np.ndarray, above: np.ndarray, below: np.ndarray,
             box: dict[int, tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
        if not len(rows):
            return
        if isinstance(node, int):
            yield node, rows
            return
        held = counts[rows, node.letter]
        least, most = box.get(node.letter, (0, 1 << 30))
        excess = below + np.maximum(0, held - node.most) - np.maximum(0, held - most)
        lack = above + np.maximum(0, node.most + 1 - held) - np.maximum(0, least - held)
        low, high = excess <= fewer, lack <= more
        yield from down(node.low, rows[low], above[low], excess[low], box | {node.letter: (least, node.most)})
        yield from down(node.high, rows[high], lack[high], below[high], box | {node.letter: (node.most + 1, most)})

    none = np.zeros(len(counts), np.int32)
    yield from down(tree, np.arange(len(counts)), none, none, {})


def _signature(counts: np.ndarray) -> np.ndarray:
    """Two bits a letter, for one and for two of it: an edit changes at most two bits."""
    bits = np.uint64(1) << np.arange(BINS, dtype=np.uint64)
    return ((counts > 0) @ bits) | (((counts > 1) @ bits) << np.uint64(BINS))


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows of code points differ by exactly one replaced letter or, if the second is longer, by one inserted letter."""
    if shorter.shape[1] == longer.shape[1]:
        return (shorter != longer).sum(axis=1) == 1
    front = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= shorter.shape[1]


def near_pairs(seekers: list[str], words: list[str], itself: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the seekers and words one edit apart.

    All ``words`` have one length; all seekers have the same or are one letter
    shorter.  ``itself``: the seekers are the words, and each pair is wanted once.
    """
    if not seekers or not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes, sought = codes_of(words, len(words[0])), codes_of(seekers, len(seekers[0]))
    counts, wanted = count_letters(codes), count_letters(sought)
    signs, marks = _signature(counts), _signature(wanted)
    tree, leaves = grow(counts, LEAF)
    homes = [np.zeros(0, np.int64)] * leaves
    for leaf, rows in reach(tree, counts, 0, 0):
        homes[leaf] = rows
    same = sought.shape[1] == codes.shape[1]
    found = [(np.zeros(0, np.int64),) * 2]
    for start in range(0, len(seekers), 1 << 15):
        for leaf, rows in reach(tree, wanted[start:start + (1 << 15)], 1, int(same)):
            home, rows = homes[leaf], rows + start
            i, j = np.nonzero(np.bitwise_count(marks[rows][:, None] ^ signs[home]) <= 1 + same)
            i, j = rows[i], home[j]
            if itself:
                i, j = i[i < j], j[i < j]
            close = one_edit(sought[i], codes[j])
            found.append((i[close], j[close]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def summarise(words: np.ndarray, n: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """For each word in a pair (a, b): how many it is near to, and the most frequent of them, the first in code-point order of equals."""
    one, other = np.concatenate([a, b]), np.concatenate([b, a])
    place = np.empty(len(words), np.int64)
    place[np.lexsort([words, -n])] = np.arange(len(words))
    order = np.lexsort([place[other], one])
    one, other = one[order], other[order]
    first = np.flatnonzero(np.diff(one, prepend=-1))
    return pa.table({"word": words[one[first]].tolist(), "n_near": np.diff([*first, len(one)]).astype(np.int64),
                     "best_n": n[other[first]], "best": words[other[first]].tolist()}, FOUND)


FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) for every word of ``words`` (word, n) that another one is one edit away from."""
    lengths = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > CELL).collect()
    total = sum(r["count"] for r in lengths)
    trees: dict[int, Split | int] = {}
    for length, count in lengths:
        # Hashes pick the sample, so a rerun deals the words alike; its size doesn't grow with the table.
        share = max(1000, SAMPLE * count // total)
        picked = words.where(F.length("word") == length).orderBy(F.xxhash64("word")).limit(share).select("word").collect()
        counts = count_letters(codes_of([r["word"] for r in picked], length))
        trees[length] = grow(counts, max(1, len(picked) * CELL // count))[0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            sizes = np.array([len(w) for w in table["word"].to_pylist()], np.int64)
            for length in np.unique(sizes).tolist():
                own = table.take(np.flatnonzero(sizes == length))
                counts = count_letters(codes_of(own["word"].to_pylist(), length))
                home = np.zeros(len(own), np.int64)
                for cell, rows in reach(trees.get(length, 0), counts, 0, 0):
                    home[rows] = cell
                # Of two cells with words of one length, the later one searches for pairs between them.
                visits = [(length, cell, rows[home[rows] <= cell]) for cell, rows in reach(trees.get(length, 0), counts, 1, 1)]
                visits += [(length + 1, cell, rows) for cell, rows in reach(trees.get(length + 1, 0), counts, 1, 0)]
                for of, cell, rows in visits:
                    sent = own.take(rows)
                    for name, value in (("length", np.full(len(rows), of)), ("cell", np.full(len(rows), cell)),
                                        ("home", (of == length) & (home[rows] == cell))):
                        sent = sent.append_column(name, pa.array(value))
                    yield from sent.to_batches()

    def search(cell: pa.Table) -> pa.Table:
        words, n = cell["word"].to_pylist(), cell["n"].to_numpy()
        sizes, home = np.array([len(w) for w in words]), cell["home"].to_numpy()
        length = cell["length"][0].as_py()
        homes = np.flatnonzero(home)
        targets, pairs = [words[i] for i in homes], []
        for seekers in (homes, np.flatnonzero(~home & (sizes == length)), np.flatnonzero(sizes < length)):
            a, b = near_pairs([words[i] for i in seekers], targets, itself=seekers is homes)
            pairs.append((seekers[a], homes[b]))
        a, b = map(np.concatenate, zip(*pairs, strict=True))
        return summarise(np.array(words), n, a, b)

    found = (words.mapInArrow(deal, "word string, n long, length long, cell long, home boolean")
             .groupBy("length", "cell").applyInArrow(search, "word string, n_near long, best_n long, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.less")).alias("best_n"), F.col("b.best").alias("best"))


def spelling_groups(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): the words of ``occurrences``, one row each, grouped by spelling.

    ``occurrences`` has one row for each time that a ``word`` occurs.  Words
    shorter than ``min_length`` or rarer than ``min_count`` are left out.
    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them (of equals, the first in code-point
    order) if it occurs at least ``dominance`` times as often, else null;
    ``root`` is where the forms lead.  Null words are left out; an empty table
    gives an empty one; other columns are ignored.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variants")
    counted = (occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_count))
    words = staged(counted, "words")
    formed = F.col("best_n") >= dominance * F.col("n")
    grouped = staged(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best")).alias("form"), F.when(formed, F.col("best_n")).alias("form_n")), "forms")
    # Counts rise with every step to a form, so the paths are short; each round doubles the steps taken.
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
