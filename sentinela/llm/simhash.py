"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most
``max_bits // SEGMENTS`` bits in one of ``SEGMENTS`` parts of the 64 bits.  For
each part a vantage-point tree splits the fingerprints by their Hamming
distance from chosen points.  By the triangle inequality only fingerprints
close to a split can have a partner on its other side, so those alone are sent
to both sides.  Any two fingerprints to be linked thus meet in a leaf, where
their full distance is checked.

A leaf returns links that join its groups (at most one per fingerprint), not
all pairs, and exact copies of a fingerprint are one member.  The trees are
fitted to a sample; every fingerprint is sent through them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.batches import by_size, staged, tidy
from sentinela.llm.components import connected_components

SEGMENTS = 3
#: Distinct fingerprints that shape the trees, and fingerprints that a leaf should hold.
SAMPLE = 20_000
LEAF = 4_000
SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without a word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    width = min(shingle, len(words))
    starts, ends = [0, *(b + 1 for b in blanks)], [*blanks, len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:], strict=False)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int32) > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(id, fingerprint) of every row."""

    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(frames, "t", 8 << 20):
            frame["fingerprint"] = np.array([fingerprint(t, shingle) for t in frame.pop("t")], np.int64)
            yield frame

    rows = df.select(F.col(key).cast("long").cast("string").alias("id"), F.col(text).cast("binary").alias("t"))
    return rows.mapInPandas(tidy(compute), "id string, fingerprint long").withColumn("id", F.col("id").cast("long"))


def _distance(values: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ point)


class VantageTree:
    """Splits 64-bit words into leaves so that words within ``radius`` bits share one."""

    def __init__(self, sample: np.ndarray, radius: int, leaf: int, seed: int):
        self.radius, self.leaves = radius, 0
        self.root = self._grow(sample, leaf, np.random.default_rng(seed))

    def _grow(self, values: np.ndarray, leaf: int, draw: np.random.Generator) -> tuple | int:
        best, cost = None, 0.8 * len(values) ** 2
        if len(values) > leaf:
            for point in draw.choice(values, 4):
                far = _distance(values, point)
                cut = int(np.median(far))
                inner, outer = far <= cut, far > cut - self.radius
                if (c := int(inner.sum()) ** 2 + int(outer.sum()) ** 2) < cost:
                    best, cost = (point, cut, inner, outer), c
        if best is None:
            self.leaves += 1
            return self.leaves - 1
        point, cut, inner, outer = best
        return point, cut, self._grow(values[inner], leaf, draw), self._grow(values[outer], leaf, draw)

    def route(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``values`` and the leaves they go to.

        Of two words within the radius whose distances from a vantage point
        lie on both sides of a cut, the outer one is at most ``radius`` beyond
        the inner one, so the inner one is sent outside as well.
        """
        rows, leaves, open_nodes = [], [], [(self.root, np.arange(len(values)))]
        while open_nodes:
            node, at = open_nodes.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                rows.append(at)
                leaves.append(np.full(len(at), node))
                continue
            point, cut, inner, outer = node
            far = _distance(values[at], point)
            open_nodes += [(inner, at[far <= cut]), (outer, at[far > cut - self.radius])]
        return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(leaves or [np.zeros(0, int)])


def segment(values: np.ndarray, part: int) -> np.ndarray:
    """One of ``SEGMENTS`` near-equal parts of each 64-bit word, the other bits cleared."""
    low, high = 64 * part // SEGMENTS, 64 * (part + 1) // SEGMENTS
    return values & np.uint64((1 << high) - (1 << low))


def leaf_links(ids: np.ndarray, values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join every group of words connected by at most ``max_bits`` bits; a node has at most three."""
    paired = np.zeros(len(values), bool)
    for start in range(0, len(values), 256):
        near = np.bitwise_count(values[start: start + 256, None] ^ values[None, start:]) <= max_bits
        near[np.arange(len(near)), np.arange(len(near))] = False
        paired[start: start + 256] |= near.any(axis=1)
        paired[start:] |= near.any(axis=0)
    left = np.flatnonzero(paired)
    links = []
    while len(left):
        group, frontier, left = [left[0]], [left[0]], left[1:]
        while frontier and len(left):
            near = _distance(values[left], values[frontier.pop()]) <= max_bits
            group += (found := left[near].tolist())
            frontier += found
            left = left[~near]
        members = np.sort(ids[group]).tolist()
        links += [(members[(i - 1) // 2], members[i]) for i in range(1, len(members))]
    return links


def fingerprint_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links between the ids of ``classes`` (id, fingerprint: distinct), whose components are exact."""
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).select("fingerprint").collect()
    values = np.array([r["fingerprint"] for r in sample], np.int64).view(np.uint64)
    leaf = max(8, LEAF * len(values) // max(1, total))
    trees = [VantageTree(segment(values, part), max_bits // SEGMENTS, leaf, part) for part in range(SEGMENTS)]

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = frame["fingerprint"].to_numpy().view(np.uint64)
            for part, tree in enumerate(trees):
                rows, leaves = tree.route(segment(words, part))
                yield frame.iloc[rows].assign(leaf=leaves * SEGMENTS + part)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        words = group["fingerprint"].to_numpy().view(np.uint64)
        return pd.DataFrame(leaf_links(group["id"].to_numpy(), words, max_bits), columns=["a", "b"], dtype="int64")

    members = classes.select("id", "fingerprint").mapInPandas(tidy(route), "id long, fingerprint long, leaf long")
    return members.groupBy("leaf").applyInPandas(search, "a long, b long")


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) of every row: the smallest id its fingerprint is linked to, itself included.

    Links join fingerprints that differ in at most ``max_bits`` bits.  Null
    and empty texts have fingerprint 0.  A row with a null id gets the
    component of its fingerprint, or null if no row of the component has an id.
    """
    rows = staged(fingerprints(df, key, text, shingle), "fingerprints")
    classes = staged(rows.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprint-classes")
    # Fingerprints are linked, not ids, so that one without an id links others all the same.
    roots = connected_components(fingerprint_links(classes.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits))
    linked = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("id").alias("smallest"))
    found = linked.join(smallest, "root").select("fingerprint", "smallest")
    labelled = classes.join(found, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "id").alias("component_id"))
    return rows.join(labelled, "fingerprint").select("id", "fingerprint", "component_id")


def as_hex(fingerprint: str) -> Column:
    """Sixteen lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
