"""Mixing sources to target weights by min-cost flow.

A document may belong to several sources.  Documents are first aggregated by
their membership pattern (the set of sources they are in), and the size of
each pattern flows to the quotas of its sources.  The first use of a document
is free, each further use costs more than the one before, so the cheapest flow
repeats as little as it can.  Documents are then chosen within each pattern by
a seeded hash until the pattern's flow is used up.

Only pattern totals reach the driver (one row per distinct set of sources).  The choice of documents compares each document's hash
with a threshold per pattern, found from histograms, so no pattern is ever
sorted or gathered in one task.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.batches import staged

MAX_PATTERNS = 50_000
PLACE_BITS = 36
PLACES = 1 << PLACE_BITS
BUCKET_BITS = 12
#: Share of a pattern's words that may be missing before smaller documents are looked for.
TOLERANCE = 0.002
TAKES = "array<struct<low: long, high: long, most: long>>"


def quotas(sizes: dict, weights: dict, total: float, max_repeats: int) -> dict:
    """Share ``total`` by weight, no source above ``max_repeats`` times its size; the excess is shared anew."""
    targets = dict.fromkeys(sizes, 0.0)
    free = {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    left = float(total)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] > max_repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in free}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        free -= full
    return targets


class Flow:
    """Min-cost flow by successive shortest paths, with Dijkstra over reduced costs."""

    def __init__(self, nodes: int):
        self.arcs: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def add(self, a: int, b: int, room: int, cost: int) -> int:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            self.arcs[x].append(len(self.to))
            self.to.append(y)
            self.room.append(r)
            self.cost.append(c)
        return len(self.to) - 2

    def run(self, source: int, sink: int) -> None:
        price = [0] * len(self.arcs)
        while True:
            far: list[float] = [float("inf")] * len(self.arcs)
            via = [-1] * len(self.arcs)
            far[source] = 0
            queue = [(0.0, source)]
            while queue:
                d, a = heapq.heappop(queue)
                if d > far[a]:
                    continue
                for e in self.arcs[a]:
                    b = self.to[e]
                    if self.room[e] > 0 and (step := d + self.cost[e] + price[a] - price[b]) < far[b]:
                        far[b], via[b] = step, e
                        heapq.heappush(queue, (step, b))
            if via[sink] < 0:
                return
            limit = max(x for x in far if x < float("inf"))
            price = [p + (d if d < float("inf") else limit) for p, d in zip(price, far, strict=True)]
            path, at = [], sink
            while at != source:
                path.append(via[at])
                at = self.to[via[at] ^ 1]
            moved = min(self.room[e] for e in path)
            for e in path:
                self.room[e] -= moved
                self.room[e ^ 1] += moved


def route(patterns: dict[tuple, int], targets: dict, max_repeats: int) -> dict[tuple, int]:
    """Words that each pattern gives to its sources; ``patterns`` holds each pattern's size."""
    names = {s: i for i, s in enumerate(targets, 2 + len(patterns))}
    flow = Flow(2 + len(patterns) + len(names))
    uses = {}
    for i, (pattern, size) in enumerate(patterns.items(), 2):
        uses[pattern] = [flow.add(0, i, size, use * use) for use in range(max_repeats)]
        for s in pattern:
            flow.add(i, names[s], max_repeats * size, 0)
    for s, i in names.items():
        flow.add(i, 1, round(targets[s]), 0)
    flow.run(0, 1)
    return {pattern: sum(flow.room[e ^ 1] for e in arcs) for pattern, arcs in uses.items()}


@dataclass
class Mix:
    """A mix that was planned: per source its size and target, per pattern how its documents are used.

    Every document of a pattern is used ``uses`` times, and once more for each of
    the ``takes`` whose range holds its place (a seeded 36-bit hash) and that
    allow its size.
    """

    sources: DataFrame  # source, source_size, target
    patterns: DataFrame  # pattern, uses, takes
    seed: int
    small: bool  # whether there are few enough sources and patterns to send both tables to all tasks

    def looked_up(self, table: DataFrame) -> DataFrame:
        return F.broadcast(table) if self.small else table


def text_size(text: str) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def _pattern(df: DataFrame, sources: str) -> Column:
    """The set of sources as text.  A null entry is a source of its own, as is a null in a plain text column."""
    col = F.col(sources)
    if not isinstance(df.schema[sources].dataType, T.ArrayType):
        col = F.array(col)
    return F.to_json(F.array_sort(F.array_distinct(F.coalesce(col, F.array(F.lit(None).cast("string"))))))


def _place(key: str, text: str, seed: int) -> Column:
    """36 bits that decide the order in which a pattern's documents are chosen.

    Equal keys share a place; documents without a key are told apart by their texts.
    """
    own = F.when(F.col(key).isNull(), F.xxhash64(F.lit(seed), F.col(text))).otherwise(F.xxhash64(F.lit(seed), F.col(key)))
    return F.shiftrightunsigned(own, 64 - PLACE_BITS)


def _fill(sized: DataFrame, state: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
    """Per pattern, given (low, room): the place where documents stop fitting, and the room left there.

    Documents from place ``low`` on that are no larger than ``room`` are taken in
    the order of their places.  Each round sums them in ``2^12`` buckets per
    pattern, finds the bucket where they pass the room and splits it again, so a
    pattern of any size is cut to a single place without sorting it.
    """
    search = {p: (low, room, 0, room) for p, (low, room) in state.items()}
    found = {}
    for step in range(PLACE_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        limits = F.broadcast(sized.sparkSession.createDataFrame(
            [(p, *s) for p, s in search.items()], "pattern string, low long, most long, part long, left long"))
        inside = ((F.shiftright("place", step + BUCKET_BITS) == F.col("part")) & (F.col("place") >= F.col("low"))
                  & (F.col("size") <= F.col("most")))
        sums = (sized.join(limits, "pattern").where(inside)
                .groupBy("pattern", "left", F.shiftright("place", step).alias("b")).agg(F.sum("size").alias("n"))
                .withColumn("passed", F.sum("n").over(Window.partitionBy("pattern").orderBy("b"))))
        over = F.min(F.when(F.col("passed") > F.col("left"), F.struct("b", (F.col("passed") - F.col("n")).alias("before"))))
        rows = {r["pattern"]: r for r in sums.groupBy("pattern").agg(over.alias("at"), F.sum("n").alias("all")).collect()}
        for p, (low, most, _, left) in list(search.items()):
            if p in rows and rows[p]["at"]:
                search[p] = (low, most, rows[p]["at"]["b"], left - rows[p]["at"]["before"])
            else:
                found[p] = (PLACES, left - (rows[p]["all"] if p in rows else 0))
                del search[p]
        if not search:
            break
    return found | {p: (place, left) for p, (_, _, place, left) in search.items()}


def _takes(sized: DataFrame, wanted: dict[str, int], uses: dict[str, int], max_repeats: int) -> dict[str, list[tuple[int, int, int]]]:
    """Per pattern, which documents are used once more so that they add up to ``wanted`` words: (from place, to place, largest size).

    A document that no longer fits is passed over and smaller ones behind it go
    on; after the last one the next use of the first begins, as far as
    ``max_repeats`` allows.  So one very long document keeps no source from its
    target.  At the end one document more may be used if that comes nearer.
    """
    takes: dict[str, list[tuple[int, int, int]]] = {p: [] for p in wanted}
    passes = dict(uses)
    state, gaps = {p: (0, n) for p, n in wanted.items()}, {}
    while state:
        onward = {}
        for p, (place, left) in _fill(sized, state).items():
            low, room = state[p]
            takes[p].append((low, place, room))
            passes[p] += place == PLACES
            if left > TOLERANCE * wanted[p] and passes[p] < max_repeats:
                onward[p] = (place % PLACES, left)
            elif left:
                gaps[p] = left
        state = onward
    if gaps:
        spark = sized.sparkSession
        plan = F.broadcast(spark.createDataFrame([(p, uses[p], takes[p], left) for p, left in gaps.items()],
                                                 f"pattern string, uses long, takes {TAKES}, left long"))
        off = F.abs(F.col("size") - F.col("left"))
        nearest = (sized.join(plan, "pattern").where((off < F.col("left")) & (_uses("place", "size") < max_repeats))
                   .groupBy("pattern").agg(F.min(F.struct(off, "place", "size")).alias("at")).collect())
        for r in nearest:
            takes[r["pattern"]].append((r["at"]["place"], r["at"]["place"] + 1, r["at"]["size"]))
    return takes


def _uses(place: Column | str, size: Column | str) -> Column:
    """How often a document is used, by the columns ``uses`` and ``takes`` of its pattern."""
    place, size = (F.col(c) if isinstance(c, str) else c for c in (place, size))
    taken = F.filter("takes", lambda t: (place >= t["low"]) & (place < t["high"]) & (size <= t["most"]))
    return F.col("uses") + F.size(taken)


def plan_mix(
    df: DataFrame, key: str = "doc_id", text: str = "text", sources: str = "source",
    weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17,
) -> Mix:
    """Plan a mix that has as many words as ``df``, its sources sharing them by weight.

    Sources in code-point order (null last) take the ``weights`` in turn.  No
    source is to give more than ``max_repeats`` times its size.  An empty table
    gives an empty plan.  Repeated rows are used alike, and so are documents
    whose ids have the same place.

    A source whose documents belong to no other source gives its target; only
    patterns that share a source with another pattern go through the flow.  At
    most ``MAX_PATTERNS`` of those are taken.
    """
    spark = df.sparkSession
    sized = staged(df.select(_pattern(df, sources).alias("pattern"), text_size(text).alias("size"),
                             _place(key, text, seed).alias("place")), "mix-sizes")
    totals = sized.groupBy("pattern").agg(F.sum("size").alias("n")).collect()
    patterns = {tuple(json.loads(r["pattern"])): r["n"] for r in totals}
    texts = {tuple(json.loads(r["pattern"])): r["pattern"] for r in totals}
    sizes: dict[str | None, int] = {}
    for pattern, n in patterns.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + n
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    share = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets = quotas(sizes, share, sum(patterns.values()), max_repeats)
    shared = {s for pattern in patterns if len(pattern) > 1 for s in pattern}
    flowing = {p: n for p, n in patterns.items() if shared.intersection(p)}
    if len(flowing) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} overlapping sets of sources; group the sources first")
    given = {p: round(targets[p[0]]) for p in patterns if p not in flowing}
    given |= route(flowing, {s: targets[s] for s in order if s in shared}, max_repeats)
    uses = {texts[p]: given[p] // n if n else 0 for p, n in patterns.items()}
    wanted = {texts[p]: given[p] - uses[texts[p]] * n for p, n in patterns.items()}
    takes = _takes(sized, {p: n for p, n in wanted.items() if n}, uses, max_repeats)
    return Mix(
        spark.createDataFrame([(s, sizes[s], targets[s]) for s in order],
                              "source string, source_size long, target double"),
        spark.createDataFrame([(p, n, takes.get(p, [])) for p, n in uses.items()], f"pattern string, uses long, takes {TAKES}"),
        seed, len(patterns) <= MAX_PATTERNS)


def use_counts(df: DataFrame, mix: Mix, key: str = "doc_id", text: str = "text", sources: str = "source") -> DataFrame:
    """Every row of ``df`` with ``uses``, how often the mix takes it, replacing a column of that name.

    Documents aren't moved for that unless there are more than ``MAX_PATTERNS`` sets of sources.
    """
    plan = mix.looked_up(mix.patterns.withColumnRenamed("pattern", "__pattern"))
    uses = _uses(_place(key, text, mix.seed), text_size(text))
    others = df.select([F.col(f"`{c}`").alias(f"__own_{c}") if c.lower() == "takes" else F.col(f"`{c}`")
                        for c in df.columns if c.lower() != "uses"])
    joined = others.join(plan, _pattern(df, sources) == F.col("__pattern")).withColumn("uses", uses).drop("__pattern", "takes")
    return joined.withColumnsRenamed({f"__own_{c}": c for c in df.columns})
