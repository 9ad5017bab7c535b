"""Exact nearest neighbours by inner product, as a block matrix join.

Queries and candidates meet in tiles.  In a tile all products are first formed
from vectors rounded to 8 bits, together with a bound on the rounding error.
A pair survives if its product could still be among the query's best; only
survivors are computed again in double precision.  Each tile returns its best
candidates per query and heaps merge them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Candidates and queries per tile, and the least number of candidate tiles.
TILE = 16_384
QUERIES = 16_384
MIN_TILES = 64


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as whole numbers from -127 to 127 and a scale each, the norms of both parts: rounded and error."""
    scale = np.abs(vectors).max(axis=1, initial=0) / 127
    scale[scale == 0] = 1
    whole = np.rint(vectors / scale[:, None])
    error = np.linalg.norm(vectors - whole * scale[:, None], axis=1)
    return whole.astype(np.int8), scale, np.linalg.norm(whole, axis=1) * scale, error


def tile_best(queries: np.ndarray, asked: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[list]:
    """For each query its ``k`` best rows of the tile as (-score, id), best first; never the query's own id."""
    # Of equal vectors only the k + 1 smallest ids can be among the best, one of them being the query's own.
    order = np.lexsort((ids, *rows.T))
    changed = np.r_[True, (rows[order][1:] != rows[order][:-1]).any(axis=1)] if len(rows) else np.zeros(0, bool)
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(changed, np.arange(len(order)), 0))
    order = order[rank <= k]
    rows, ids = rows[order], ids[order]
    r_whole, r_scale, r_norm, r_error = rounded(rows)
    q_whole, q_scale, _, q_error = rounded(queries)
    norms = np.linalg.norm(queries, axis=1)
    right = r_whole.T.astype(np.float32)
    for start in range(0, len(queries), 512):
        part = slice(start, start + 512)
        # Products of 8-bit numbers are whole; 32-bit floats hold them exactly up to 1,040 dimensions.
        near = (q_whole[part].astype(np.float32) @ right) * q_scale[part, None] * r_scale
        slack = q_error[part, None] * r_norm + norms[part, None] * r_error
        slack += 1e-6 * norms[part, None] * (r_norm + r_error)
        own = asked[part, None] == ids
        least = np.where(own, -np.inf, near - slack)
        enough = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(near), -np.inf)
        q, r = np.nonzero((near + slack >= enough[:, None]) & ~own)
        exact = np.einsum("ij,ij->i", queries[part][q], rows[r])
        bounds = np.searchsorted(q, np.arange(len(near) + 1))
        for a, b in zip(bounds, bounds[1:], strict=False):
            yield heapq.nsmallest(k, zip((-exact[a:b]).tolist(), ids[r[a:b]].tolist(), strict=True))


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest(
    df: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` largest inner products for each query, ties to the smaller id.

    Every row but the query's own is a candidate.  Rows with a null id, and
    vectors that are null, zero or hold null or non-finite components, take no
    part; vectors meet only those of their own length.  Rows with equal ids
    are one candidate each, and none for a query of that id.
    """
    rows = df.where(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    tiles = max(MIN_TILES, -(-sizes["rows"] // TILE))
    blocks = max(1, -(-sizes["queries"] // QUERIES))
    place = F.xxhash64("id", F.lit("tile"))
    candidates = rows.select("id", "v", F.size("v").alias("d"), F.pmod(place, F.lit(tiles)).cast("int").alias("tile"),
                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = rows.where("asks").select(
        "id", "v", F.size("v").alias("d"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
        F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int").alias("block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame(columns=["query_id", "scores", "ids"], dtype=object)
        best = list(tile_best(np.stack(asked["v"]), asked["id"].to_numpy(), np.stack(held["v"]), held["id"].to_numpy(), k))
        return pd.DataFrame({"query_id": asked["id"], "scores": [[s for s, _ in b] for b in best],
                             "ids": [[i for _, i in b] for b in best]})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for query, found in zip(frame["query_id"], frame["found"], strict=True):
                lists = [zip(f["scores"], f["ids"], strict=True) for f in found]
                best = heapq.nsmallest(k, heapq.merge(*lists))
                out += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
            yield pd.DataFrame(out, columns=["query_id", "rank", key, "score"])

    by = ["d", "tile", "block"]
    found = queries.distinct().groupBy(*by).cogroup(candidates.groupBy(*by)).applyInPandas(
        search, "query_id long, scores array<double>, ids array<long>")
    return (found.groupBy("query_id").agg(F.collect_list(F.struct("scores", "ids")).alias("found"))
            .mapInPandas(merge, f"query_id long, rank int, {key} long, score double"))
