"""Token ids packed into rows of one length for training, by best-fit decreasing.

Documents longer than a row are split at row length, losing nothing.  The
pieces of a window of documents are placed from the longest to the shortest,
each into the fullest row that still has room for it; a segment tree over the
rooms that rows have left finds that row in a few steps.  Packing happens where
the documents lie, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.batches import by_size
from sentinela.llm.bpe import PATTERN, WordEncoder

LENGTH = 2048
#: Bytes of text whose documents are packed together.
WINDOW = 8 << 20
#: Distinct words whose ids a task remembers.
REMEMBERED = 200_000

SCHEMA = ("doc_ids array<long>, doc_offsets array<int>, cu_seqlens array<int>, n_tokens int, "
          "ids binary, position_ids binary")


class Rooms:
    """Rows by the room they have left, under a segment tree that counts them."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``size``, and its room."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Pieces of each row; ``sizes`` are between 1 and ``length``."""
    rooms, rows = Rooms(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = rooms.take(sizes[piece])
        if found is None:
            found = len(rows), length
            rows.append([])
        row, room = found
        rows[row].append(piece)
        rooms.put(row, room - sizes[piece])
    return rows


def pack_window(keys: list, ids: list[np.ndarray], length: int) -> pd.DataFrame:
    """Packed rows of one window of documents; unused places hold id 0 and position 0."""
    pieces = [(doc, start, min(length, len(tokens) - start))
              for doc, tokens in enumerate(ids) for start in range(0, len(tokens), length)]
    out = []
    for row in best_fit([size for *_, size in pieces], length):
        matrix, positions = np.zeros((2, length), "<u4")
        ends = np.cumsum([0, *(pieces[p][2] for p in row)]).tolist()
        for p, at in zip(row, ends, strict=False):
            doc, start, size = pieces[p]
            matrix[at: at + size] = ids[doc][start: start + size]
            positions[at: at + size] = np.arange(size)
        out.append(([keys[pieces[p][0]] for p in row], [pieces[p][1] for p in row], ends, ends[-1],
                    matrix.tobytes(), positions.tobytes()))
    return pd.DataFrame(out, columns=["doc_ids", "doc_offsets", "cu_seqlens", "n_tokens", "ids", "position_ids"])


def pack_documents(
    df: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", length: int = LENGTH
) -> DataFrame:
    """Rows of ``length`` token ids that hold all texts of ``df``.

    ``ids`` and ``position_ids`` are little-endian 32-bit numbers; positions
    start again at 0 with each segment.  Segment i lies between entries i and
    i + 1 of ``cu_seqlens``, belongs to ``doc_ids[i]`` and starts at token
    ``doc_offsets[i]`` of it.  Null and empty texts have no tokens and appear
    in no row; repeated rows are packed as often as they occur.
    """
    rows = df.select(F.col(key).cast("long").alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    split = regex.compile(PATTERN).findall

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(vocabulary)
        for frame in by_size(frames, "t", WINDOW):
            if len(encoder) > REMEMBERED:
                encoder.clear()
            ids = [np.frombuffer(b"".join(map(encoder.__getitem__, split(t))), "<u4") for t in frame["t"]]
            keys = [None if pd.isna(k) else int(k) for k in frame["k"]]
            yield pack_window(keys, ids, length)

    return rows.mapInPandas(pack, SCHEMA)
