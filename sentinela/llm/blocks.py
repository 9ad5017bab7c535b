"""Consecutive documents packed into compressed blocks, so that they cross the network once and compactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame


def cut(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.Table]:
    """Rows regrouped so that their texts fill about ``limit`` bytes; a longer text stands alone."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[text]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit - size, side="right")))
            held.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1] - base)
            start = stop
            if start < len(batch) or size >= limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def write(table: pa.Table) -> bytes:
    """Rows as one compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(block: bytes) -> pa.Table:
    """The rows of a block."""
    with pa.ipc.open_stream(block) as rows:
        return rows.read_all()


def named(block: bytes) -> int:
    """A name made from the content, so a block built again after a lost executor keeps it."""
    return xxhash.xxh64_intdigest(block) - 2**63


def text_blocks(df: DataFrame, text: str, limit: int) -> DataFrame:
    """(block: long, rows: binary): the rows of ``df`` in blocks of about ``limit`` bytes of ``text``, which has no null.

    The result is partitioned by block.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cut(batches, text, limit):
            rows = write(table)
            yield pa.RecordBatch.from_pydict({"block": [named(rows)], "rows": [rows]})

    return df.mapInArrow(pack, "block long, rows binary").repartition("block")
