"""CSV outputs: the ordered regional slice and the delay curve.

Values are written as they are: no trimming, quotes escaped by doubling,
empty text written as an empty field.  Each write lands in a fresh version
folder (see :mod:`sentinela.sources.versions`), so an earlier output is
replaced for readers only once the new one is complete, and nothing is
deleted; jobs call these writers only after every guard has passed.
"""

from __future__ import annotations

import os
import tempfile
import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.sources.versions import new_version

#: Rows that a task holds while it packs them, some 20 MB.
PACKED_ROWS = 1 << 16

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, order: Sequence[Column | str] = (), single_file: bool = True) -> str:
    """Write ``df`` as CSV ordered by ``order`` into a new version folder under ``path``; return it.

    ``single_file`` produces one file, as downstream consumers expect, sorted
    by the one task that writes it.  Without it the
    rows are range-partitioned and each part file holds one ordered range,
    so parts read in name order are globally sorted.
    """
    out = df.repartition(1) if single_file else df
    if order:
        # A single partition is sorted in place: merged partitions need not keep the order they had.
        out = out.sortWithinPartitions(*order) if single_file else out.orderBy(*order)
    target = new_version(path)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)
    return target


def _packed(keys: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows with equal ``keys`` as compressed blocks, gathered from ``PACKED_ROWS`` rows at a time."""
    def pack(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        places: dict[tuple, list[int]] = {}
        for i, key in enumerate(zip(*(table[k].to_pylist() for k in keys), strict=True)):
            places.setdefault(key, []).append(i)
        blocks = []
        for at in places.values():
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, table.schema) as stream:
                stream.write_table(table.take(pa.array(at)))
            blocks.append(zlib.compress(out.getvalue(), 1))
        columns = [pa.array(values, pa.string()) for values in zip(*places, strict=True)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(blocks, pa.binary())], names=[*keys, "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n = [], 0
        for batch in batches:
            if batch.num_rows:
                rows.append(batch)
                n += batch.num_rows
            if n >= PACKED_ROWS:
                yield pack(rows)
                rows, n = [], 0
        if rows:
            yield pack(rows)

    return run


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all blocks by key, nulls last; the blocks wait in a temporary file, only their places in memory."""
    folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    with tempfile.TemporaryFile(dir=folder or None) as waiting:
        places = []
        for batch in batches:
            *keys, blocks = batch.columns
            for *key, block in zip(*(k.to_pylist() for k in keys), blocks, strict=True):
                places.append(([(k is None, k or "") for k in key], waiting.tell(), waiting.write(block.as_buffer())))
        for _, start, size in sorted(places):
            waiting.seek(start)
            yield from pa.ipc.open_stream(zlib.decompress(waiting.read(size)))


def write_slice(sliced: DataFrame, path: str, single_file: bool = True) -> str:
    """The slice sorted by epidemiological year, then week, as text, nulls last.

    The one task that writes a single file gets compressed blocks of rows of the
    same week, keeps them on its disk and reads them in order, so its memory
    doesn't grow with the slice.
    """
    keys = ["ANO_EPI", "SE"]
    order = [F.col(k).asc_nulls_last() for k in keys]
    if not single_file:
        return write_csv(sliced, path, order, single_file=False)
    blocks = sliced.mapInArrow(_packed(keys), "ANO_EPI string, SE string, block binary")
    target = new_version(path)
    (blocks.repartition(1).mapInArrow(_in_order, sliced.schema)
     .write.mode("errorifexists").options(**CSV_OPTIONS).csv(target))
    return target


def write_curve(curve: DataFrame, path: str) -> str:
    """The 201-row curve ordered by dias, in one file."""
    return write_csv(curve, path, ["dias"], single_file=True)
