"""Helpers for Python stages: frames bounded by text size, and staged tables."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.session import run_dir


Batch = TypeVar("Batch")


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers live on between stages and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tidy(run: Callable[[Iterator[Batch]], Iterator[Batch]]) -> Callable[[Iterator[Batch]], Iterator[Batch]]:
    """``run``, giving back memory after each batch that it returns and at its end."""

    @functools.wraps(run)
    def tidied(batches: Iterator[Batch]) -> Iterator[Batch]:
        for batch in run(batches):
            yield batch
            del batch
            give_back_memory()
        give_back_memory()

    return tidied


def with_text_ids(df: DataFrame) -> DataFrame:
    """``df`` with 64-bit numbers as text: in a pandas frame, a null beside them would round large ones."""
    return df.select([F.col(f"`{c}`").cast("string").alias(c) if kind == "bigint" else F.col(f"`{c}`") for c, kind in df.dtypes])


def by_size(frames: Iterator[pd.DataFrame], column: str, limit: int) -> Iterator[pd.DataFrame]:
    """Regroup ``frames`` so that each holds about ``limit`` characters or bytes of ``column``.

    Small frames are merged and large ones cut between rows; a single longer
    text forms a frame of its own.
    """
    held, size = [], 0
    for frame in frames:
        ends = np.cumsum([0 if t is None else len(t) for t in frame[column]])
        start = 0
        while start < len(frame):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit - size, side="right")))
            held.append(frame.iloc[start:stop])
            size += int(ends[stop - 1] - base)
            start = stop
            if start < len(frame) or size >= limit:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps don't compute it again."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
