"""Versioned outputs: every write lands in a fresh folder and readers take the latest complete one.

Jobs never delete what an earlier run left behind.  A write goes to
``<path>/version=<sortable id>``; Spark's commit protocol marks it complete
with ``_SUCCESS`` only when every task has committed, so a reader that takes
the greatest complete version sees each output whole, never a half-written
one, and a new version replaces the previous one for every reader at once.
Old versions stay until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="


def new_version(path: str, order: int | None = None) -> str:
    """A fresh version folder under ``path``; names sort by ``order`` (or time), then randomly."""
    key = f"{order:020d}" if order is not None else dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/{PREFIX}{key}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The greatest complete version folder under ``path``, or None."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root)
         if s.isDirectory() and s.getPath().getName().startswith(PREFIX)),
        reverse=True)
    jvm = spark.sparkContext._jvm
    for name in names:
        candidate = f"{path.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{candidate}/_SUCCESS")):
            return candidate
    return None


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame | None:
    """The latest complete version under ``path`` read with ``fmt``, or None."""
    latest = latest_version(spark, path)
    if latest is None:
        return None
    return spark.read.format(fmt).options(**options).load(latest)
