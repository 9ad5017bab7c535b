"""Outputs of a run that become visible together.

Each output is written to a version folder of its own (see
:mod:`sentinela.sources.versions`), where no reader looks yet.  One small record
then names the folders of all outputs.  Writing it is the only step that changes
what readers see, so they get all outputs of one run or all of an earlier one,
and a run that stops before it leaves the earlier outputs in force.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sentinela.sources.versions import new_version, read_latest

RECORD = "published"


def publish(spark: SparkSession, out_dir: str, outputs: Mapping[str, str]) -> None:
    """Put ``outputs`` (name to folder under ``out_dir``) in force, all at once.

    The record holds one JSON line for each output, with its folder relative to
    ``out_dir``, for readers without Spark.
    """
    root = f"{out_dir.rstrip('/')}/"
    strangers = [path for path in outputs.values() if not path.startswith(root)]
    if strangers:
        raise ValueError(f"outputs outside {out_dir}: {strangers}")
    rows = [(name, path.removeprefix(root)) for name, path in sorted(outputs.items())]
    spark.createDataFrame(rows, "name string, path string").coalesce(1).write.json(new_version(f"{root}{RECORD}"))


def published(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Name and folder of every output in force; empty before the first run."""
    record = read_latest(spark, f"{out_dir.rstrip('/')}/{RECORD}", "json")
    return {} if record is None else {r["name"]: f"{out_dir.rstrip('/')}/{r['path']}" for r in record.collect()}


def read_published(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame | None:
    """The output ``name`` in force, or None."""
    path = published(spark, out_dir).get(name)
    return None if path is None else spark.read.format(fmt).options(**options).load(path)
