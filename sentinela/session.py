"""Spark session settings and the shared working folder.

Jobs cut lineage and stage intermediate tables in the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("sentinela")

# Settings for batch and streaming jobs over notification data:
# adaptive execution re-plans joins and splits skewed partitions at run
# time; small Arrow batches keep whole ZIP archives from piling up in one
# Python worker.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "256m",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "sentinela",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A local session with neither gets a fresh private folder; a cluster
    session without a shared folder is an error, since executors could not
    read what another machine wrote to its local disk.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="sentinela-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    log.info("no spark.checkpoint.dir set; using %s for this local session", local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
