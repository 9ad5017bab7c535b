"""Jobs that publish one table for others to use.

Each result is checked before anything is written, and goes to a new version
folder: readers (``sources.versions.read_latest``) keep the earlier output until
the new one is whole, so a job that stops or fails can simply run again.
Every function returns the published rows, read from what it wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.plans.run import EMPTY_SLICE, RunFailed
from sentinela.schema import SMALL_COHORT
from sentinela.session import run_dir
from sentinela.sources.archives import archive_audit, archive_extract, current_deliveries, land_archives
from sentinela.sources.lines import land_lines, write_landed, yearly_files
from sentinela.sources.releases import publish
from sentinela.sources.sinks import write_curve, write_slice
from sentinela.sources.versions import new_version

log = logging.getLogger("sentinela.run")

#: At most so many left-out files or archives are named in the log; the written reports hold all of them.
LOGGED = 100


def publish_slice(sliced: DataFrame, out_dir: str) -> DataFrame:
    """Write a regional slice as one sorted CSV; fail if it is empty.

    The rows are staged in the shared folder first, so the check, the CSV and
    the caller all use one computation.
    """
    spark = sliced.sparkSession
    staged = run_dir(spark, "slice")
    sliced.write.parquet(staged)
    rows = spark.read.schema(sliced.schema).parquet(staged)
    if rows.isEmpty():
        raise RunFailed(EMPTY_SLICE)
    write_slice(rows, out_dir)
    return rows


def publish_curve(curve: DataFrame, out_dir: str, small_cohort: int = SMALL_COHORT) -> DataFrame:
    """Write a delay curve as one CSV ordered by dias; warn if it rests on fewer than ``small_cohort`` cases.

    A curve without any mature case fails before it is written.
    """
    # One row for each delay up to the cap: 201.
    rows = curve.collect()
    if rows and rows[0]["n_base"] < small_cohort:
        log.warning("only %d mature cases; F(d) may be unstable", rows[0]["n_base"])
    fixed = curve.sparkSession.createDataFrame(rows, curve.schema)
    write_curve(fixed, out_dir)
    return fixed


def publish_landing(lines: DataFrame, out_dir: str) -> DataFrame:
    """Land the raw lines of all yearly files, each file once.

    ``landed`` (partitioned by file), ``quarantine`` (over-long lines with file and
    line number) and ``left_out`` (files with the required columns that they lack)
    become visible together (``sources.releases``).
    """
    spark = lines.sparkSession
    landing = land_lines(yearly_files(lines))
    outputs = {name: new_version(f"{out_dir}/{name}") for name in ("left_out", "quarantine")}
    landing.layout.write.parquet(outputs["left_out"])
    for row in spark.read.parquet(outputs["left_out"]).limit(LOGGED).collect():
        log.warning("%s is left out: no column %s", *row)
    landing.quarantine.write.parquet(outputs["quarantine"])
    outputs["landed"] = write_landed(landing.rows, f"{out_dir}/landed")
    publish(spark, out_dir, outputs)
    return spark.read.schema(landing.rows.schema).parquet(outputs["landed"]).select(landing.rows.columns)


def record_statuses(archives: DataFrame, out_dir: str) -> DataFrame:
    """Write the status of every archive to ``<out_dir>/archive_status`` and log the rejected ones.

    The record is complete before anything is unpacked, and stays if a later step fails.
    """
    target = new_version(f"{out_dir}/archive_status")
    archive_audit(archives).write.parquet(target)
    audit = archives.sparkSession.read.parquet(target)
    for row in audit.where("status <> 'ok'").select("path", "status").limit(LOGGED).collect():
        log.warning("%s is rejected: %s", *row)
    return audit


def extract_recorded(archives: DataFrame, out_dir: str) -> DataFrame:
    """Rows of every valid archive, unpacked after the status of all archives is on record."""
    record_statuses(archives, out_dir)
    return archive_extract(archives)


def merge_deliveries(archives: DataFrame, out_dir: str) -> DataFrame:
    """Write the national table from each year's latest valid delivery, all years replaced at once.

    Archives are checked once, and only the current ones are unpacked.
    """
    audit = record_statuses(archives, out_dir)
    # At most one delivery for each two-digit year.
    current = [r["path"] for r in current_deliveries(audit).collect()]
    rows = land_archives(archives.where(F.col("path").isin(current)), audited=True)[0]
    target = write_landed(rows, f"{out_dir}/landed", "source_file")
    return archives.sparkSession.read.schema(rows.schema).parquet(target).select(rows.columns)
