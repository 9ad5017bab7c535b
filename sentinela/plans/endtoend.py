"""End-to-end jobs from raw deliveries: landed CSV lines or ZIP archives.

Each lands its input with the same header-bound parser and then applies
the same slice and curve operators as the landed-table jobs, so results
agree whatever the input format.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.operators.audit import flag_members
from sentinela.operators.delay import delay_cells, delay_pairs, dense_curve, national_delay_curve
from sentinela.operators.region import region_from_members, slice_rows
from sentinela.plans.publishing import record_statuses
from sentinela.plans.run import Run, RunFailed, check_run, prepare_run, write_outputs
from sentinela.schema import EXPECTED_YEARS, MATURITY_DAYS, SLICE_COLUMNS, SOURCE_COLUMNS
from sentinela.session import run_dir
from sentinela.sources.archives import (
    archive_audit,
    current_deliveries,
    land_archives,
    latest_delivery_merge,
    source_file_of,
)
from sentinela.sources.lines import extract_landing, land_lines, split_csv_line, write_landed, yearly_files
from sentinela.sources.releases import publish
from sentinela.sources.versions import new_version

#: Columns without which a file is left out, in the order of the reports.
REQUIRED_IN_ORDER = ("ID_MUNICIP", "ID_MN_RESI", "NU_ANO", "SEM_PRI")

log = logging.getLogger("sentinela.run")


def extract_regional_slice(lines: DataFrame, members: DataFrame) -> DataFrame:
    """The regional slice of every row landed from raw yearly CSV files."""
    landed = extract_landing(lines)
    return slice_rows(landed, region_from_members(members), keep=()).select(*SLICE_COLUMNS)


def extract_delay_curve(lines: DataFrame) -> DataFrame:
    """The national delay curve over every row landed from raw yearly CSV files."""
    return national_delay_curve(extract_landing(lines))


def extract_file_funnel(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Per matching raw file: rows landed and rows kept by the slice (zero when none)."""
    region = region_from_members(members)
    landed = extract_landing(lines)
    flagged = flag_members(landed.select("file_name", "ID_MUNICIP", "ID_MN_RESI"), region,
                           {"_nm": F.col("ID_MUNICIP"), "_rm": F.col("ID_MN_RESI")})
    counts = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("national_rows"),
        F.count_if(F.col("_nm") | F.col("_rm")).alias("regional_rows"))
    files = yearly_files(lines).select("file_name").distinct()
    return files.join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("national_rows", F.lit(0)).cast("bigint").alias("national_rows"),
        F.coalesce("regional_rows", F.lit(0)).cast("bigint").alias("regional_rows"))


def delivery_regional_slice(archives: DataFrame, members: DataFrame) -> DataFrame:
    """The regional slice over each year's current valid delivery."""
    landed = latest_delivery_merge(archives)
    return slice_rows(landed, region_from_members(members), keep=()).select(*SLICE_COLUMNS)


def delivery_delay_curve(archives: DataFrame) -> DataFrame:
    """The national delay curve over each year's current valid delivery."""
    return national_delay_curve(latest_delivery_merge(archives))


def _run_of_landed(landed: DataFrame, members: DataFrame, source: str, work_dir: str | None) -> Run:
    """Stage the landed rows for slice and curve; ``source`` names the file each row came from."""
    return prepare_run(landed.select(F.col(source).alias("source_file"), *SOURCE_COLUMNS), members, work_dir=work_dir)


def _zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0)).cast("bigint").alias(column)


def file_accounts(lines: DataFrame, required: Sequence[str] = REQUIRED_IN_ORDER) -> DataFrame:
    """(file_name, header, missing_columns, n_data_lines) for every matching file, from one pass over the lines.

    ``missing_columns`` joins the required columns absent from the header by
    commas, all of them if the file has no first line; null if none is absent.
    """
    header = F.min(F.when(F.col("line_no") == 1, F.col("line")))
    files = yearly_files(lines).groupBy("file_name").agg(
        header.alias("header"), F.count_if(F.col("line_no") > 1).alias("n_data_lines"))
    fields = F.coalesce(split_csv_line("header"), F.array().cast("array<string>"))
    absent = F.array_join(F.array_except(F.array(*map(F.lit, required)), fields), ",")
    return files.select("file_name", "header", F.nullif(absent, F.lit("")).alias("missing_columns"), "n_data_lines")


def extract_run(lines: DataFrame, members: DataFrame, out_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole run from raw lines of yearly files; returns one row for every matching file.

    Headers are checked first: a file lacking a required column is reported
    and left out, the others are landed by header name and over-long lines set
    aside with their file and line number.  Slice and curve are made from the
    landed table.  ``landed``, ``quarantine``, ``regional_slice`` (one sorted CSV),
    ``delay_curve`` (one CSV), ``files`` (the returned rows) and the per-file
    reports of :func:`sentinela.plans.run.write_outputs` become visible together
    (``sources.releases``), each file landed once however often the run is
    repeated.  If no file matches, the slice is empty or no case is mature, the
    run fails and the earlier outputs stay in force.

    For a file that is not left out, ``n_landed`` + ``n_quarantined`` = ``n_data_lines``.
    """
    spark = lines.sparkSession
    work_dir = work_dir or run_dir(spark, "extract_run")
    file_accounts(lines).write.parquet(f"{work_dir}/accounts")
    accounts = spark.read.parquet(f"{work_dir}/accounts")
    if accounts.isEmpty():
        raise RunFailed("no file name matches the yearly pattern")
    for row in accounts.where("missing_columns is not null").select("file_name", "missing_columns").limit(100).collect():
        log.warning("%s is left out: no column %s", *row)

    first_lines = accounts.select("file_name", F.lit(1).alias("line_no"), F.col("header").alias("line")).where("line is not null")
    landing = land_lines(yearly_files(lines), first_lines=first_lines)
    outputs = {"landed": write_landed(landing.rows, f"{out_dir}/landed"), "quarantine": new_version(f"{out_dir}/quarantine")}
    landing.quarantine.write.parquet(outputs["quarantine"])

    landed = spark.read.schema(landing.rows.schema).parquet(outputs["landed"])
    run = _run_of_landed(landed, members, "file_name", work_dir)
    try:
        check_run(run)
        outputs |= write_outputs(run, out_dir)
        kept = run.file_funnel.select(F.col("source_file").alias("file_name"), F.col("national_rows").alias("n_landed"),
                                      F.col("regional_rows").alias("n_regional"))
        aside = spark.read.parquet(outputs["quarantine"]).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_quarantined"))
        outputs["files"] = new_version(f"{out_dir}/files")
        accounts.join(kept, "file_name", "left").join(aside, "file_name", "left").select(
            "file_name", "missing_columns", "n_data_lines", _zero("n_landed"), _zero("n_quarantined"), _zero("n_regional"),
        ).write.parquet(outputs["files"])
        publish(spark, out_dir, outputs)
    finally:
        run.cells.unpersist()
    return spark.read.parquet(outputs["files"])


def delivery_run(archives: DataFrame, members: DataFrame, out_dir: str, years: Sequence[int] = EXPECTED_YEARS,
                 work_dir: str | None = None) -> DataFrame:
    """The whole run over each year's current ZIP delivery; returns one row for every archive.

    Every archive's status is written to ``<out_dir>/archive_status`` before
    anything is unpacked, and stays there if the run fails
    (``sources.versions.read_latest``).  A year's current delivery is its latest
    valid archive; a rejected archive stops nothing.  The run fails, with the
    earlier outputs in force, if one of ``years`` has no current delivery, a
    current delivery lacks a required column, the slice is empty or no case is
    mature.  Otherwise ``landed`` (the national table, each year replaced whole),
    ``archives`` (the returned rows) and the outputs of
    :func:`sentinela.plans.run.write_outputs` become visible together
    (``sources.releases``).
    """
    spark = archives.sparkSession
    audit = record_statuses(archives, out_dir)
    # At most one delivery for each two-digit year.
    current = {r["year"]: r["path"] for r in current_deliveries(audit).collect()}
    missing = [year for year in years if year not in current]
    if missing:
        raise RunFailed(f"no valid delivery for {missing}")

    chosen = archives.where(F.col("path").isin(*current.values()))
    landed, landing = land_archives(chosen, audited=True)
    lacking = landing.layout.collect()
    if lacking:
        raise RunFailed("; ".join(f"{r['path']} has no column {r['missing_column']}" for r in lacking))
    outputs = {"landed": write_landed(landed, f"{out_dir}/landed", "source_file")}
    run = _run_of_landed(spark.read.schema(landed.schema).parquet(outputs["landed"]), members, "source_file", work_dir)
    try:
        check_run(run)
        outputs |= write_outputs(run, out_dir)
        in_force = F.col("path").isin(*current.values())
        counts = run.file_funnel.select("source_file", F.col("national_rows").alias("n_landed"), F.col("regional_rows").alias("n_regional"))
        outputs["archives"] = new_version(f"{out_dir}/archives")
        audit.withColumn("source_file", F.when(in_force, source_file_of())).join(counts, "source_file", "left").select(
            "path", F.col("year").cast("int").alias("year"), "status",
            F.when(in_force, F.lit("current")).when(F.col("status") == "ok", F.lit("superseded"))
            .otherwise(F.lit("rejected")).alias("role"),
            _zero("n_landed"), _zero("n_regional"),
        ).write.parquet(outputs["archives"])
        publish(spark, out_dir, outputs)
    finally:
        run.cells.unpersist()
    return spark.read.parquet(outputs["archives"])


def update_delivery_histograms(archives: DataFrame, store: str) -> None:
    """Add to ``store`` the status of every archive it doesn't know yet, and the delay cells of the valid ones.

    Cells (path, onset, delay, n, latest entry) are all that a delay curve needs
    of a delivery: at most a year's days x 201 rows, whatever its size.  They are
    written before the statuses, under the number of the attempt; cells of an
    attempt that stopped in between have no status and are never read.
    """
    spark = archives.sparkSession
    known = read_delivery_histograms(spark, store)
    if known is not None:
        archives = archives.join(known[0].select("path"), "path", "left_anti")
    work = run_dir(spark, "delivery_histograms")
    archive_audit(archives).write.parquet(work)
    audit = spark.read.parquet(work)
    attempt = F.lit(uuid.uuid4().hex)
    valid = archives.join(audit.where("status = 'ok' and year is not null").select("path"), "path", "left_semi")
    rows, _ = land_archives(valid, audited=True)
    cells = delay_cells(delay_pairs(rows, keep=["path"]), group_cols=["path"])
    cells.withColumn("attempt", attempt).write.mode("append").parquet(f"{store}/cells")
    audit.select("path", "modified", "year", "status", attempt.alias("attempt")).write.mode("append").parquet(f"{store}/statuses")


def read_delivery_histograms(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame] | None:
    """(statuses, cells) of ``store``, or None while it is empty."""
    try:
        statuses = spark.read.parquet(f"{store}/statuses")
    except AnalysisException:
        return None
    return statuses, spark.read.parquet(f"{store}/cells").join(statuses.select("path", "attempt"), ["path", "attempt"], "left_semi")


def replaceable_delay_curve(archives: DataFrame, store: str) -> DataFrame:
    """The national delay curve after every valid delivery: (path, year, modified, dias, f, n_base, snapshot).

    Deliveries count in the order of their time, then path; each replaces the
    rows of its year.  Only archives new to ``store`` are unpacked: every curve is
    put together from the kept cells of the deliveries in force, which are those
    whose successor for the same year had not arrived.  A delivery after which no
    case is mature has no rows.
    """
    update_delivery_histograms(archives, store)
    statuses, cells = read_delivery_histograms(archives.sparkSession, store)
    # One row for each archive, so one task can number them.
    valid = statuses.where("status = 'ok' and year is not null")
    numbered = valid.withColumn("at", F.row_number().over(Window.orderBy("modified", "path")))
    until = F.lead("at").over(Window.partitionBy("year").orderBy("at"))
    last = F.max("at").over(Window.partitionBy())
    in_force = numbered.withColumn("until", F.coalesce(until - 1, last)).select("path", F.explode(F.sequence("at", "until")).alias("at"))
    dated = cells.join(in_force, "path")
    snapshots = dated.groupBy("at").agg(F.max("max_entry").alias("_snapshot"))
    mature = F.col("delay").isNotNull() & (F.datediff("_snapshot", "onset") >= MATURITY_DAYS)
    hist = dated.join(snapshots, "at").groupBy("at", "delay").agg(
        F.sum(F.when(mature, F.col("n")).otherwise(0)).alias("n"), F.max("_snapshot").alias("_snapshot"))
    curves = dense_curve(hist, ["at"]).where("n_base > 0")
    return curves.join(numbered, "at").select(
        "path", F.col("year").cast("int").alias("year"), "modified", "dias", "f", "n_base",
        F.date_format("_snapshot", "yyyy-MM-dd").alias("snapshot"))
