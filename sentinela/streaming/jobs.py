"""Structured Streaming versions of the slice, the weekly counts, the curve and the landing.

All of them take a streaming DataFrame (any file or message source) and
write through a checkpoint, so a restart neither loses nor repeats input:

* the regional slice is a stateless stream-static join with the region
  dimension, appended to a Parquet table by the exactly-once file sink;
* weekly counts and the delay curve keep their counts in the state store
  (no watermark: a late row for an old week or onset still counts) and
  republish the whole small result after each micro-batch;
* the curve keeps histogram *cells* (onset day, delay) rather than the
  curve itself, because the snapshot moves as rows arrive and the mature
  cohort must be recomputed from the kept counts each time;
* deliveries are audited per micro-batch, the rows of a year's new current
  archive are written under that archive's own partition, and a delivery
  log records every audit; the current table is the rows of each year's
  latest valid delivery in the log, so replacing a year is one log append.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentinela.operators.delay import curve_from_cells, delay_cells, delay_pairs, snapshot_of
from sentinela.operators.region import region_from_members, slice_rows
from sentinela.operators.reports import weekly_counts
from sentinela.schema import MATURITY_DAYS, MAX_DELAY, SLICE_COLUMNS, SOURCE_COLUMNS
from sentinela.sources.archives import archive_audit, archive_extract
from sentinela.sources.versions import new_version


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def stream_regional_slice(stream: DataFrame, members: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append the slice rows of arriving notifications to a Parquet table."""
    sliced = slice_rows(stream, region_from_members(members), keep=()).select(*SLICE_COLUMNS)
    writer = (sliced.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def stream_weekly_counts(stream: DataFrame, members: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep regional counts per member of residence and week; republish them after each batch."""
    counts = weekly_counts(slice_rows(stream, region_from_members(members)), "residence")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(new_version(sink, batch_id))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def stream_delay_curve(stream: DataFrame, sink: str, checkpoint: str, maturity: int = MATURITY_DAYS,
                       max_delay: int = MAX_DELAY, available_now: bool = True,
                       interval: str | None = None) -> StreamingQuery:
    """Keep histogram cells of all rows received and republish the curve after each batch.

    A batch whose cohort is still empty publishes nothing rather than a
    curve of nulls.
    """
    cells = delay_cells(delay_pairs(stream), max_delay=max_delay)

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            curve = curve_from_cells(kept, snapshot_of(kept), maturity, max_delay, require=False)
            if (curve.agg(F.max("n_base")).first()[0] or 0) > 0:
                curve.coalesce(1).write.mode("errorifexists").parquet(new_version(sink, batch_id))
        finally:
            kept.unpersist()

    writer = (cells.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def _current(audits: DataFrame) -> DataFrame:
    latest = Window.partitionBy("year").orderBy(F.col("modified").desc(), F.col("path").desc())
    return (audits.where((F.col("status") == "ok") & F.col("year").isNotNull())
            .withColumn("_r", F.row_number().over(latest)).where("_r = 1")
            .select("year", "path", "modified"))


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table written by an earlier batch, or None before the first one.

    Any other failure to read it is an error: without its log a stream could
    take an older delivery for the current one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_archive_landing(stream: DataFrame, table: str, log_path: str, checkpoint: str,
                           available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Land arriving deliveries so each year holds its latest valid delivery.

    Per micro-batch attempt: audit the arrived archives; find years whose
    latest valid delivery (modified, then path) is now one of them; unpack
    only those archives into a fresh ``attempt=`` folder of ``table``; then
    append the audits to ``log_path``, naming the attempt that holds each
    freshly landed delivery.  Rows of an attempt that never reached the log
    are ignored by :func:`current_landed`, so a retried batch neither loses
    nor doubles lines, and nothing is ever deleted.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = new_version("", batch_id).rsplit("=", 1)[1]
        arrived = batch.persist()
        try:
            audits = archive_audit(arrived).persist()
            previous = _read_log(spark, log_path)
            columns = audits.columns
            known = audits if previous is None else previous.select(*columns).unionByName(audits)
            # At most one current delivery per two-digit year, so the broadcast sides below are bounded.
            fresh = _current(known).join(audits.select("path"), "path", "left_semi").select("path")
            chosen = arrived.join(F.broadcast(fresh), "path", "left_semi")
            rows = archive_extract(chosen, audited=True)
            rows.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/attempt={attempt}")
            fresh_paths = fresh.withColumn("_fresh", F.lit(True))
            (audits.join(F.broadcast(fresh_paths), "path", "left")
             .withColumn("attempt", F.when(F.col("_fresh"), F.lit(attempt)))
             .drop("_fresh").withColumn("batch_id", F.lit(batch_id))
             .write.mode("append").parquet(log_path))
            audits.unpersist()
        finally:
            arrived.unpersist()

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def current_landed(spark: SparkSession, table: str, log_path: str) -> DataFrame:
    """Rows of each year's latest valid delivery, from the attempt the delivery log names."""
    columns = ["path", "source_file", "line_no", *SOURCE_COLUMNS]
    empty = spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}"
                                                for c in columns))
    audits = _read_log(spark, log_path)
    if audits is None:
        return empty
    schema = ", ".join(f"`{c}` {'bigint' if c == 'line_no' else 'string'}"
                       for c in ["path", "line_no", *SOURCE_COLUMNS, "source_file", "attempt"])
    try:
        rows = spark.read.schema(schema).parquet(table)
    except AnalysisException:
        return empty
    current = _current(audits.dropDuplicates(["path"])).select("path")
    landed_by = audits.where(F.col("attempt").isNotNull()).groupBy("path").agg(F.max("attempt").alias("attempt"))
    # One current delivery per two-digit year: a bounded broadcast.
    chosen = landed_by.join(current, "path", "left_semi")
    return rows.join(F.broadcast(chosen), ["path", "attempt"], "left_semi").select(*columns)
