"""ZIP deliveries of yearly files.

Spark has no ZIP reader, so decoding is the one step that runs Python on
executors: ``mapInPandas`` receives archives in small Arrow batches and
checks or unpacks each one with the standard library.  Everything else
(parsing lines into columns, choosing current deliveries, comparing
versions) runs on the JVM with the same plans as raw CSV lines.

An archive's first line is read on its own, without unpacking the rest, so
binding columns by header name needs no second decoding.

Parallelism is per archive, since a deflate stream must be read in order;
unpacked lines are emitted in bounded chunks and, for landing, spread over
partitions by line key so one large archive does not keep all downstream
parsing in one task.
"""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.schema import FILE_PREFIX, SOURCE_COLUMNS
from sentinela.sources.lines import land_lines, year_from_name

AUDIT_SCHEMA = "path string, modified timestamp_ntz, status string, n_csv int, member string, csv_bytes bigint"
LINES_SCHEMA = "path string, line_no bigint, line string"
LINE_CHUNK = 20_000


def csv_members(zf: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Non-directory members ending in .csv, any case."""
    return [i for i in zf.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv")]


def audit_archive(content: bytes | None) -> tuple[str, int | None, str | None, int | None]:
    """(status, n_csv, member, csv_bytes) of one archive.

    Statuses, first that applies: empty_archive, corrupt (unreadable or a
    member failing its CRC-32), wrong_csv_count (not exactly one
    non-directory member ending in .csv, any case), empty_csv, ok.
    """
    if content is None or len(content) == 0:
        return "empty_archive", None, None, None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            if zf.testzip() is not None:
                return "corrupt", None, None, None
            csvs = csv_members(zf)
    except Exception:
        return "corrupt", None, None, None
    if len(csvs) != 1:
        return "wrong_csv_count", len(csvs), None, None
    member = csvs[0]
    if member.file_size == 0:
        return "empty_csv", 1, member.filename, 0
    return "ok", 1, member.filename, member.file_size


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        audited = [audit_archive(c) for c in pdf["content"]]
        yield pd.DataFrame({
            "path": pdf["path"],
            "modified": pdf["modified"],
            "status": [a[0] for a in audited],
            "n_csv": pd.array([a[1] for a in audited], dtype="Int32"),
            "member": [a[2] for a in audited],
            "csv_bytes": pd.array([a[3] for a in audited], dtype="Int64"),
        })


def _text(raw: bytes, no: int) -> str:
    """A physical line without its line end; the first one also without a byte-order mark."""
    text = raw.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8", errors="replace")
    return text.removeprefix("\ufeff") if no == 1 else text


def _lines_of(path: str, content: bytes) -> Iterator[pd.DataFrame]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf, zf.open(csv_members(zf)[0]) as fh:
        numbered = enumerate(fh, start=1)
        while chunk := [(path, no, _text(raw, no)) for no, raw in itertools.islice(numbered, LINE_CHUNK)]:
            yield pd.DataFrame(chunk, columns=["path", "line_no", "line"])


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of the valid archives among those given."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            if audit_archive(content)[0] == "ok":
                yield from _lines_of(path, content)


def _extract_audited_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of archives that are all known to be valid."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield from _lines_of(path, content)


def _first_line_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First lines of archives that can be opened; damage further on is left to the audit."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content or b"")) as zf, zf.open(csv_members(zf)[0]) as fh:
                    first = _text(fh.readline(), 1)
            except Exception:
                continue
            yield pd.DataFrame({"path": [path], "line_no": [1], "line": [first]})


def with_year(df: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Add the delivery year taken from the archive path."""
    return df.withColumn("year", year_from_name("path", prefix))


def archive_audit(archives: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Status of every archive, its single CSV member and size, and its year."""
    audited = archives.select("path", "modified", "content").mapInPandas(_audit_batches, AUDIT_SCHEMA)
    return with_year(audited, prefix)


def archive_lines(archives: DataFrame, spread: bool = True, audited: bool = False) -> DataFrame:
    """Physical lines (path, line_no, line) of the CSV member of every valid archive.

    ``audited`` says that all archives are known to be valid, which saves checking them again.
    """
    unpack = _extract_audited_batches if audited else _extract_batches
    lines = archives.select("path", "content").mapInPandas(unpack, LINES_SCHEMA)
    return lines.repartition("path", "line_no") if spread else lines


def source_file_of(path_col: str = "path", prefix: str = FILE_PREFIX) -> F.Column:
    """The stable yearly file name of an archive path, whatever its member is called."""
    digits = F.regexp_extract(F.regexp_extract(F.col(path_col), r"([^/]*)$", 1), prefix + r"([0-9]{2})", 1)
    return F.concat(F.lit(prefix), digits, F.lit(".csv"))


def land_archives(archives: DataFrame, prefix: str = FILE_PREFIX, audited: bool = False,
                  delivered: DataFrame | None = None):
    """Land the CSV member of every valid archive, bound by header name.

    ``delivered`` may name a table that has these archives among others:
    reading first lines there costs less than choosing the archives again.
    """
    first = (archives if delivered is None else delivered).select("path", "content").mapInPandas(_first_line_batches, LINES_SCHEMA)
    landing = land_lines(archive_lines(archives, audited=audited), file_col="path", first_lines=first)
    rows = landing.rows.select(
        "path", source_file_of("path", prefix).alias("source_file"), "line_no", *SOURCE_COLUMNS)
    return rows, landing


def archive_extract(archives: DataFrame, prefix: str = FILE_PREFIX, audited: bool = False) -> DataFrame:
    """Rows of every valid archive under the year's stable file name."""
    return land_archives(archives, prefix, audited)[0]


def current_deliveries(audit: DataFrame) -> DataFrame:
    """Per year, the valid archive with the latest (modified, path)."""
    latest = Window.partitionBy("year").orderBy(F.col("modified").desc(), F.col("path").desc())
    return (
        audit.where((F.col("status") == "ok") & F.col("year").isNotNull())
        .withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .select("year", "path", "modified")
    )


def latest_delivery_merge(archives: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """The landed national table: each year's rows from its latest valid delivery only.

    Archives are audited first; only the chosen ones are unpacked.  The
    chosen set has at most one archive per two-digit year, so it is
    broadcast to select archives without shuffling their bytes.
    """
    current = current_deliveries(archive_audit(archives, prefix)).select("path")
    chosen = archives.join(F.broadcast(current), "path", "left_semi")
    return land_archives(chosen, prefix, audited=True, delivered=archives)[0]


def delivery_status_by_year(archives: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Per year: deliveries, valid ones, the current one and the latest status."""
    audit = archive_audit(archives, prefix)
    ok = F.col("status") == "ok"
    summary = audit.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(ok).alias("n_ok"),
        F.max(F.when(ok, F.struct("modified", "path"))).alias("_cur"),
        F.max(F.struct("modified", "path", "status")).alias("_last"),
    )
    return summary.select(
        F.col("year").cast("int").alias("year"), "n_deliveries", "n_ok",
        F.col("_cur.path").alias("current_path"), F.col("_cur.modified").alias("current_modified"),
        F.col("_last.status").alias("latest_status"))


def delivery_version_diff(archives: DataFrame, prefix: str = FILE_PREFIX,
                          max_broadcast_pairs: int = 100_000) -> DataFrame:
    """Rows added and removed between consecutive valid deliveries of a year.

    Rows are compared as multisets of the 43 source columns.  Each
    delivery's rows are counted once per distinct row (partial aggregation
    collapses copies inside each task), labelled as the newer side of its
    own pair and the older side of the next, and both sides are summed in
    one grouping, with no join between deliveries' rows.
    """
    audit = archive_audit(archives, prefix)
    order = Window.partitionBy("year").orderBy("modified", "path")
    pairs = (
        audit.where((F.col("status") == "ok") & F.col("year").isNotNull())
        .withColumn("prev_path", F.lag("path").over(order))
        .where(F.col("prev_path").isNotNull())
        .select("year", "path", "prev_path")
    )
    if pairs.limit(max_broadcast_pairs + 1).count() <= max_broadcast_pairs:
        pairs = F.broadcast(pairs)
    rows, _ = land_archives(archives, prefix)
    counts = rows.groupBy("path", *SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    newer = counts.join(pairs, "path").select(
        "year", "path", "prev_path", *SOURCE_COLUMNS, F.col("_n").alias("_new"), F.lit(0).alias("_old"))
    older = counts.withColumnRenamed("path", "prev_path").join(pairs, "prev_path").select(
        "year", "path", "prev_path", *SOURCE_COLUMNS, F.lit(0).alias("_new"), F.col("_n").alias("_old"))
    per_row = newer.unionByName(older).groupBy("year", "path", "prev_path", *SOURCE_COLUMNS).agg(
        F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    diffs = per_row.groupBy("year", "path", "prev_path").agg(
        F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).cast("bigint").alias("n_added"),
        F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).cast("bigint").alias("n_removed"),
    )
    empty = pairs.select("year", "path", "prev_path")
    return empty.join(diffs, ["year", "path", "prev_path"], "left").select(
        F.col("year").cast("int").alias("year"), "path", "prev_path",
        F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added"),
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"))


def read_archive_folder(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Archives stored as files under ``folder``, in the landed archive shape.

    A binary-file scan yields no row for a zero-byte file, although the file
    list names it; such files are added back with empty content so they are
    audited as empty archives.
    """
    scan = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder))
    listed = spark.createDataFrame([(p,) for p in scan.inputFiles()], "path string")
    found = scan.select(
        F.regexp_replace("path", r"^file:/+", "/").alias("_key"), "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"), "length", "content")
    listed = listed.select(F.regexp_replace("path", r"^file:/+", "/").alias("_key"), F.col("path").alias("_listed"))
    joined = listed.join(found, "_key", "left")
    return joined.select(
        F.coalesce("path", "_listed").alias("path"), "modified",
        F.coalesce("length", F.lit(0)).cast("bigint").alias("length"),
        F.coalesce("content", F.lit(b"")).alias("content"))
