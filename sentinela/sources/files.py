"""Yearly CSV files stored in a folder.

Layouts drift between files, and one CSV scan over several files binds
columns by *position*, silently swapping reordered columns.  So files are
grouped by their exact header, each group is scanned with its own all-text
schema (so no type is ever inferred), and the groups are stacked by column
*name*; a column a file lacks is null for its rows.  Only the header line of
each file is read on the driver, one short read per file; the rows
themselves are read by executors.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.schema import FILE_PREFIX, REQUIRED_COLUMNS
from sentinela.sources.lines import split_csv_line

#: Holds the text of lines whose number of fields differs from the header's.
MISFIT = "__misfit_line"


def list_yearly_files(spark: SparkSession, folder: str, prefix: str = FILE_PREFIX) -> list[str]:
    """Paths of the files directly in ``folder`` named ``<prefix>*.csv``, sorted."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"{folder} does not exist")
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{prefix}*.csv")
    statuses = fs.globStatus(pattern) or []
    return sorted(s.getPath().toString() for s in statuses if s.isFile())


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The fields of a file's first line (an empty file has no header)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    line = (line or "").lstrip("\ufeff")
    return next(csv.reader([line])) if line else []


def layouts(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by their exact header."""
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for p in paths:
        groups[tuple(read_header(spark, p))].append(p)
    return dict(groups)


def csv_layout_check(spark: SparkSession, folder: str, prefix: str = FILE_PREFIX,
                     required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per yearly file and required column absent from its header."""
    rows = [(p, c) for p in list_yearly_files(spark, folder, prefix)
            for c in required if c not in read_header(spark, p)]
    return spark.createDataFrame(rows, "file_name string, missing_column string")


def read_yearly_csv(spark: SparkSession, folder: str, prefix: str = FILE_PREFIX, mode: str = "PERMISSIVE",
                    required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """All yearly files of ``folder`` as one notification table, bound by column name.

    Every value is text and ``source_file`` names the file.  Raises when there
    is no file or a file lacks a required column, before any row is read.
    ``mode`` is the CSV parse mode: PERMISSIVE pads short lines and leaves out
    lines with more fields than the header (:func:`over_long_lines` has
    them); FAILFAST rejects both.
    """
    paths = list_yearly_files(spark, folder, prefix)
    if not paths:
        raise FileNotFoundError(f"no {prefix}*.csv in {folder}")
    groups = layouts(spark, paths)
    for header, members in groups.items():
        absent = [c for c in required if c not in header]
        if absent:
            raise KeyError(f"{members[0]}: required columns absent: {', '.join(absent)}")
    parts = []
    for header, members in groups.items():
        names = list(dict.fromkeys(header))
        columns = _unique_names(header)
        schema = ", ".join(f"`{n}` string" for n in [*columns, MISFIT])
        # A misfit line that fills the last column has too many fields; one that doesn't may have.
        short = F.col(f"`{columns[-1]}`").isNull() & (F.size(split_csv_line(MISFIT)) <= len(header))
        df = (spark.read.schema(schema)
              .options(header="true", escape='"', quote='"', mode=mode, enforceSchema="true",
                       # With pruned columns the reader no longer compares a line's width with the header's.
                       columnNameOfCorruptRecord=MISFIT, columnPruning="false",
                       ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
              .csv(members)
              .where(F.col(MISFIT).isNull() | short))
        kept = [F.col(f"`{n}`").alias(n) for n in names]
        parts.append(df.select(F.col("_metadata.file_name").alias("source_file"), *kept))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def over_long_lines(spark: SparkSession, folder: str, prefix: str = FILE_PREFIX) -> DataFrame:
    """Lines of yearly files with more fields than their header: (source_file, n_fields, n_header, line)."""
    out = spark.createDataFrame([], "source_file string, n_fields int, n_header int, line string")
    for header, members in layouts(spark, list_yearly_files(spark, folder, prefix)).items():
        lines = spark.read.text(members).select(
            F.col("_metadata.file_name").alias("source_file"), F.size(split_csv_line("value")).alias("n_fields"),
            F.lit(len(header)).alias("n_header"), F.col("value").alias("line"))
        out = out.union(lines.where("n_fields > n_header"))
    return out


def _unique_names(header: Sequence[str]) -> list[str]:
    """Header names made unique the way dataframe readers do (later repeats get .1, .2, ...)."""
    seen: dict[str, int] = {}
    out = []
    for name in header:
        if name in seen:
            seen[name] += 1
            out.append(f"{name}.{seen[name]}")
        else:
            seen[name] = 0
            out.append(name)
    return out
