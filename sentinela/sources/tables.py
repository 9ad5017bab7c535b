"""Landed tables: notifications, the region dimension, raw lines and archives.

Every table is a Parquet file or folder named after the table inside a
given folder.  Reads declare no projection or filter: each job selects its
columns and Catalyst prunes and pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.schema import REQUIRED_COLUMNS, SOURCE_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """The landed national notification table."""
    return read_table(spark, folder, "notifications")


def read_region_members(spark: SparkSession, folder: str) -> DataFrame:
    """The region dimension (cod6, cod7, nome, uf, populacao, fonte)."""
    return read_table(spark, folder, "region_members")


def read_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered CSV files (file_name, line_no, line)."""
    return read_table(spark, folder, "extract_lines")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ZIP deliveries (path, modified, length, content)."""
    return read_table(spark, folder, "archives")


def with_source_columns(df: DataFrame) -> DataFrame:
    """Add every source column the table lacks as a null text column.

    Raises when a required column is absent, since no job can select or
    place a notification without it.
    """
    absent = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if absent:
        raise KeyError(f"notifications lack required columns: {', '.join(absent)}")
    missing = [c for c in SOURCE_COLUMNS if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})
