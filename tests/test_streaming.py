"""Streams give the batch results whatever the batch boundaries, and restart from their checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sentinela.operators import delay, region, reports
from sentinela.sources import archives as A
from sentinela.sources.tables import read_archives, read_notifications, read_region_members
from sentinela.sources.versions import read_latest
from sentinela.streaming import jobs as S
from tests.conftest import data_dir
from tests.oracle import same_rows, spark_rows


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one subfolder each, to feed a stream file by file."""
    df = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/in/part={i:03d}")
    return [f"{folder}/in/part={i:03d}" for i in range(parts)]


def stream_of(spark, schema, source):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(source))


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("odd")
    return read_notifications(spark, folder), read_region_members(spark, folder)


def test_slice_counts_and_curve_match_batch_after_restart(spark, scratch, tables):
    notifications, members = tables
    split_into_files(notifications, scratch, 4)
    staging = f"{scratch}/feed"
    os.makedirs(staging)
    parts = sorted(os.listdir(f"{scratch}/in"))
    # First run sees two files, the restart sees all four.
    for p in parts[:2]:
        os.symlink(f"{scratch}/in/{p}", f"{staging}/{p}")
    def run_all():
        src = stream_of(spark, notifications.schema, staging)
        for q in (S.stream_regional_slice(src, members, f"{scratch}/slice", f"{scratch}/ck1"),
                  S.stream_weekly_counts(src, members, f"{scratch}/weekly", f"{scratch}/ck2"),
                  S.stream_delay_curve(src, f"{scratch}/curve", f"{scratch}/ck3")):
            q.awaitTermination()
    run_all()
    for p in parts[2:]:
        os.symlink(f"{scratch}/in/{p}", f"{staging}/{p}")
    run_all()
    same_rows(spark_rows(spark.read.parquet(f"{scratch}/slice"))[1],
              spark_rows(region.regional_slice(notifications, members))[1])
    same_rows(spark_rows(read_latest(spark, f"{scratch}/weekly"))[1],
              spark_rows(reports.weekly_counts_by_residence(notifications, members))[1])
    same_rows(spark_rows(read_latest(spark, f"{scratch}/curve"))[1],
              spark_rows(delay.national_delay_curve(notifications))[1])


def test_archive_stream_equals_latest_delivery_merge(spark, scratch):
    archives = read_archives(spark, data_dir("sf0.001"))
    split_into_files(archives, scratch, 5)
    q = S.stream_archive_landing(stream_of(spark, archives.schema, f"{scratch}/in"),
                                 f"{scratch}/table", f"{scratch}/log", f"{scratch}/ck")
    q.awaitTermination()
    got = S.current_landed(spark, f"{scratch}/table", f"{scratch}/log")
    same_rows(spark_rows(got)[1], spark_rows(A.latest_delivery_merge(archives))[1])
