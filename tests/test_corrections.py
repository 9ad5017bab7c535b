"""Text with a trailing line break, an empty cohort, weeks that don't exist, null codes, and folder tables."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from sentinela.functions.codes import code_format_class
from sentinela.functions.dates import lenient_date
from sentinela.operators.delay import national_delay_curve
from sentinela.operators.region import region_from_members
from sentinela.operators.reports import endemic_channel
from sentinela.plans import jobs
from sentinela.schema import SOURCE_COLUMNS
from sentinela.sources.sinks import write_slice
from tests.conftest import data_dir

MEMBERS = "cod6 string, nome string, uf string, populacao long"


def notifications(spark, rows):
    schema = ", ".join(f"{c} string" for c in ["source_file", *SOURCE_COLUMNS])
    return spark.createDataFrame(
        [tuple({"source_file": "CHIKBR24.csv", **r}.get(c) for c in ["source_file", *SOURCE_COLUMNS]) for r in rows],
        schema)


def test_a_line_break_is_no_part_of_a_date_or_code(spark):
    df = spark.createDataFrame([("2024-01-01\n", "530010\n")], "d string, c string")
    row = df.select(lenient_date("d"), lenient_date(F.col("d")), code_format_class(F.col("c"))).first()
    assert tuple(row) == (None, None, "padded")


def test_counting_an_empty_cohort_fails(spark):
    with pytest.raises(Exception, match="no mature case"):
        national_delay_curve(notifications(spark, [])).count()


def test_null_codes_follow_one_rule_at_every_size(spark):
    members = spark.createDataFrame([(None, "a", "XX", 1), (None, "b", "XX", 1), ("910001", "c", "XX", 1)], MEMBERS)
    assert region_from_members(members).small
    assert not region_from_members(members, max_broadcast_rows=1).small


def test_the_channel_knows_only_weeks_that_exist(spark):
    # Made-up cases in week 53 of 2020 (which has one) and of 2021 (which has none), and in week 2 of 2022.
    rows = [{"ID_MUNICIP": "910001", "SEM_PRI": w, "DT_DIGITA": "2022-01-20"} for w in ("202053", "202153", "202202")]
    members = spark.createDataFrame([("910001", "c", "XX", 1)], MEMBERS)
    found = {(r["ano_epi"], r["se"]) for r in endemic_channel(notifications(spark, rows), members).collect()}
    assert found == {("2020", "53"), ("2020", "02"), ("2021", "02"), ("2022", "02")}


def test_one_sorted_file_from_many_partitions(spark, scratch):
    df = spark.range(500).select(
        F.when(F.col("id") % 7 > 0, (2020 + F.col("id") % 3).cast("string")).alias("ANO_EPI"),
        F.lpad((F.col("id") % 50).cast("string"), 2, "0").alias("SE")).repartition(16)
    (part,) = glob.glob(f"{write_slice(df, scratch)}/part-*")
    with open(part) as lines:
        keys = [line.strip().split(",") for line in lines][1:]
    assert len(keys) == 500
    assert keys == sorted(keys, key=lambda k: (k[0] in ("", '""'), *k))


def test_streams_read_a_table_of_part_files(spark, scratch):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/notifications.parquet").repartition(3).write.parquet(f"{scratch}/notifications.parquet")
    spark.read.parquet(f"{source}/region_members.parquet").write.parquet(f"{scratch}/region_members.parquet")
    batch = jobs.regional_slice(spark, source)
    for folder in (source, scratch):
        assert jobs.streaming_regional_slice(spark, folder).exceptAll(batch).isEmpty()
        assert jobs.streaming_regional_slice(spark, folder).count() == batch.count()
    curve = jobs.incremental_delay_curve(spark, scratch)
    assert curve.exceptAll(jobs.national_delay_curve(spark, source)).isEmpty()
