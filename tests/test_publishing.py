"""Jobs that publish one table: what they write, what stops them, and what stays in force then."""

from __future__ import annotations

import glob
import logging
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sentinela.operators import delay, region
from sentinela.plans import publishing
from sentinela.plans.run import RunFailed
from sentinela.sources import sinks
from sentinela.sources.archives import latest_delivery_merge
from sentinela.sources.lines import extract_landing, extract_quarantine, layout_check
from sentinela.sources.releases import read_published
from sentinela.sources.tables import read_archives, read_extract_lines, read_notifications, read_region_members
from sentinela.sources.versions import latest_version, read_latest
from tests.conftest import data_dir
from tests.oracle import same_rows, spark_rows


def _same(one, other):
    assert one.columns == other.columns
    same_rows(spark_rows(one)[1], spark_rows(other)[1])


def test_slice_is_one_sorted_csv_and_an_empty_one_replaces_nothing(spark, scratch):
    folder = data_dir("sf0.001")
    n, members = read_notifications(spark, folder), read_region_members(spark, folder)
    _same(publishing.publish_slice(region.regional_slice(n, members), scratch), region.regional_slice(n, members))
    in_force = latest_version(spark, scratch)
    (part,) = glob.glob(f"{in_force}/part-*.csv")
    weeks = [(r["ANO_EPI"], r["SE"]) for r in spark.read.option("header", True).csv(part).collect()]
    assert weeks == sorted(weeks, key=lambda w: (w[0] is None, w[0] or "", w[1] or ""))
    with pytest.raises(RunFailed, match="slice is empty"):
        publishing.publish_slice(region.regional_slice(n.limit(0), members), scratch)
    assert latest_version(spark, scratch) == in_force


@pytest.mark.parametrize("rows_at_once", [7, 1 << 16])
def test_slice_file_is_sorted_in_little_memory(spark, scratch, monkeypatch, rows_at_once):
    folder = data_dir("odd")
    sliced = region.regional_slice(read_notifications(spark, folder), read_region_members(spark, folder))
    monkeypatch.setattr(sinks, "PACKED_ROWS", rows_at_once)
    packed = sliced.mapInArrow(sinks._packed(["ANO_EPI", "SE"]), "ANO_EPI string, SE string, block binary")
    # What the writing task sorts are blocks of one week, not rows.
    assert packed.count() < sliced.count() or rows_at_once == 7
    target = sinks.write_slice(sliced, scratch)
    plain = sinks.write_csv(sliced, f"{scratch}/plain", [F.col(c).asc_nulls_last() for c in ("ANO_EPI", "SE")])
    (one,), (other,) = glob.glob(f"{target}/part-*.csv"), glob.glob(f"{plain}/part-*.csv")
    with open(one, encoding="utf-8", newline="") as a, open(other, encoding="utf-8", newline="") as b:
        header, *lines = a.read().split("\n")
        expected, *others = b.read().split("\n")
    assert header == expected and len(lines) > 1 and sorted(lines) == sorted(others)
    weeks = [(r["ANO_EPI"], r["SE"]) for r in spark.read.option("header", True).option("multiLine", True).csv(one).collect()]
    # Empty weeks are read back as null; they come first in their year.
    assert weeks == sorted(weeks, key=lambda w: (w[0] is None, w[0] or "", w[1] or ""))


def test_memory_of_the_task_that_writes_the_slice_stays_bounded():
    size, years = 200_000, ["2025", None, "2023", "2024"] * 15
    tracemalloc.start()
    try:
        blocks = ({"ANO_EPI": [year], "SE": ["01"], "n": [i], "noise": [os.urandom(size)]} for i, year in enumerate(years))
        packed = sinks._packed(["ANO_EPI", "SE"])
        ordered = sinks._in_order(b for rows in blocks for b in packed(iter([pa.RecordBatch.from_pydict(rows)])))
        found = [(b["ANO_EPI"][0].as_py(), b["n"][0].as_py()) for b in ordered]
        assert tracemalloc.get_traced_memory()[1] < len(years) * size / 4
    finally:
        tracemalloc.stop()
    assert found == sorted(((y, i) for i, y in enumerate(years)), key=lambda f: (f[0] is None, f[0] or "", f[1]))


def test_curve_is_one_csv_with_a_warning_for_few_cases(spark, scratch, caplog):
    n = read_notifications(spark, data_dir("sf0.001"))
    curve = delay.national_delay_curve(n)
    with caplog.at_level(logging.WARNING):
        _same(publishing.publish_curve(curve, scratch, small_cohort=1), curve)
        assert not caplog.records
        publishing.publish_curve(curve, scratch, small_cohort=10**9)
    assert "may be unstable" in caplog.text
    in_force = latest_version(spark, scratch)
    (part,) = glob.glob(f"{in_force}/part-*.csv")
    with open(part) as rows:
        assert [line.split(",")[0] for line in rows] == ["dias", *map(str, range(201))]
    with pytest.raises(PySparkException, match="no mature case"):
        publishing.publish_curve(delay.national_delay_curve(n.limit(0)), scratch)
    assert latest_version(spark, scratch) == in_force


def test_landing_reports_what_it_leaves_out_and_lands_files_once(spark, scratch):
    lines = read_extract_lines(spark, data_dir("sf0.01"))
    for _ in range(2):
        _same(publishing.publish_landing(lines, scratch), extract_landing(lines))
    _same(read_published(spark, scratch, "left_out"), layout_check(lines))
    _same(read_published(spark, scratch, "quarantine"), extract_quarantine(lines))
    assert read_published(spark, scratch, "quarantine").count() and read_published(spark, scratch, "left_out").count()
    assert read_published(spark, scratch, "landed").count() == extract_landing(lines).count()


def test_deliveries_are_recorded_first_and_merged_as_a_whole(spark, scratch, caplog):
    archives = read_archives(spark, data_dir("sf0.01"))
    with caplog.at_level(logging.WARNING):
        for _ in range(2):
            _same(publishing.merge_deliveries(archives, scratch), latest_delivery_merge(archives))
    record = read_latest(spark, f"{scratch}/archive_status")
    assert record.count() == archives.count()
    rejected = record.where("status <> 'ok'").select("path").collect()
    assert rejected and all(r["path"] in caplog.text for r in rejected)
