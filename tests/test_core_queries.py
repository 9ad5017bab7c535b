"""The slice and the national curve against the expected-result SQL."""

from __future__ import annotations

import pytest

from sentinela.operators import delay, quality, region
from sentinela.sources.tables import read_notifications, read_region_members
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_regional_slice(spark, folder):
    got = region.regional_slice(read_notifications(spark, folder), read_region_members(spark, folder))
    assert_matches(got, region.REGIONAL_SLICE_SQL, duck(folder))


def test_regional_slice_lenient(spark, folder):
    got = region.regional_slice_lenient(read_notifications(spark, folder), read_region_members(spark, folder))
    assert_matches(got, region.REGIONAL_SLICE_LENIENT_SQL, duck(folder))


def test_national_delay_curve(spark, folder):
    got = delay.national_delay_curve(read_notifications(spark, folder))
    assert_matches(got, delay.NATIONAL_DELAY_CURVE_SQL, duck(folder))


def test_delay_curve_as_of(spark, folder):
    got = delay.delay_curve_as_of(read_notifications(spark, folder))
    assert_matches(got, delay.DELAY_CURVE_AS_OF_SQL, duck(folder))


def test_repeated_rows_are_told_apart_exactly_and_shuffled_as_digests(spark):
    # Made-up rows that differ only in case, white space, null or empty text, or in where one text ends.
    rows = [("a.csv", "x", "y", 1), ("a.csv", "X", "y", 1), ("a.csv", "x ", "y", 1), ("a.csv", None, "xy", 1), ("a.csv", "", "xy", 1),
            ("a.csv", "xy", None, 1), ("a.csv", "xy", "", 1), ("a.csv", "x", "y", 2), ("a.csv", 'x","c":"y', None, 1)]
    df = spark.createDataFrame([*rows, *rows[:4], ("b.csv", "x", "y", 1)], "source_file string, b string, c string, n int")
    found = quality.duplicate_rows_report(df)
    assert sorted(map(tuple, found.collect())) == [("a.csv", 13, 9, 4), ("b.csv", 1, 1, 0)]
    keys = [line for line in found._jdf.queryExecution().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not any("b#" in line or "c#" in line for line in keys)
