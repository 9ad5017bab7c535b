"""Versioned outputs: readers see the latest complete version only."""

from __future__ import annotations

import os

from sentinela.sources import versions


def test_latest_complete_version_wins(spark, scratch):
    base = f"{scratch}/out"
    assert versions.latest_version(spark, base) is None
    first = versions.new_version(base, 1)
    spark.createDataFrame([(1,)], "x int").write.parquet(first)
    second = versions.new_version(base, 2)
    spark.createDataFrame([(2,)], "x int").write.parquet(second)
    # A later version without its completion marker, as a stopped write would leave it.
    partial = versions.new_version(base, 3)
    os.makedirs(partial)
    assert versions.latest_version(spark, base) == second
    assert [r["x"] for r in versions.read_latest(spark, base).collect()] == [2]
    assert os.path.exists(first)


def test_new_versions_sort_by_order(spark, scratch):
    names = [versions.new_version(f"{scratch}/o", i) for i in (3, 10, 2)]
    assert sorted(names) == [names[2], names[0], names[1]]
