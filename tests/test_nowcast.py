"""The range of the nowcast and its test on the past: hand-worked values, laws and the number of scans."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from sentinela.operators import delay, nowcast
from sentinela.sources.tables import read_notifications, read_region_members
from tests import fixtures as fx
from tests.conftest import data_dir


def scans(df) -> int:
    """How often the executed plan reads a Parquet table."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"(?m)^[^\n]*FileScan parquet", plan.split("== Initial Plan ==")[0]))


def _cases(spark, rows):
    """Made-up notifications of the member 530010: onset, entry, week text."""
    df = spark.createDataFrame(rows, "DT_SIN_PRI string, DT_DIGITA string, SEM_PRI string")
    fixed = {"ID_MUNICIP": "530010", "ID_MN_RESI": "530010", "NU_ANO": "2025", "source_file": "CHIKBR25.csv"}
    return df.withColumns({name: F.lit(value) for name, value in fixed.items()})


def test_range_worked_by_hand(spark):
    # Four mature cases, two entered after 1 day and two after 3: f is 0 at 0 days, 1/2 from 1 day and 1 from 3 days on.
    old = [("2025-01-01", "2025-01-02", None)] * 2 + [("2025-01-01", "2025-01-04", None)] * 2
    recent = [("2026-01-09", "2026-01-10", "202601"), ("2026-01-09", "2026-01-10", "202601"), ("2026-01-05", "2026-01-06", "202601")]
    found = nowcast.nowcast_weekly_interval(_cases(spark, old + recent), fx.members(spark)).first()
    # Ages 1, 1 and 5 on the snapshot 2026-01-10. Only pairs of the two young cases have an error: 4 pairs of 0.5 * 0.5 / (4 * 0.0625).
    assert (found["observed"], found["nowcast"]) == (3, 5.0)
    assert found["se_curve"] == pytest.approx(2.0) and found["se_entry"] == pytest.approx(2.0)
    assert found["low"] == 3 and found["high"] == pytest.approx(5 + 1.96 * math.sqrt(8))
    # A case entered on its onset day has an age that no mature case was entered by.
    none = nowcast.nowcast_weekly_interval(_cases(spark, [*old, ("2026-01-10", "2026-01-10", "202601")]), fx.members(spark)).first()
    assert none["observed"] == 1 and all(none[c] is None for c in ("nowcast", "se_curve", "se_entry", "low", "high"))


def test_laws_of_the_range(spark):
    folder = data_dir("sf0.01")
    rows = nowcast.nowcast_weekly_interval(read_notifications(spark, folder), read_region_members(spark, folder)).collect()
    known = [r for r in rows if r["nowcast"] is not None]
    assert all(r["observed"] <= r["low"] <= r["nowcast"] <= r["high"] for r in known)
    assert any(r["low"] == r["nowcast"] == r["high"] == r["observed"] for r in known) and any(r["high"] > r["nowcast"] for r in known)


def test_curves_of_month_ends_equal_curves_as_of(spark):
    n = read_notifications(spark, data_dir("sf0.01"))
    curves = nowcast.curves_at_month_ends(n)
    found = {(r["as_of"], r["dias"]): r["f"] for r in curves.collect()}
    assert min(found)[0] == dt.date(2021, 12, 31) and len(found) % 201 == 0
    for day in ("2022-02-28", "2024-06-30"):
        for r in delay.delay_curve_as_of(n, day).collect():
            assert found[dt.date.fromisoformat(day), r["dias"]] == pytest.approx(r["f"], rel=1e-12)
    assert scans(curves) == 1


def test_later_entries_never_change_what_was_known(spark):
    folder = data_dir("sf0.001")
    n, m = read_notifications(spark, folder), read_region_members(spark, folder)
    late = n.withColumn("DT_DIGITA", F.when(F.col("DT_DIGITA") > "2024-12-31", "2025-01-15").otherwise(F.col("DT_DIGITA")))
    # One entry keeps the snapshot where it was.
    late = late.union(n.orderBy(F.col("DT_DIGITA").desc()).where("DT_DIGITA like '2026-07-%'").limit(1))

    def known(df):
        rows = nowcast.nowcast_backtest(df, m).where("as_of <= '2024-12-31' and n_known > 0").collect()
        assert all(r["n_known"] <= r["n_final"] and (r["nowcast"] is None or r["n_known"] <= r["nowcast"] * (1 + 1e-12)) for r in rows)
        return {(r["as_of"], r["weeks_ago"]): (r["n_known"], r["nowcast"]) for r in rows}

    assert known(late) == known(n) and known(n)
