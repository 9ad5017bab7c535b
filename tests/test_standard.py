"""Typed notifications with their report, and the corrected delay curve on made-up truncated data."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sentinela.operators import delay, standard
from sentinela.sources.releases import read_published
from sentinela.sources.tables import read_notifications
from tests.conftest import data_dir
from tests.test_nowcast import scans


def test_report_counts_the_failed_checks_of_each_file(spark, scratch):
    n = read_notifications(spark, data_dir("odd"))
    # A made-up row that fails every check.
    n = n.unionByName(n.sparkSession.createDataFrame(
        [("made.csv", "2020", "2025-01-04", "2025-01-05", "202501", "2025-01-03")],
        "source_file string, NU_ANO string, DT_NOTIFIC string, DT_SIN_PRI string, SEM_PRI string, DT_DIGITA string"), allowMissingColumns=True)
    rows = standard.publish_standard_notifications(n, scratch).collect()
    assert len(rows) == n.count()
    report = {r["source_file"]: r for r in read_published(spark, scratch, "failed_checks").collect()}
    assert set(report) == {r["source_file"] for r in rows}
    for check in standard.CHECKS:
        assert sum(r[check] for r in report.values()) == sum(check in (r["issues"] or "").split(",") for r in rows) > 0
    assert sum(r["n_rows"] for r in report.values()) == len(rows)


def test_corrected_curve_recovers_a_known_one(spark):
    # Made-up cases with uniform delays of 0 to 200 days, and onsets up to the snapshot; entries after it are not known yet.
    draw, snapshot = random.Random(4), dt.date(2026, 1, 1)
    rows = [("2024-01-01", str(snapshot))]
    for _ in range(40_000):
        onset = snapshot - dt.timedelta(draw.randint(120, 260))
        entry = onset + dt.timedelta(draw.randint(0, 200))
        if entry <= snapshot:
            rows.append((str(onset), str(entry)))
    df = spark.createDataFrame(rows, "DT_SIN_PRI string, DT_DIGITA string")
    curve = delay.truncation_corrected_curve(df).collect()
    assert len(curve) == 201 and curve[200]["f"] == 1.0
    for r in curve:
        assert r["f"] == pytest.approx((r["dias"] + 1) / 201, abs=0.02) and r["f"] <= r["f_uncorrected"] + 1e-12
    assert max(r["f_uncorrected"] - (r["dias"] + 1) / 201 for r in curve) > 0.05


def test_corrected_curve_reads_the_table_once(spark):
    assert scans(delay.truncation_corrected_curve(read_notifications(spark, data_dir("sf0.001")))) == 1
