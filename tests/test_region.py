"""Region dimension checks on a made-up dirty dimension."""

from __future__ import annotations

import pytest

from sentinela.operators import audit, region
from tests import fixtures as fx

# Made-up members: a repeated code, a five-digit code, a check-digit mismatch and a missing name.
DIRTY = [
    ("530010", "5300108", "A", "DQ", 10, "made up"),
    ("530010", "5300108", "A again", "DQ", 10, "made up"),
    ("52080", "5208004", "Short", "GQ", 10, "made up"),
    ("521250", "5299999", "Other digits", "GQ", 10, "made up"),
    ("317040", "3170404", None, "MQ", 10, "made up"),
    ("520010", "5200100", "Clean", "GQ", 10, "made up"),
]


def test_dimension_audit_names_every_problem(spark):
    members = spark.createDataFrame(DIRTY, fx.MEMBER_SCHEMA)
    got = sorted(tuple(r) for r in audit.region_dimension_audit(members).collect())
    assert got == [("317040", "missing_value"), ("52080", "bad_cod6"), ("52080", "cod7_mismatch"),
                   ("521250", "cod7_mismatch"), ("530010", "duplicate_cod6")]


def test_clean_dimension_has_no_problem(spark):
    assert audit.region_dimension_audit(fx.members(spark)).count() == 0


def test_repeated_code_is_refused_before_lookups(spark):
    members = spark.createDataFrame(DIRTY, fx.MEMBER_SCHEMA)
    with pytest.raises(ValueError):
        region.region_from_members(members)


def test_large_region_uses_joins_with_same_result(spark):
    n, m = fx.notifications(spark), fx.members(spark)
    small = region.slice_rows(n, region.region_from_members(m))
    large = region.slice_rows(n, region.region_from_members(m, max_broadcast_rows=2))
    assert region.region_from_members(m, max_broadcast_rows=2).codes is None
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, large.collect()), key=repr)


def test_large_region_audits_match(spark):
    n, m = fx.notifications(spark), fx.members(spark)
    big = region.region_from_members(m, max_broadcast_rows=2)
    from pyspark.sql import functions as F
    flagged = audit.flag_members(n.select("ID_MUNICIP"), big, {"x": F.col("ID_MUNICIP")})
    assert sorted(r["x"] for r in flagged.collect()) == sorted(
        c in {"530010", "520800", "521250", "317040", "520010"} for c in [r[6] for r in fx.ROWS])
