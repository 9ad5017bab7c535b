"""The whole run on hand-made rows: slice rules, curve values, reports and guards."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from sentinela.operators import audit, delay, region
from sentinela.plans import run as R
from sentinela.schema import SLICE_COLUMNS
from sentinela.sources.tables import read_notifications, read_region_members
from sentinela.sources.versions import read_latest
from tests import fixtures as fx
from tests.conftest import data_dir


def test_slice_rules(spark):
    got = region.regional_slice(fx.notifications(spark), fx.members(spark))
    rows = {(r["DT_DIGITA"], r["ID_MUNICIP"]): r for r in got.collect()}
    assert len(rows) == 8
    assert "ROW" not in got.columns and got.columns[-6:] == ["ANO_EPI", "SE", "MUN_NOTIF_NOME", "MUN_RESI_NOME",
                                                               "MUN_RESI_UF", "FORA_DO_MUN"]
    fora = sorted((r["DT_DIGITA"], r["FORA_DO_MUN"]) for r in rows.values())
    assert fora == [("2025-03-01", "1"), ("2025-03-02", "0"), ("2025-03-05", "0"), ("2025-03-09", "1"),
                    ("2025-09-18", "1"), ("2026-01-13", "0"), ("2026-03-16", "1"), ("2026-03-21", "0")]
    r3 = rows[("2025-09-18", "355030")]
    assert r3["FEBRE"] is None and r3["MUN_NOTIF_NOME"] is None and r3["MUN_RESI_UF"] == "GQ"
    r6 = rows[("2025-03-05", "317040")]
    assert r6["SEM_PRI"] is None and r6["ANO_EPI"] is None and r6["SE"] is None
    assert rows[("2025-03-01", "530010")]["ID_MN_RESI"] is None
    r8 = rows[("2026-01-13", "530010")]
    assert (r8["ANO_EPI"], r8["SE"], r8["NU_ANO"]) == ("2025", "53", "2026")


def test_lenient_rule_accepts_seven_digits(spark):
    got = region.regional_slice_lenient(fx.notifications(spark), fx.members(spark)).collect()
    assert len(got) == 9
    seven = [r for r in got if r["ID_MUNICIP"] == "5300108"][0]
    assert seven["MUN_NOTIF_NOME"] == "Capital Test" and seven["FORA_DO_MUN"] == "0"


def test_curve_values(spark):
    curve = {r["dias"]: r for r in delay.national_delay_curve(fx.notifications(spark)).collect()}
    assert len(curve) == 201 and {r["n_base"] for r in curve.values()} == {6}
    assert {r["snapshot"] for r in curve.values()} == {"2026-07-12"}
    for d, r in curve.items():
        expected = 1 / 6 if d < 7 else 4 / 6 if d < 14 else 5 / 6 if d < 200 else 1.0
        assert r["f"] == pytest.approx(expected, rel=1e-15)
    assert curve[200]["f"] == 1.0


def test_reports(spark):
    n, m = fx.notifications(spark), fx.members(spark)
    modal = {r["source_file"]: (r["n_slice"], r["modal_year"]) for r in audit.file_modal_year(n, m).collect()}
    assert modal == {"CHIKBR25.csv": (5, "2025"), "CHIKBR26.csv": (3, "2026")}
    mism = {r["source_file"]: r["mismatches"] for r in audit.year_mismatch(n, m).collect()}
    assert mism == {"CHIKBR25.csv": 1, "CHIKBR26.csv": 1}
    funnel = {r["source_file"]: (r["national_rows"], r["regional_rows"]) for r in audit.file_funnel(n, m).collect()}
    assert funnel == {"CHIKBR25.csv": (7, 5), "CHIKBR26.csv": (4, 3)}
    assert {r["ano_epi"]: r["n"] for r in audit.cases_by_epi_year(n, m).collect()} == {"2025": 5, "2026": 2}
    assert [r["cod6"] for r in audit.silent_members(n, m).collect()] == ["520010"]
    sizes = delay.cohort_size(n).first()
    assert (sizes["n_in_bounds"], sizes["n_mature"], sizes["status"]) == (7, 6, "small")


def test_whole_run_writes_sorted_outputs(spark, scratch):
    summary = R.surveillance_run(fx.notifications(spark), fx.members(spark), f"{scratch}/out",
                                 work_dir=f"{scratch}/work").first()
    assert summary.asDict() == {"national_rows": 11, "slice_rows": 8, "snapshot": "2026-07-12",
                                "n_base": 6, "silent_members": 1}
    slice_files = glob.glob(f"{scratch}/out/regional_slice/version=*/*.csv")
    curve_files = glob.glob(f"{scratch}/out/delay_curve/version=*/*.csv")
    assert len(slice_files) == 1 and len(curve_files) == 1
    back = spark.read.option("header", True).csv(slice_files[0])
    keys = [(r["ANO_EPI"], r["SE"]) for r in back.collect()]
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0] or "", k[1] is None, k[1] or ""))
    assert keys[-1] == (None, None) and back.count() == 8
    funnel = read_latest(spark, f"{scratch}/out/file_funnel").collect()
    assert sum(r["national_rows"] for r in funnel) == 11 and sum(r["regional_rows"] for r in funnel) == 8
    assert {r["mismatches"] for r in read_latest(spark, f"{scratch}/out/year_mismatch").collect()} == {1}
    dias = [int(r["dias"]) for r in spark.read.option("header", True).csv(curve_files[0]).collect()]
    assert dias == list(range(201))


def _marker(path: str) -> set[str]:
    return {os.path.basename(p) for p in glob.glob(f"{path}/**/*", recursive=True)}


@pytest.mark.parametrize("variant", ["no_required_column", "no_regional_row", "no_mature_row", "no_entry_date"])
def test_guards_fail_before_writing(spark, scratch, variant):
    out = f"{scratch}/out"
    R.surveillance_run(fx.notifications(spark), fx.members(spark), out, work_dir=f"{scratch}/w0").collect()
    before = _marker(out)
    n = fx.notifications(spark)
    if variant == "no_required_column":
        n, error = n.drop("SEM_PRI"), KeyError
    elif variant == "no_regional_row":
        n, error = n.where(~F.col("ID_MUNICIP").isin("530010", "317040", "521250")
                           & ~F.col("ID_MN_RESI").isin("520800", "530010", "317040", "521250")), R.RunFailed
    elif variant == "no_mature_row":
        n, error = n.withColumn("DT_DIGITA", F.lit("2026-07-12")).withColumn("DT_SIN_PRI", F.lit("2026-07-01")), \
            R.RunFailed
    else:
        n, error = n.withColumn("DT_DIGITA", F.lit("9999-01-01")), R.RunFailed
    with pytest.raises(error):
        R.surveillance_run(n, fx.members(spark), out, work_dir=f"{scratch}/w1")
    assert _marker(out) == before


def test_repeated_rows_stay_repeated(spark):
    rows = fx.ROWS + [fx.ROWS[0]] * 3
    n = fx.notifications(spark, rows)
    got = region.regional_slice(n, fx.members(spark))
    assert got.count() == 11
    run = R.prepare_run(n, fx.members(spark), work_dir=None)
    assert run.regional_slice.count() == 11


def test_staging_moves_no_row_between_tasks(spark):
    staged = R.stage(fx.notifications(spark), region.region_from_members(fx.members(spark)))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Aggregate" not in plan


def test_whole_run_slice_equals_the_slice_job(spark):
    folder = data_dir("sf0.01")
    n, m = read_notifications(spark, folder), read_region_members(spark, folder)
    got, expected = R.prepare_run(n, m).regional_slice, region.regional_slice(n, m).select(*SLICE_COLUMNS)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty() and not got.isEmpty()


@pytest.mark.parametrize("report", [audit.file_modal_year, audit.year_mismatch])
def test_year_reports_read_the_table_once(spark, report):
    folder = data_dir("sf0.001")
    found = report(read_notifications(spark, folder), read_region_members(spark, folder))
    scans = [x for x in found._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").split("\n")
             if "SEM_PRI" in x]
    assert len(scans) == 1


def test_slice_parts_in_name_order_are_sorted(spark, scratch):
    from sentinela.plans import jobs
    from sentinela.sources.sinks import write_slice
    sliced = jobs.regional_slice(spark, data_dir("sf0.01"))
    # Keep the sorted ranges apart; adaptive execution would merge such small ones into one part.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        target = write_slice(sliced.repartition(5), f"{scratch}/parts", single_file=False)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(glob.glob(f"{target}/part-*.csv"))
    assert len(parts) > 1
    keys = []
    for part in parts:
        keys += [(r["ANO_EPI"], r["SE"]) for r in spark.read.option("header", True).csv(part).collect()]
    assert len(keys) == sliced.count()
    # An empty week text (from a four-character week) is written as an empty field and reads back as null.
    keys = [(y, "" if w is None and y is not None else w) for y, w in keys]
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0] or "", k[1] is None, k[1] or ""))
