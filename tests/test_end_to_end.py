"""End-to-end jobs from raw lines and ZIP deliveries against independent readings of the same input."""

from __future__ import annotations

import io
import zipfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sentinela.operators import delay, region
from sentinela.plans import endtoend
from sentinela.plans import run as run_plan
from sentinela.plans.run import RunFailed
from sentinela.schema import SOURCE_COLUMNS
from sentinela.sources import archives as A
from sentinela.sources.releases import published, read_published
from sentinela.sources.tables import read_archives, read_extract_lines, read_region_members
from sentinela.sources.versions import read_latest
from tests.conftest import data_dir
from tests.oracle import assert_matches, same_rows, spark_rows
from tests.test_lines import PATTERN, fields, matching

FOLDER = "odd"


def brute_force_landing(lines: pd.DataFrame) -> pd.DataFrame:
    """Land raw lines with Python's csv module, binding columns by header name."""
    files: dict[str, dict[int, str]] = {}
    for f, n, line in lines.itertuples(index=False):
        files.setdefault(f, {})[int(n)] = line
    out = []
    for f, rows in matching(files).items():
        header = fields(rows[1])
        if not all(r in header for r in ("ID_MUNICIP", "ID_MN_RESI", "SEM_PRI", "NU_ANO")):
            continue
        for n in sorted(k for k in rows if k > 1):
            vals = fields(rows[n])
            if len(vals) > len(header):
                continue
            rec = {"source_file": f, "line_no": n}
            for c in SOURCE_COLUMNS:
                rec[c] = vals[header.index(c)] if c in header and header.index(c) < len(vals) else None
            out.append(rec)
    return pd.DataFrame(out, columns=["source_file", "line_no", *SOURCE_COLUMNS]).astype(object)


@pytest.fixture(scope="module")
def landed_duck():
    folder = data_dir(FOLDER)
    con = duckdb.connect()
    lines = pd.read_parquet(f"{folder}/extract_lines.parquet")
    notifications = brute_force_landing(lines)
    con.register("notifications_df", notifications)
    con.execute("CREATE TABLE notifications AS SELECT * FROM notifications_df")
    con.execute(f"CREATE VIEW region_members AS SELECT * FROM read_parquet('{folder}/region_members.parquet')")
    return con


def test_extract_regional_slice(spark, landed_duck):
    folder = data_dir(FOLDER)
    got = endtoend.extract_regional_slice(read_extract_lines(spark, folder), read_region_members(spark, folder))
    assert_matches(got, region.REGIONAL_SLICE_SQL, landed_duck)


def test_extract_delay_curve(spark, landed_duck):
    got = endtoend.extract_delay_curve(read_extract_lines(spark, data_dir(FOLDER)))
    assert_matches(got, delay.NATIONAL_DELAY_CURVE_SQL, landed_duck)


def test_extract_file_funnel(spark, landed_duck):
    folder = data_dir(FOLDER)
    got = endtoend.extract_file_funnel(read_extract_lines(spark, folder), read_region_members(spark, folder))
    lines = pd.read_parquet(f"{folder}/extract_lines.parquet")
    names = {f for f in lines["file_name"] if PATTERN.match(f.rsplit("/", 1)[-1])}
    counts = dict(landed_duck.execute(
        "SELECT source_file, count(*) FROM notifications GROUP BY 1").fetchall())
    regional = dict(landed_duck.execute(
        "SELECT source_file, count(*) FROM notifications WHERE "
        "(CASE WHEN ID_MUNICIP = '' THEN NULL ELSE ID_MUNICIP END) IN (SELECT cod6 FROM region_members) OR "
        "(CASE WHEN ID_MN_RESI = '' THEN NULL ELSE ID_MN_RESI END) IN (SELECT cod6 FROM region_members) "
        "GROUP BY 1").fetchall())
    expected = [(f, counts.get(f, 0), regional.get(f, 0)) for f in names]
    same_rows(spark_rows(got)[1], expected)


def python_audit(content: bytes) -> str:
    """An independent reading of one archive's status."""
    if not content:
        return "empty_archive"
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        for info in zf.infolist():
            zf.read(info.filename)
    except Exception:
        return "corrupt"
    csvs = [i for i in zf.infolist() if not i.filename.endswith("/") and i.filename.lower().endswith(".csv")]
    if len(csvs) != 1:
        return "wrong_csv_count"
    return "empty_csv" if csvs[0].file_size == 0 else "ok"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_audit_on_deliveries(spark, scale):
    folder = data_dir(scale)
    pdf = pd.read_parquet(f"{folder}/archives.parquet")
    expected = {p: python_audit(c) for p, c in zip(pdf["path"], pdf["content"])}
    got = {r["path"]: r["status"] for r in A.archive_audit(read_archives(spark, folder)).collect()}
    assert got == expected
    assert len(set(got.values())) >= 3


def test_delivery_jobs_agree_with_the_merge(spark):
    folder = data_dir("sf0.01")
    archives, members = read_archives(spark, folder), read_region_members(spark, folder)
    merged = A.latest_delivery_merge(archives).toPandas().astype(object)
    con = duckdb.connect()
    con.register("m", merged.where(pd.notna(merged), None))
    con.execute("CREATE TABLE notifications AS SELECT * FROM m")
    con.execute(f"CREATE VIEW region_members AS SELECT * FROM read_parquet('{folder}/region_members.parquet')")
    assert_matches(endtoend.delivery_regional_slice(archives, members), region.REGIONAL_SLICE_SQL, con)
    assert_matches(endtoend.delivery_delay_curve(archives), delay.NATIONAL_DELAY_CURVE_SQL, con)


def test_extract_run_accounts_for_every_file(spark, scratch, landed_duck):
    folder = data_dir(FOLDER)
    el, members = read_extract_lines(spark, folder), read_region_members(spark, folder)
    got = {r["file_name"]: r for r in endtoend.extract_run(el, members, f"{scratch}/out").collect()}
    lines = pd.read_parquet(f"{folder}/extract_lines.parquet")
    files: dict[str, dict[int, str]] = {}
    for f, n, line in lines.itertuples(index=False):
        files.setdefault(f, {})[int(n)] = line
    landed = dict(landed_duck.execute("SELECT source_file, count(*) FROM notifications GROUP BY 1").fetchall())
    sliced = endtoend.extract_regional_slice(el, members).count()
    assert set(got) == set(matching(files))
    for name, rows in matching(files).items():
        row, header = got[name], fields(rows[1])
        lacking = [c for c in ("ID_MUNICIP", "ID_MN_RESI", "NU_ANO", "SEM_PRI") if c not in header]
        assert row["missing_columns"] == (",".join(lacking) or None)
        assert (row["n_data_lines"], row["n_landed"]) == (len(rows) - 1, landed.get(name, 0))
        if not lacking:
            assert row["n_landed"] + row["n_quarantined"] == row["n_data_lines"]
    assert any(r["missing_columns"] for r in got.values()) and any(r["n_quarantined"] for r in got.values())
    assert sum(r["n_regional"] for r in got.values()) == sliced
    assert read_published(spark, f"{scratch}/out", "landed").count() == sum(landed.values())
    assert read_published(spark, f"{scratch}/out", "regional_slice", "csv", header="true").count() == sliced
    assert read_published(spark, f"{scratch}/out", "delay_curve", "csv", header="true").count() == 201


def test_a_stopped_extract_run_leaves_the_outputs_in_force(spark, scratch, monkeypatch):
    folder, out = data_dir(FOLDER), f"{scratch}/out"
    el, members = read_extract_lines(spark, folder), read_region_members(spark, folder)
    endtoend.extract_run(el, members, out)
    before = published(spark, out)
    assert {"landed", "quarantine", "files", "regional_slice", "delay_curve"} <= set(before)
    with pytest.raises(RunFailed, match="no file name"):
        endtoend.extract_run(el.where("file_name like '%.bak'"), members, out)
    with pytest.raises(RunFailed, match="slice is empty"):
        endtoend.extract_run(el, members.withColumn("cod6", F.concat(F.lit("x"), "cod6")), out)
    # The slice is written after the curve; if that fails, no reader sees the new curve either.
    monkeypatch.setattr(run_plan, "write_slice", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        endtoend.extract_run(el, members, out)
    assert published(spark, out) == before
    monkeypatch.undo()
    endtoend.extract_run(el, members, out)
    after = published(spark, out)
    assert set(after) == set(before) and not set(after.values()) & set(before.values())


def test_delivery_run_accounts_for_every_archive(spark, scratch):
    folder, out = data_dir("sf0.01"), f"{scratch}/out"
    archives, members = read_archives(spark, folder), read_region_members(spark, folder)
    got = {r["path"]: r for r in endtoend.delivery_run(archives, members, out).collect()}
    pdf = pd.read_parquet(f"{folder}/archives.parquet")
    status = {p: python_audit(c) for p, c in zip(pdf["path"], pdf["content"])}
    year = {p: 2000 + int(p.rsplit("CHIKBR", 1)[1][:2]) for p in status}
    latest = {}
    for modified, path in sorted(zip(pdf["modified"], pdf["path"])):
        if status[path] == "ok":
            latest[year[path]] = path
    merged = A.latest_delivery_merge(archives).groupBy("path").count().collect()
    landed = {r["path"]: r["count"] for r in merged}
    assert {p: (r["year"], r["status"], r["n_landed"]) for p, r in got.items()} == {
        p: (year[p], s, landed.get(p, 0)) for p, s in status.items()}
    assert {p: r["role"] for p, r in got.items()} == {
        p: "current" if p in latest.values() else "superseded" if s == "ok" else "rejected" for p, s in status.items()}
    assert sum(r["n_regional"] for r in got.values()) == endtoend.delivery_regional_slice(archives, members).count()


def test_archive_statuses_outlast_a_failed_delivery_run(spark, scratch):
    folder, out = data_dir("sf0.001"), f"{scratch}/out"
    archives = read_archives(spark, folder).where("path not like '%CHIKBR23%'")
    with pytest.raises(RunFailed, match="2023"):
        endtoend.delivery_run(archives, read_region_members(spark, folder), out)
    assert read_latest(spark, f"{out}/archive_status").count() == archives.count()
    assert published(spark, out) == {}


def test_a_current_delivery_without_a_required_column_stops_the_run(spark, scratch):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as zf:
        zf.writestr("a.csv", "ID_MUNICIP,ID_MN_RESI,NU_ANO\n530010,530010,2025\n")
    made = spark.createDataFrame([("x/CHIKBR25.csv.zip", pd.Timestamp("2026-01-01").to_pydatetime(), 1, held.getvalue())],
                                 "path string, modified timestamp_ntz, length long, content binary")
    with pytest.raises(RunFailed, match="SEM_PRI"):
        endtoend.delivery_run(made, read_region_members(spark, data_dir("odd")), f"{scratch}/out", years=(2025,))


def test_curves_after_each_delivery_equal_full_recounts(spark, scratch, monkeypatch):
    archives = read_archives(spark, data_dir("sf0.001"))
    order = [r["path"] for r in A.archive_audit(archives).where("status = 'ok'").orderBy("modified", "path").collect()]

    def curves(df):
        found: dict[str, list[tuple]] = {}
        for r in endtoend.replaceable_delay_curve(df, f"{scratch}/store").collect():
            found.setdefault(r["path"], []).append((r["dias"], r["f"], r["n_base"], r["snapshot"]))
        return found

    # Half of the deliveries arrive first; the second call unpacks only the others.
    first = curves(archives.where(F.col("path").isin(*order[:6])))
    unpacked = []
    land = endtoend.land_archives
    monkeypatch.setattr(endtoend, "land_archives", lambda df, **k: (unpacked.extend(r["path"] for r in df.select("path").collect()), land(df, **k))[1])
    found = curves(archives)
    # After the first delivery alone no case is mature, so it has no curve.
    assert set(unpacked) == set(order[6:]) and set(found) == set(order[1:])
    assert {p: sorted(c) for p, c in first.items()} == {p: sorted(found[p]) for p in first}
    for at in (1, 5, len(order) - 1):
        seen = archives.where(F.col("path").isin(*order[:at + 1]))
        same_rows(found[order[at]], spark_rows(endtoend.delivery_delay_curve(seen))[1])
