"""ZIP delivery audit, extraction and version choice on archives built by the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from sentinela.schema import SOURCE_COLUMNS
from sentinela.sources import archives as A

HEADER = "NU_ANO,ID_MUNICIP,ID_MN_RESI,SEM_PRI,DT_SIN_PRI,DT_DIGITA,EXTRA"


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def corrupt_crc(data: bytes) -> bytes:
    # Flip one byte of the stored CRC in the central directory and local header.
    blob = bytearray(data)
    local = blob.find(b"PK\x03\x04")
    blob[local + 14] ^= 0xFF
    central = blob.find(b"PK\x01\x02")
    blob[central + 16] ^= 0xFF
    return bytes(blob)


def csv_bytes(rows: list[str]) -> bytes:
    return ("\n".join([HEADER, *rows]) + "\n").encode()


ROWS_V1 = ["2025,530010,530010,202510,2025-03-02,2025-03-09,x", "2025,530010,530010,202510,2025-03-02,2025-03-09,x"]
ROWS_V2 = ROWS_V1[:1] + ["2025,520800,520800,202511,2025-03-09,2025-03-20,y", '2025,"5,3",NA,202512,,,"q""z"']

CASES = {
    "d/a/CHIKBR25.csv.zip": (dt.datetime(2026, 1, 5), make_zip({"any/Name.CSV": csv_bytes(ROWS_V1),
                                                               "notes.txt": b"hi", "dir/": b""}), "ok"),
    "d/b/CHIKBR25.csv.zip": (dt.datetime(2026, 2, 5), make_zip({"x.csv": csv_bytes(ROWS_V2)}), "ok"),
    "d/c/CHIKBR25.csv.zip": (dt.datetime(2026, 3, 5), b"", "empty_archive"),
    "d/d/CHIKBR24.csv.zip": (dt.datetime(2026, 1, 1), b"not a zip at all", "corrupt"),
    "d/e/CHIKBR24.csv.zip": (dt.datetime(2026, 1, 2), corrupt_crc(make_zip({"a.csv": csv_bytes(ROWS_V1)})), "corrupt"),
    "d/f/CHIKBR24.csv.zip": (dt.datetime(2026, 1, 3), make_zip({"a.csv": b"x", "b.csv": b"y"}), "wrong_csv_count"),
    "d/g/CHIKBR24.csv.zip": (dt.datetime(2026, 1, 4), make_zip({"a.txt": b"x"}), "wrong_csv_count"),
    "d/h/CHIKBR24.csv.zip": (dt.datetime(2026, 1, 5), make_zip({"a.csv": b""}), "empty_csv"),
    "d/i/CHIKBR23.csv.zip": (dt.datetime(2026, 1, 6), make_zip({"a.csv": csv_bytes(ROWS_V1)})[:-30], "corrupt"),
}


@pytest.fixture(scope="module")
def archives(spark):
    rows = [(p, m, len(c), c) for p, (m, c, _) in CASES.items()]
    return spark.createDataFrame(rows, "path string, modified timestamp_ntz, length bigint, content binary")


def test_audit_statuses(archives):
    got = {r["path"]: r for r in A.archive_audit(archives).collect()}
    assert {p: r["status"] for p, r in got.items()} == {p: s for p, (_, _, s) in CASES.items()}
    ok = got["d/a/CHIKBR25.csv.zip"]
    assert (ok["n_csv"], ok["member"], ok["year"]) == (1, "any/Name.CSV", 2025)
    assert ok["csv_bytes"] == len(csv_bytes(ROWS_V1))
    assert got["d/f/CHIKBR24.csv.zip"]["n_csv"] == 2 and got["d/f/CHIKBR24.csv.zip"]["member"] is None
    assert got["d/c/CHIKBR25.csv.zip"]["n_csv"] is None


def test_extract_binds_by_name_and_keeps_repeats(archives):
    rows = A.archive_extract(archives).orderBy("path", "line_no").collect()
    assert [r["path"] for r in rows] == ["d/a/CHIKBR25.csv.zip"] * 2 + ["d/b/CHIKBR25.csv.zip"] * 3
    assert {r["source_file"] for r in rows} == {"CHIKBR25.csv"}
    last = rows[-1]
    assert (last["ID_MUNICIP"], last["ID_MN_RESI"], last["DT_SIN_PRI"]) == ("5,3", None, None)
    assert [r["line_no"] for r in rows] == [2, 3, 2, 3, 4]
    assert A.archive_extract(archives).columns == ["path", "source_file", "line_no", *SOURCE_COLUMNS]


def test_latest_delivery_merge_and_status(archives):
    merged = A.latest_delivery_merge(archives).collect()
    assert {r["path"] for r in merged} == {"d/b/CHIKBR25.csv.zip"} and len(merged) == 3
    status = {r["year"]: r for r in A.delivery_status_by_year(archives).collect()}
    assert status[2025]["n_deliveries"] == 3 and status[2025]["n_ok"] == 2
    assert status[2025]["current_path"] == "d/b/CHIKBR25.csv.zip"
    assert status[2025]["latest_status"] == "empty_archive"
    assert status[2024]["current_path"] is None and status[2024]["n_ok"] == 0


def test_version_diff(archives):
    got = A.delivery_version_diff(archives).collect()
    assert [(r["year"], r["path"], r["prev_path"], r["n_added"], r["n_removed"]) for r in got] == [
        (2025, "d/b/CHIKBR25.csv.zip", "d/a/CHIKBR25.csv.zip", 2, 1)]
