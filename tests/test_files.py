"""Yearly CSV files and ZIP archives stored in folders, compared with the line-based landing."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from sentinela.operators.region import cleaned_sources
from sentinela.schema import REQUIRED_COLUMNS, SOURCE_COLUMNS
from sentinela.sources import archives as A
from sentinela.sources import files as FS
from sentinela.sources import lines as L
from sentinela.sources.tables import read_archives, read_extract_lines
from tests.conftest import data_dir
from tests.oracle import same_rows, spark_rows
from tests.test_lines import PATTERN, fields


def write_files(root, pdf, keep_bad_layout: bool):
    """Write each raw file of ``pdf`` under ``root``; over-long lines are left out."""
    written = []
    for name, group in pdf.groupby("file_name"):
        lines = list(group.sort_values("line_no")["line"])
        header = fields(lines[0])
        if not keep_bad_layout and not all(c in header for c in REQUIRED_COLUMNS):
            continue
        body = [x for x in lines[1:] if len(fields(x)) <= len(header)]
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join([lines[0], *body]) + "\n", encoding="utf-8")
        written.append(name)
    return written


def test_read_yearly_csv_binds_by_name(spark, tmp_path):
    pdf = pd.read_parquet(f"{data_dir('odd')}/extract_lines.parquet")
    folder = sorted({f.split("/")[0] for f in pdf["file_name"]})[0]
    pdf = pdf[pdf["file_name"].str.startswith(folder + "/")]
    written = write_files(tmp_path, pdf, keep_bad_layout=False)
    yearly = [w for w in written if PATTERN.match(w.split("/")[-1])]
    assert yearly
    got = FS.read_yearly_csv(spark, str(tmp_path / folder))
    got_rows = spark_rows(got.select("source_file", *cleaned_sources(got, ())))[1]
    landed = L.extract_landing(read_extract_lines(spark, data_dir("odd"))).where(
        L.F.col("file_name").isin(*[f"{w}" for w in yearly]))
    expected = spark_rows(landed.select(L.file_name_of("file_name").alias("source_file"), *SOURCE_COLUMNS))[1]
    same_rows(got_rows, expected)


def test_bad_layout_stops_the_read(spark, tmp_path):
    pdf = pd.read_parquet(f"{data_dir('odd')}/extract_lines.parquet")
    write_files(tmp_path, pdf, keep_bad_layout=True)
    folders = sorted({f.split("/")[0] for f in pdf["file_name"]})
    bad = [f for f in folders if FS.csv_layout_check(spark, str(tmp_path / f)).count()]
    assert bad
    with pytest.raises(KeyError):
        FS.read_yearly_csv(spark, str(tmp_path / bad[0]))
    with pytest.raises(FileNotFoundError):
        FS.read_yearly_csv(spark, str(tmp_path / "absent"))


def test_archive_folder_keeps_zero_byte_files(spark, tmp_path):
    pdf = pd.read_parquet(f"{data_dir('sf0.001')}/archives.parquet")
    for path, content in zip(pdf["path"], pdf["content"]):
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    stored = A.read_archive_folder(spark, str(tmp_path))
    assert stored.count() == len(pdf)
    root = str(tmp_path).rstrip("/") + "/"
    got = {r["path"].split(root, 1)[-1]: r["status"] for r in A.archive_audit(stored).collect()}
    expected = {r["path"]: r["status"] for r in A.archive_audit(read_archives(spark, data_dir("sf0.001"))).collect()}
    assert got == expected and "empty_archive" in got.values()


def test_header_fields(spark, tmp_path):
    # A made-up header with a quoted name, a repeated name and a byte-order mark.
    path = tmp_path / "CHIKBR25.csv"
    path.write_text('﻿NU_ANO,"ID,X",NU_ANO\n2025,a,b\n', encoding="utf-8")
    assert FS.read_header(spark, str(path)) == ["NU_ANO", "ID,X", "NU_ANO"]
    assert os.path.exists(path)


def test_parse_modes(spark, tmp_path):
    # A made-up yearly file with one short and one over-long line.
    folder = tmp_path / "lote"
    folder.mkdir()
    (folder / "CHIKBR25.csv").write_text(
        "NU_ANO,ID_MUNICIP,ID_MN_RESI,SEM_PRI\n2025,530010,530010,202510\n2025,530010\n2025,1,2,3,4\n",
        encoding="utf-8")
    rows = FS.read_yearly_csv(spark, str(folder)).orderBy("SEM_PRI").collect()
    assert [r["SEM_PRI"] for r in rows] == [None, "202510"]
    assert FS.read_yearly_csv(spark, str(folder)).count() == 2
    assert [tuple(r) for r in FS.over_long_lines(spark, str(folder)).collect()] == [
        ("CHIKBR25.csv", 5, 4, "2025,1,2,3,4")]
    with pytest.raises(Exception):
        FS.read_yearly_csv(spark, str(folder), mode="FAILFAST").collect()
