"""Raw-line landing and file audits against a brute-force Python reading of the same lines."""

from __future__ import annotations

import csv
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from sentinela.schema import REQUIRED_COLUMNS, SOURCE_COLUMNS, MISSING_TOKENS
from sentinela.sources import lines as L
from sentinela.sources.tables import read_extract_lines
from sentinela.sources.versions import read_latest
from tests.conftest import data_dir
from tests.oracle import same_rows, spark_rows

PATTERN = re.compile(r"^CHIKBR.*\.csv$", re.S)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def files(scale):
    pdf = pd.read_parquet(f"{data_dir(scale)}/extract_lines.parquet")
    out = defaultdict(dict)
    for f, n, line in pdf.itertuples(index=False):
        out[f][int(n)] = line
    return out


def fields(line):
    return next(csv.reader([line])) if line else [""]


def matching(files):
    return {f: v for f, v in files.items() if PATTERN.match(f.rsplit("/", 1)[-1])}


def test_extract_landing(spark, scale, files):
    expected = []
    for f, lines in matching(files).items():
        header = fields(lines[1])
        if not all(r in header for r in REQUIRED_COLUMNS):
            continue
        pos = {c: header.index(c) for c in SOURCE_COLUMNS if c in header}
        for n in sorted(lines):
            if n == 1:
                continue
            vals = fields(lines[n])
            if len(vals) > len(header):
                continue
            row = []
            for c in SOURCE_COLUMNS:
                v = vals[pos[c]] if c in pos and pos[c] < len(vals) else None
                row.append(None if v is None or v in MISSING_TOKENS else v)
            expected.append((f, n, *row))
    got = L.extract_landing(read_extract_lines(spark, data_dir(scale)))
    assert got.columns == ["file_name", "line_no", *SOURCE_COLUMNS]
    same_rows(spark_rows(got)[1], expected)


def test_header_inventory_and_layout(spark, scale, files):
    inv, layout, report, malformed = [], [], [], []
    for f, lines in matching(files).items():
        header = fields(lines[1])
        inv += [(f, i + 1, c, c in SOURCE_COLUMNS) for i, c in enumerate(header)]
        layout += [(f, r) for r in REQUIRED_COLUMNS if r not in header]
        report += [(f, c, "absent") for c in SOURCE_COLUMNS if c not in header]
        report += [(f, c, "unknown") for c in dict.fromkeys(header) if c not in SOURCE_COLUMNS]
        data = [len(fields(lines[n])) for n in lines if n > 1]
        malformed.append((f, len(data), sum(x < len(header) for x in data), sum(x > len(header) for x in data)))
    el = read_extract_lines(spark, data_dir(scale))
    same_rows(spark_rows(L.header_inventory(el))[1], inv)
    same_rows(spark_rows(L.layout_check(el))[1], layout)
    same_rows(spark_rows(L.missing_columns_report(el))[1], report)
    same_rows(spark_rows(L.malformed_line_report(el))[1], malformed)


def test_discovery_and_missing_years(spark, scale, files):
    folders = defaultdict(list)
    for f, lines in files.items():
        folder, name = f.rsplit("/", 1) if "/" in f else ("", f)
        folders[folder].append((name, len(lines)))
    discovery, missing = [], []
    for folder, names in folders.items():
        hits = [(folder, n, k) for n, k in names if PATTERN.match(n)]
        discovery += hits or [(folder, None, 0)]
        present = {n for n, _ in names}
        missing += [(folder, y, f"CHIKBR{y % 100:02d}.csv") for y in range(2021, 2027)
                    if f"CHIKBR{y % 100:02d}.csv" not in present]
    el = read_extract_lines(spark, data_dir(scale))
    same_rows(spark_rows(L.file_discovery(el))[1], discovery)
    same_rows(spark_rows(L.missing_years(el))[1], missing)


def test_split_csv_line_edge_cases(spark):
    # Made-up lines covering empty fields, quotes, doubled quotes and commas inside quotes.
    cases = ["a,b,,c", "a,", "", '"x,y",z', '"a""b",c', 'a,"",b', ",", ",a", '"",""', 'x,"q""",y']
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    got = [r[0] for r in df.select(L.split_csv_line("line")).collect()]
    assert got == [fields(c) for c in cases]
    # An unterminated quote is kept as written rather than swallowing the rest of the line.
    odd = spark.createDataFrame([('a,"b,c',)], "line string").select(L.split_csv_line("line")).first()[0]
    assert odd == ["a", '"b', "c"]


def test_rerun_lands_each_file_once(spark, scratch):
    el = read_extract_lines(spark, data_dir("sf0.001"))
    landed = L.extract_landing(el)
    target = f"{scratch}/landed"
    first_version = L.write_landed(landed, target)
    first = read_latest(spark, target).count()
    # A rerun after a stop writes a new complete version; readers see each file once.
    L.write_landed(landed.where(landed.file_name.endswith("CHIKBR22.csv")), target)
    L.write_landed(landed, target)
    assert read_latest(spark, target).count() == first == landed.count()
    assert os.path.exists(first_version)
