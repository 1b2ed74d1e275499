"""CSV staging from text lines, checked against Python's csv module file by file."""

from __future__ import annotations

import csv
import io
import os
import re

import pandas as pd
import pytest

from tablewash.plans import csvfiles
from tablewash.sources import csv_text
from tablewash.streaming import csv_stage


def brute_force_files(tables_dir):
    lines = pd.read_parquet(os.path.join(tables_dir, "csv_lines.parquet"))
    lines = lines.drop_duplicates(["file_path", "line_no"]).sort_values(["file_path", "line_no"])
    out = {}
    for path, g in lines.groupby("file_path"):
        text = "\n".join(g["line"].tolist())
        rows = list(csv.reader(io.StringIO(text, newline="")))
        out[path] = rows
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stage_matches_python_csv(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    expected = []
    for path, rows in brute_force_files(tables).items():
        for i, r in enumerate(rows[1:], start=1):
            expected.append((path, i, len(r), tuple(v if v != "" else None for v in r)))
    got = csvfiles.stage_csv_files_query(spark, tables, str(tmp_path / "out")).collect()
    got = [(r.file_path, r.row_id, r.n_fields, tuple(r.fields)) for r in got]
    assert sorted(got) == sorted(expected)
    staged = [d for d in os.listdir(tmp_path / "out" / "staged")]
    assert sorted(staged) == ["customers_csv", "heart_csv", "vehicles_csv"]
    log = spark.read.parquet(str(tmp_path / "out" / "audit_log")).collect()
    assert sum(r.affected_rows for r in log) == len(expected)


def test_header_catalog(spark, sf001):
    got = sorted(tuple(r) for r in csvfiles.header_catalog_query(spark, sf001).collect())
    want = sorted((p, i + 1, name) for p, rows in brute_force_files(sf001).items() for i, name in enumerate(rows[0]))
    assert got == want


def test_quoted_fields_and_crlf(spark):
    # Invented lines of one small file: quoted comma, doubled quote, quoted newline, CRLF endings.
    rows = [("f/a.csv", 1, "x,y\r"), ("f/a.csv", 2, '"x ""q"", y",2\r'), ("f/a.csv", 3, '"multi\r'),
            ("f/a.csv", 4, 'line",\r'), ("f/a.csv", 5, ",last\r")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = sorted((r.row_id, tuple(r.fields)) for r in csv_text.parse_records(csv_text.records(df, block=2)).where("row_id > 0").collect())
    assert got == [(1, ('x "q", y', "2")), (2, ("multi\r\nline", None)), (3, (None, "last"))]


def test_block_boundaries_do_not_change_records(spark, sf001):
    src = csvfiles.lines(spark, sf001)
    small = sorted(tuple(r) for r in csv_text.records(src, block=7).select("file_path", "record_no", "text").collect())
    large = sorted(tuple(r) for r in csv_text.records(src).select("file_path", "record_no", "text").collect())
    assert small == large


# Made-up files: stray quotes, text after a closing quote, a header over two lines, quotes left open, a header alone.
ODD_FILES = {
    "f/stray.csv": ['size,n', '5" pipe,1', 'a,2', '"b",3', 'x"y"",4', '"q"r"s,5', '""', '"",","', '"a""', '""",6'],
    "f/header.csv": ['"two', 'lines",b,', '1,2,3', '"', '",4,5'],
    "f/open.csv": ["a,b", '1,"never closed', 'x,"y', "z"],
    "f/alone.csv": ["a,b"],
}


def odd_lines(spark, files):
    rows = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


@pytest.mark.parametrize("block", [1, 2, 3, 1000])
def test_quotes_follow_python_csv(spark, block):
    want = sorted((path, i, [v or None for v in row]) for path, lines in ODD_FILES.items()
                  for i, row in enumerate(csv.reader(io.StringIO("\n".join(lines), newline=""))))
    parsed = csv_text.parse_records(csv_text.records(odd_lines(spark, ODD_FILES), block=block))
    assert sorted((r.file_path, r.row_id, r.fields) for r in parsed.collect()) == want


def test_files_holding_only_a_header(spark, tmp_path):
    staged = csvfiles.stage_lines(odd_lines(spark, {"f/alone.csv": ["a,b"]}), str(tmp_path / "one"))
    assert staged.collect() == [] and staged.columns == ["file_path", "row_id", "n_fields", "fields"]
    assert csvfiles.stage_lines(odd_lines(spark, {"f/a.csv": ["a"]}).limit(0), str(tmp_path / "none")).collect() == []
    odd_lines(spark, {"f/alone.csv": ["a,b"]}).write.parquet(str(tmp_path / "landing"))
    out = str(tmp_path / "stream")
    csv_stage.start_staging(spark, str(tmp_path / "landing"), out, str(tmp_path / "ckpt")).awaitTermination()
    assert csv_stage.staged_records(spark, out).collect() == []


def integer(text, low=-2**31, high=2**31 - 1):
    value = int(text) if text and re.fullmatch(r"[+-]?[0-9]+", text) else None
    return value if value is not None and low <= value <= high else None


def decimal_number(text):
    return float(text) if text and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None


def measured(text, unit):
    found = re.fullmatch(rf"([0-9]+(?:\.[0-9]+)?) +{unit} +@ +([0-9]+) +rpm", text or "", re.IGNORECASE)
    return (float(found[1]), int(found[2])) if found else (None, None)


def typed_heart(r):
    flag = {"1": True, "0": False, "Y": True, "N": False}
    return (integer(r["Age"]), r["Sex"], r["ChestPainType"], integer(r["RestingBP"]) or None, integer(r["Cholesterol"]) or None,
            flag.get(r["FastingBS"]), r["RestingECG"], integer(r["MaxHR"]), flag.get(r["ExerciseAngina"]),
            decimal_number(r["Oldpeak"]), r["ST_Slope"], flag.get(r["HeartDisease"]))


def typed_customer(r):
    wide = {"low": -2**63, "high": 2**63 - 1}
    return (integer(r["CustomerID"], **wide), r["Gender"], integer(r["Age"]) or None, integer(r["Annual Income ($)"], **wide),
            integer(r["Spending Score (1-100)"]), r["Profession"], integer(r["Work Experience"]), integer(r["Family Size"]))


def typed_vehicle(r):
    engine = re.fullmatch(r"([0-9]+) +cc", r["Engine"] or "", re.IGNORECASE)
    return (r["Make"], r["Model"], int(engine[1]) if engine else None, *measured(r["Max Power"], "bhp"), *measured(r["Max Torque"], "nm"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("kind,query,typed", [
    ("heart.csv", csvfiles.heart_records_typed_query, typed_heart),
    ("customers.csv", csvfiles.customer_records_typed_query, typed_customer),
    ("vehicles.csv", csvfiles.vehicle_unit_split_query, typed_vehicle)])
def test_typed_records(spark, request, which, kind, query, typed):
    tables = request.getfixturevalue(which)
    want = {}
    for path, (header, *rows) in brute_force_files(tables).items():
        if path.endswith("/" + kind):
            for i, row in enumerate(rows, start=1):
                want[path, i] = typed(dict.fromkeys(header) | {k: v or None for k, v in zip(header, row)})
    got = {(r[0], r[1]): tuple(r[2:]) for r in query(spark, tables).collect()}
    assert want and got == want


def narrowest(values):
    if not values:
        return "string"
    if all(integer(v) is not None for v in values):
        return "int"
    if all(integer(v, -2**63, 2**63 - 1) is not None for v in values):
        return "bigint"
    return "double" if all(decimal_number(v) is not None for v in values) else "string"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_infer_types(spark, request, which):
    tables = request.getfixturevalue(which)
    want = []
    for path, (header, *rows) in brute_force_files(tables).items():
        for i, name in enumerate(header):
            values = [row[i] for row in rows if i < len(row) and row[i]]
            want.append((path, i + 1, name, narrowest(values), len(rows) - len(values)))
    assert sorted(tuple(r) for r in csvfiles.infer_csv_types_query(spark, tables).collect()) == sorted(want)


def test_files_of_a_kind_with_their_columns_in_another_order(spark, tmp_path):
    # Made-up files: the second has its columns in another order and one more.
    files = {"a/heart.csv": ["Age,Sex,", "40,F,x"], "b/heart.csv": ["Sex,Weight,Age", "M,80,50", "F"]}
    lines = spark.createDataFrame([(p, i, line) for p, held in files.items() for i, line in enumerate(held, 1)], "file_path string, line_no bigint, line string")
    csvfiles.stage_lines(lines, str(tmp_path / "batch"))
    lines.coalesce(1).write.parquet(str(tmp_path / "landing"))
    csv_stage.start_staging(spark, str(tmp_path / "landing"), str(tmp_path / "stream"), str(tmp_path / "state")).awaitTermination()
    for staged in (spark.read.parquet(str(tmp_path / "batch/staged/heart_csv")), csv_stage.staged_kind(spark, str(tmp_path / "stream"), "heart.csv")):
        rows = staged.select("file_path", "Age", "Sex", "column_3", "Weight").collect()
        assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
            ("a/heart.csv", "40", "F", "x", None), ("b/heart.csv", "50", "M", None, "80"), ("b/heart.csv", None, "F", None, None)]))
