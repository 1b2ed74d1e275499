"""Landed files loaded by kind, the vehicle price report, and the dialects of CSV texts."""

from __future__ import annotations

import glob
import re

import numpy as np
import pytest

from tablewash.operators.dialects import detect_dialects
from tablewash.plans import landed_files, vehicles
from tests.test_csv_files import brute_force_files, decimal_number, odd_lines


def is_number_column(kind, name):
    return name not in ("Gender", "Profession") if kind == "customers.csv" else name in {
        "heart.csv": "Age RestingBP Cholesterol FastingBS MaxHR Oldpeak HeartDisease".split(),
        "vehicles.csv": ["Price", "Year", "Kilometer", "Length", "Width", "Height", "Seating Capacity", "Fuel Tank Capacity"]}[kind]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_landed_record_is_accounted_for(spark, request, which, tmp_path):
    tables, want = request.getfixturevalue(which), []
    for path, (header, *rows) in brute_force_files(tables).items():
        kind = path.rsplit("/")[-1]
        if kind in landed_files.NUMBERS:
            bad = sum(len(r) != len(header) or any(v and is_number_column(kind, n) and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v)
                                                   for n, v in zip(header, r)) for r in rows)
            want.append((path, kind, len(rows), len(rows) - bad, bad))
    assert sorted(map(tuple, landed_files.landed_files_job_query(spark, tables, str(tmp_path / "out")).collect())) == sorted(want)
    typed = [spark.read.parquet(p) for p in glob.glob(str(tmp_path / "out/typed/*"))]
    assert sum(t.count() for t in typed) == sum(w[3] for w in want)


def test_rejected_records_keep_their_reason(spark, tmp_path):
    # Made-up files: columns in another order, a field too many, text for a number, a header alone, an unknown kind.
    files = {"a/heart.csv": ["Age,Sex", "40,F", "4O,F", "40", ",F", " 5,F"], "b/heart.csv": ["Sex,Age", "M,5.5", "M,1e3", "M,1,2"],
             "b/customers.csv": ["CustomerID,Gender"], "b/notes.csv": ["x", "1"]}
    found = landed_files.load_files(odd_lines(spark, files), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [
        ("a/heart.csv", "heart.csv", 5, 2, 3), ("b/customers.csv", "customers.csv", 0, 0, 0), ("b/heart.csv", "heart.csv", 3, 1, 2)]
    rejected = spark.read.parquet(str(tmp_path / "out/rejected")).orderBy("file_path", "row_id").collect()
    assert [(r.file_path[0], r.row_id, r.reason) for r in rejected] == [
        ("a", 2, "no number in Age"), ("a", 3, "1 fields instead of 2"), ("a", 5, "no number in Age"),
        ("b", 2, "no number in Age"), ("b", 3, "3 fields instead of 2")]
    typed = spark.read.parquet(str(tmp_path / "out/typed/heart")).select("Age", "Sex").collect()
    assert sorted(map(str, map(tuple, typed))) == sorted(map(str, [(40.0, "F"), (None, "F"), (5.5, "M")]))
    log = spark.read.parquet(str(tmp_path / "out/audit_log")).groupBy("operation").sum("affected_rows").collect()
    assert dict(map(tuple, log)) == {"loaded records": 3, "rejected records": 5}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_vehicle_market_matches_numpy(spark, request, which):
    tables, groups = request.getfixturevalue(which), {}
    for path, (header, *rows) in brute_force_files(tables).items():
        if path.endswith("/vehicles.csv"):
            for row in rows:
                r = dict.fromkeys(header) | dict(zip(header, row))
                groups.setdefault((r["Drivetrain"] or None, r["Transmission"] or None), []).append(decimal_number(r["Price"]))
    got = {(r.drivetrain, r.transmission): tuple(r)[2:] for r in vehicles.vehicle_market_job_query(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for key, prices in groups.items():
        known = np.array([p for p in prices if p is not None])
        q = np.quantile(known, [0.25, 0.5, 0.75]) if len(known) else [None] * 3
        fence = 1.5 * (q[2] - q[0]) if len(known) else 0
        outliers = int(((known < q[0] - fence) | (known > q[2] + fence)).sum()) if len(known) else 0
        assert got[key] == (len(prices), *[v if v is None else pytest.approx(v) for v in q], outliers)


def test_vehicles_without_a_price_and_outliers(spark):
    rows = [("FWD", None, float(p)) for p in (1, 2, 3, 4, 100)] + [("FWD", None, None), (None, "Manual", None)]
    got = vehicles.price_report(spark.createDataFrame(rows, "drivetrain string, transmission string, price double")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [("FWD", None, 6, 2.0, 3.0, 4.0, 1), (None, "Manual", 1, None, None, None, 0)]))


# Made-up texts, each with its separator, quote, escape and line end.
DIALECTS = [
    ('a,b\n1,"x, ""y"""\n2,z\n', (",", '"', '"', "LF")),
    ("a;b\r\n1;'it\\'s; so'\r\n2;z, y, x\r\n", (";", "'", "\\", "CRLF")),
    ("a\tb\tc\r1\t\"x\ty\"\t2\r3\t4, 5\t6\r", ("\t", '"', None, "CR")),
    ("a|b\n1|2, 3\n4|5\n", ("|", None, None, "LF")),
    ('a;b\n1;"two\\\\\r\nlines"\n', (";", '"', "\\", "LF")),
    ('a,b\n"c\\d",5 o\'clock\n', (",", '"', None, "LF")),
    ("one line", (",", None, None, "LF")), ("", (None,) * 4), (None, (None,) * 4)]


def test_dialects_of_texts(spark):
    texts = spark.createDataFrame([(i, t, 0) for i, (t, _) in enumerate(DIALECTS)], "id int, text string, quote int")
    assert [tuple(r)[1:] for r in detect_dialects(texts, ["id"]).orderBy("id").collect()] == [d for _, d in DIALECTS]
    assert detect_dialects(texts.limit(0), ["id"]).collect() == []


def test_dialects_sort_no_texts(spark):
    def steps(plan):
        below = plan.children()
        return [plan] + [s for i in range(below.size()) for s in steps(below.apply(i))]
    found = detect_dialects(spark.createDataFrame([(1, "a,b")], "id int, text string"), ["id"])
    sorts = [s.output().toString() for s in steps(found._jdf.queryExecution().executedPlan().executedPlan()) if s.nodeName() == "Sort"]
    assert sorts and not any("text#" in s or "bare#" in s for s in sorts)
