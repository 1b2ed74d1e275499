"""Streaming jobs on small invented landing files: late rows, stop and restart."""

from __future__ import annotations

import os

from tablewash.plans import calls as batch_calls
from tablewash.streaming import calls as call_stream
from tablewash.streaming import csv_stage

CALL_SCHEMA = ("id long, lat string, lng string, desc string, zip string, title string, timeStamp string, "
               "twp string, addr string, e string")


def _call(i, ts, twp="TOWN A", title="EMS: FALL"):
    # A made-up dispatch call.
    return (i, "40.1", "-75.3", "ADDR; TWP; Station 1; x;", "19401", title, ts, twp, "MAIN ST", "1")


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_call_counts_with_late_rows_and_restart(spark, tmp_path):
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    landing.mkdir()
    batches = [
        [_call(1, "2022-01-01 10:05:00"), _call(2, "2022-01-01 10:30:00"), _call(3, "bad time")],
        [_call(4, "2022-01-03 09:00:00", twp=None), _call(5, "2022-01-03 09:59:59", title="Traffic: X -")],
        [_call(6, "2022-01-01 10:45:00"), _call(7, "2022-01-03 09:10:00", twp=None)],  # two days late, and new
    ]
    for i, rows in enumerate(batches):
        _land(spark, rows, CALL_SCHEMA, str(staging), f"b{i}")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def arrive(i):
        src = staging / f"b{i}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.replace(src / name, landing / f"b{i}.parquet")

    schema = spark.createDataFrame([], CALL_SCHEMA).schema
    arrive(0)
    arrive(1)
    call_stream.start_counting(spark, str(landing), schema, out, ckpt).awaitTermination()
    arrive(2)
    call_stream.start_counting(spark, str(landing), schema, out, ckpt).awaitTermination()
    got = sorted(((r.twp or ""), r.category, str(r.hour), r.calls)
                 for r in call_stream.current_counts(spark, out).collect())
    assert got == [("", "EMS", "2022-01-03 09:00:00", 2), ("TOWN A", "EMS", "2022-01-01 10:00:00", 3),
                   ("TOWN A", "Traffic", "2022-01-03 09:00:00", 1)]
    all_rows = spark.createDataFrame([r for b in batches for r in b], CALL_SCHEMA)
    batch = sorted(((r.twp or ""), r.category, str(r.hour), r.calls)
                   for r in batch_calls.count_by_place_hour(all_rows).collect())
    assert got == batch


def test_csv_staging_stream_resumes_without_repeats(spark, tmp_path):
    staging, landing = tmp_path / "staging", tmp_path / "landing"
    landing.mkdir()
    files = {
        "in/a/heart.csv": ["Age,Sex", "40,M", '"4""1",F'],
        "in/b/heart.csv": ["Age,Sex", "50,F"],
        "in/c/customers.csv": ["CustomerID,Note", '1,"multi', 'line"', "2,"],
    }
    schema = "file_path string, line_no bigint, line string"
    for i, (path, lines) in enumerate(files.items()):
        _land(spark, [(path, n + 1, line) for n, line in enumerate(lines)], schema, str(staging), f"f{i}")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for group in ((0, 1), (2,)):
        for i in group:
            src = staging / f"f{i}"
            for name in os.listdir(src):
                if name.endswith(".parquet"):
                    os.replace(src / name, landing / f"f{i}.parquet")
        csv_stage.start_staging(spark, str(landing), out, ckpt).awaitTermination()
    got = sorted((r.file_path, r.row_id, tuple(r.fields)) for r in csv_stage.staged_records(spark, out).collect())
    assert got == [("in/a/heart.csv", 1, ("40", "M")), ("in/a/heart.csv", 2, ('4"1', "F")),
                   ("in/b/heart.csv", 1, ("50", "F")), ("in/c/customers.csv", 1, ("1", "multi\nline")),
                   ("in/c/customers.csv", 2, ("2", None))]
    heart = sorted(tuple(r) for r in csv_stage.staged_kind(spark, out, "heart.csv").select("Age", "Sex").collect())
    assert heart == [('4"1', "F"), ("40", "M"), ("50", "F")]
    notes = sorted(csv_stage.staged_kind(spark, out, "customers.csv").columns)
    assert notes == ["CustomerID", "Note", "file_path", "row_id"]
    log = {r.notes: r.affected_rows for r in spark.read.parquet(os.path.join(out, "audit_log")).collect()}
    assert log == {"loaded in/a/heart.csv": 2, "loaded in/b/heart.csv": 1, "loaded in/c/customers.csv": 2}


def test_call_counts_do_not_depend_on_session_time_zone(spark, tmp_path):
    landing = tmp_path / "landing"
    # Made-up calls around a daylight-saving change in New York.
    rows = [_call(1, "2021-11-07 01:30:00"), _call(2, "2021-11-07 01:45:00"), _call(3, "2021-03-14 02:30:00")]
    _land(spark, rows, CALL_SCHEMA, str(landing), "b0")
    schema = spark.createDataFrame([], CALL_SCHEMA).schema
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
        call_stream.start_counting(spark, str(landing / "b0"), schema, out, ckpt).awaitTermination()
        got = sorted((str(r.hour), r.calls) for r in call_stream.current_counts(spark, out).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("2021-03-14 02:00:00", 1), ("2021-11-07 01:00:00", 2)]
