"""Hand-computed answers for small invented inputs, and plan shape checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.operators import audit, clean, profile, reports


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("id").collect()]


def test_blanks_and_nonprintable(spark):
    df = spark.createDataFrame([(1, "", "\r"), (2, " ", "é ab\r"), (3, None, None)], "id long, s string, lic string")
    out = clean.strip_nonprintable(clean.null_blanks(df, ["s"]), ["lic"])
    assert rows(out, "s", "lic") == [(None, None), (" ", "é ab"), (None, None)]


def test_stay_repairs(spark):
    df = spark.createDataFrame([(1, -3, -1), (2, 0, 366), (3, None, None)], "id long, mn int, av int")
    out = clean.clamp_range(clean.replace_below(df, "mn", 0, 1), "av", 0, 365)
    assert rows(out, "mn", "av") == [(1, 0), (0, 365), (None, None)]


def test_money_dates_ratio_and_cap(spark):
    df = spark.createDataFrame([(1, "$1,060 ", "2/3/2021", dt.date(2058, 6, 16)),
                                (2, "$12.50", "2/30/2021", dt.date(2024, 2, 29)),
                                (3, "free", "2021-02-03", None)], "id long, p string, d string, c date")
    out = df.select("id", T.parse_money("p").alias("p"), T.parse_mdy_date("d").alias("d"), "c")
    out = clean.cap_year(out, "c", 2022)
    assert rows(out, "p", "d", "c") == [(1060, dt.date(2021, 2, 3), dt.date(2022, 6, 16)),
                                        (13, None, dt.date(2022, 2, 28)), (None, None, None)]
    pairs = spark.createDataFrame([(1, None, 20), (2, 103, None), (3, None, None)], "id long, a int, b int")
    assert rows(clean.fill_by_ratio(pairs, "a", "b"), "a", "b") == [(100, 20), (103, 21), (None, None)]


def test_sanitize_is_one_for_one(spark):
    df = spark.createDataFrame([(1, 'a"b,c\td\ne\r')], "id long, s string")
    assert rows(clean.sanitize_text(df, ["s"]), "s") == [("a'b.c d e\r",)]


def test_exact_mean_and_byte_length(spark):
    df = spark.createDataFrame([(1, 1, "é"), (2, 1, "é"), (3, 2, "é")], "id long, p int, s string")
    got = df.agg(reports.exact_mean("p").alias("m"), reports.exact_mean(F.octet_length("s")).alias("b")).first()
    assert got.m == 1.3333 and got.b == 2.0


def test_describe_interpolates_and_constant_correlation_is_null(spark):
    df = spark.createDataFrame([(1, "1", "5"), (2, "2", "5"), (3, "3", "5"), (4, "10", "5")],
                               "id long, x string, k string")
    d = {r.column_name: r for r in profile.profile_describe(df).collect()}
    assert (d["x"].p25, d["x"].p50, d["x"].p75) == (1.75, 2.5, 4.75)
    c = profile.profile_correlations(df, ["x", "k"]).first()
    assert c.pearson is None and c.spearman is None and c.n == 4


def test_distinct_marks_merge(spark):
    df = spark.createDataFrame([(1, 40.0, -73.0, 2010, 100), (2, 40.0, -73.0, 2010, 100)],
                               "id long, lat double, lon double, y int, p int")
    assert reports.distinct_marks(df, ["lat", "lon", "y", "p"]).count() == 1


def test_audit_counts_changed_rows(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "x")], "id long, s string")
    run = audit.CleaningRun(df, dt.date(2024, 1, 1))
    run.update("default s", lambda d: clean.fill_constants(d, {"s": "y"}), ["s"])
    run.delete("drop x", lambda d: d.filter(F.col("s") != "x"))
    run.finish().write.format("noop").mode("overwrite").save()
    log = run.log(spark).collect()
    assert [(r.operation, r.affected_rows) for r in log] == [("default s", 2), ("drop x", 1)]


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    from tablewash.plans import freedom, listings, salaries
    for q in (listings.fill_nearest_neighbourhood_query, listings.composite_duplicate_rows_query,
              salaries.profile_associations_query, freedom.profile_correlations_query):
        plan = q(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_declared_lengths_are_enforced(spark):
    import pytest
    df = spark.createDataFrame([(1, "US", "12"), (2, "USA", "x")], "id long, code string, n string")
    out = clean.cast_schema(df, {"n": "int"}, lengths={"code": 2})
    assert rows(out, "code", "n") == [("US", 12), (None, None)]
    with pytest.raises(Exception):
        clean.enforce_lengths(df, {"code": 2}, strict=True).collect()


def test_grouped_quartiles_and_multi_column_histograms(spark):
    df = spark.createDataFrame([(1, "a", "1", "5"), (2, "a", "2", "5"), (3, "a", "3", "5"), (4, "a", "10", "5"),
                                (5, "b", "7", None)], "id long, g string, x string, k string")
    q = {r.g: (r.p25, r.median, r.p75) for r in
         reports.quartiles(df, F.col("x").cast("double"), keys=["g"]).collect()}
    assert q == {"a": (1.75, 2.5, 4.75), "b": (7.0, 7.0, 7.0)}
    h = {(r.column_name, r.bin): r.rows for r in profile.profile_histograms(df, ["x", "k"], bins=3).collect()}
    assert h[("x", 1)] == 3 and h[("x", 2)] == 0 and h[("x", 3)] == 2
    assert h[("k", 1)] == 4 and h[("k", 2)] == 0 and h[("k", 3)] == 0


def test_row_level_windows_are_split_into_blocks(spark, sf001):
    import re

    from tablewash.plans import csvfiles, freedom, listings
    for q in (listings.composite_duplicate_rows_query, listings.fingerprint_duplicates_query,
              csvfiles.header_catalog_query, freedom.profile_correlations_query):
        plan = q(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        # Row-level windows partition by a block; windows over per-block totals order by it.
        for part, order in re.findall(r"Window \[.*?\], \[(.*?)\], \[(.*?)\]", plan):
            assert any(b in part or b in order for b in ("__blk", "__bkt")), (part, order)
