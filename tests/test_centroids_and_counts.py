"""The centroid search against brute force, and edge cases of parsing, pairs and hot keys."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tablewash.functions import text, times
from tablewash.operators import clean, profile, reports


def test_money_is_rounded_once_and_large_fees_pass(spark):
    rows = spark.createDataFrame([("$12.4999999 ",), ("$12.5",), ("$-0.5",), ("1.25e1",)], "m string")
    assert [r[0] for r in rows.select(text.parse_money("m")).collect()] == [12, 13, -1, 13]
    fees = spark.createDataFrame([(None, 500_000_000), (None, 20)], "price int, fee int")
    assert [r.price for r in clean.fill_by_ratio(fees, "price", "fee").collect()] == [None, 100]


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2021-01-01 10:59:60",), ("2021-01-01 10:59:59",)], "t string")
    assert [r[0] is None for r in rows.select(times.parse_iso_hour_ntz("t")).collect()] == [True, False]


def test_distant_years_fall_into_bins(spark):
    years = spark.createDataFrame([(2000,), (999_999_999,)], "y int")
    assert sorted(r.bin for r in reports.stepped_bins(years, "y").collect()) == [1, 10]


def test_empty_text_counts_as_a_value(spark):
    rows = spark.createDataFrame([("a",), ("",), (None,)], "v string")
    assert profile.approx_cardinalities(rows).first().distinct_estimate == 2


def test_pairs_without_common_rows_are_listed(spark):
    rows = spark.createDataFrame([("1", None, "3"), ("2", None, "5"), (None, "4", "4")], "a string, b string, c string")
    for found in (profile.profile_correlations(rows, ["a", "b", "c"]), profile.profile_associations(rows, ["a", "b", "c"])):
        assert {(r.column_a, r.column_b): r.n for r in found.collect()} == {("a", "b"): 0, ("a", "c"): 2, ("b", "c"): 1}


def test_correlations_store_no_row_per_pair(spark, monkeypatch):
    stored, cut = [], profile.cut_lineage
    monkeypatch.setattr(profile, "cut_lineage", lambda df, name: stored.append(df.count()) or cut(df, name))
    rows = spark.range(40).select(*[((F.col("id") * k) % 41).cast("string").alias(f"c{k}") for k in range(1, 7)])
    assert profile.profile_correlations(rows, rows.columns).count() == 15
    assert sum(stored) <= 40
