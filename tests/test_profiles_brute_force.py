"""Profiles and estimates without reference SQL, against brute force in pandas."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from tablewash.plans import apps, calls, catalog, freedom, listings_reports as R

DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _num(v):
    if v is None or v == "-" or not isinstance(v, str) or not DEC.match(v.strip()):
        return np.nan
    return float(v.strip())


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_correlations_have_a_short_plan(spark, sf001):
    plan = freedom.profile_correlations_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange") <= 20
    assert plan.count("SortMergeJoin") >= 2  # the ranks of both sides


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_correlations_match_pandas(spark, request, which):
    tables = request.getfixturevalue(which)
    df = table(tables, "freedom_scores")
    cols = [c for c in df.columns if c not in ("id", "countries", "region")]
    num = pd.DataFrame({c: df[c].map(_num) for c in cols})
    got = {(r.column_a, r.column_b): r for r in freedom.profile_correlations_query(spark, tables).collect()}
    assert len(got) == len(cols) * (len(cols) - 1) // 2
    for i, a in enumerate(cols[:12]):
        for b in cols[i + 1:]:
            both = num[[a, b]].dropna()
            r = got[(a, b)]
            assert r.n == len(both)
            if len(both) < 2 or both[a].nunique() < 2 or both[b].nunique() < 2:
                assert r.pearson is None and r.spearman is None
                continue
            assert _close(r.pearson, both[a].corr(both[b]), 1e-6)
            assert _close(r.spearman, both[a].rank().corr(both[b].rank()), 1e-6)


def test_profile_types_and_info(spark, sf001):
    df = table(sf001, "apps")
    got = {r.column_name: r for r in apps.profile_types_query(spark, sf001).collect()}
    assert got["Rating"].suggested_type == "double"
    assert got["Free"].suggested_type == "boolean"
    assert got["Scraped_Time"].suggested_type == "timestamp"
    assert got["App_Name"].suggested_type == "string"
    assert got["Released"].suggested_type in ("date", "string")
    for c in df.columns[1:]:
        assert got[c].non_null == df[c].notna().sum()
    info = {r.column_name: r for r in apps.profile_info_query(spark, sf001).collect()}
    assert info["id"].data_type == "bigint" and info["App_Name"].data_type == "string"
    assert all(info[c].row_count == len(df) and info[c].non_null == df[c].notna().sum() for c in df.columns)
    assert [info[c].position for c in df.columns] == list(range(1, len(df.columns) + 1))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_emergency_profile(spark, request, which):
    tables = request.getfixturevalue(which)
    df = table(tables, "emergency_calls")
    got = {r.column_name: r for r in calls.profile_emergency_calls_query(spark, tables).collect()}
    dup = len(df) - len(df.drop(columns=["id"]).drop_duplicates())
    for c in df.columns:
        r = got[c]
        assert r.rows == len(df) and r.non_null == df[c].notna().sum()
        assert r.distinct_count == df[c].dropna().astype(str).nunique()
        assert r.duplicate_rows == dup
        vals = df[c].dropna().astype(str)
        numeric = len(vals) > 0 and all(DEC.match(v.strip()) for v in vals)
        if numeric:
            x = vals.map(lambda v: float(v.strip()))
            assert _close(r.num_mean, x.mean(), 1e-9) and _close(r.num_max, x.max())
        else:
            assert r.num_mean is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_wide_profile_by_family(spark, request, which):
    tables = request.getfixturevalue(which)
    df = table(tables, "freedom_scores")
    got = {r.family: r for r in freedom.wide_profile_by_family_query(spark, tables).collect()}
    fams = {}
    for c in df.columns[1:]:
        fams.setdefault(c.split("_", 1)[0] if "_" in c else "other", []).append(c)
    for fam, cols in fams.items():
        r = got[fam]
        sub = df[cols]
        missing = int(sub.isna().sum().sum() + (sub == "-").sum().sum())
        vals = [x for c in cols for x in sub[c].map(_num) if not math.isnan(x)]
        assert r.n_columns == len(cols) and r.cells == len(cols) * len(df) and r.missing_cells == missing
        assert _close(r.mean_value, float(np.mean(vals)) if vals else None, 1e-9)


def test_approx_quartiles_within_rank_error(spark, sf001):
    exact = R.priced_listings(spark, sf001).select("price_usd").toPandas()["price_usd"].sort_values().to_numpy()
    n = len(exact)
    row = R.approx_price_quartiles_query(spark, sf001).first()
    for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        assert v in set(exact)
        assert (exact < v).sum() <= q * n + 0.01 * n
        assert (exact <= v).sum() >= q * n - 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cardinality_estimates(spark, request, which):
    tables = request.getfixturevalue(which)
    df = table(tables, "listings_raw")
    got = {r.column_name: r.distinct_estimate for r in R.approx_cardinalities_query(spark, tables).collect()}
    for c in df.columns:
        exact = df[c].dropna().astype(str).nunique()
        if exact <= 100:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_sample_rows_repeatable_and_partition_free(spark, sf001):
    a = sorted(r.id for r in R.sample_rows_query(spark, sf001).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        b = sorted(r.id for r in R.sample_rows_query(spark, sf001).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    c = sorted(r.id for r in R.sample_rows_query(spark, sf001, seed=7).collect())
    assert a == b and len(a) == 5 and len(set(a)) == 5 and a != c


def test_schema_catalog_and_column_list(spark, sf001):
    cat = {(r.table_name, r.position): (r.column_name, r.data_type)
           for r in catalog.schema_catalog_query(spark, sf001).collect()}
    assert cat[("listings_raw", 1)] == ("id", "bigint") and cat[("emergency_calls", 7)] == ("timeStamp", "string")
    lists = {r.table_name: r.columns for r in catalog.column_list_query(spark, sf001).collect()}
    df = table(sf001, "salaries")
    assert lists["salaries"] == ",".join(c for c in df.columns if c != "id")
    assert len(lists) == 7


def test_pearson_by_sums_matches_pairwise(spark, sf001):
    from tablewash.operators import profile
    df = spark.read.parquet(os.path.join(sf001, "freedom_scores.parquet"))
    cols = ["hf_score", "pf_score", "ef_score", "pf_rol", "ef_money"]
    a = {(r.column_a, r.column_b): (r.n, r.pearson) for r in
         profile.pearson_by_sums(df, cols, freedom.indicator).collect()}
    b = {(r.column_a, r.column_b): (r.n, r.pearson) for r in
         profile.profile_correlations(df, cols, freedom.indicator).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and _close(a[k][1], b[k][1], 1e-9)
