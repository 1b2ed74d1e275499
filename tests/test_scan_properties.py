"""The block-wise scan helpers agree with a plain per-group computation."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.functions.scan import average_ranks, position_in_group, running_total

KEYS = st.one_of(st.none(), st.sampled_from(["hot", "hot", "hot", "a", "b"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(KEYS, st.integers(0, 5)), min_size=1, max_size=60), st.sampled_from([1, 3, 7, 1 << 20]))
def test_running_total_matches_cumsum(spark, rows, block):
    data = [(i, k, w) for i, (k, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, w int")
    got = {r.id: (r.pos, r.before) for r in running_total(
        position_in_group(df, ["k"], "id", "pos", block=block), ["k"], "id", "before",
        weight=F.col("w"), block=block, inclusive=False).collect()}
    pdf = pd.DataFrame(data, columns=["id", "k", "w"])
    pdf["g"] = pdf["k"].fillna("<null>")
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    pdf["before"] = pdf.groupby("g")["w"].cumsum() - pdf["w"]
    assert got == {r.id: (r.pos, r.before) for r in pdf.itertuples()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(-3, 3).map(float)), min_size=1, max_size=60),
       st.sampled_from([1, 2, 4, 1024]))
def test_average_ranks_match_pandas(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g string, v double")
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    got = {(r.g, r.v): r.r for r in average_ranks(counts, ["g"], "v", "n", "r", buckets=buckets).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    pdf["r"] = pdf.groupby("g")["v"].rank(method="average")
    assert got == {(r.g, r.v): r.r for r in pdf.drop_duplicates(["g", "v"]).itertuples()}
