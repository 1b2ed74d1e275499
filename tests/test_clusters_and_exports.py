"""Near-copy listings, the export read back and correlations by segment, against brute force."""

from __future__ import annotations

import itertools
from decimal import Decimal

import pandas as pd
import pytest

from tablewash.plans import csvfiles, freedom, listings as L


def clusters_by_hand(rows, prices):
    """(id, cluster id, size) by comparing all rows of equal names and price."""
    groups, parent = {}, {}
    for r in rows:
        try:
            place = Decimal(r.geo_lat), Decimal(r.geo_long)
        except (TypeError, ArithmeticError):
            continue
        if None not in (r.airbnb_name, r.host_name, prices[r.id]):
            key = r.airbnb_name.strip(" ").lower(), r.host_name.strip(" ").lower(), prices[r.id]
            groups.setdefault(key, []).append((r.id, *place))
            parent[r.id] = r.id

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for members in groups.values():
        for (i, lat, long), (j, lat2, long2) in itertools.combinations(members, 2):
            if abs(lat - lat2) <= Decimal("0.0001") and abs(long - long2) <= Decimal("0.0001"):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = pd.Series({i: root(i) for i in parent}, dtype="int64")
    sizes = found.value_counts()
    return sorted((i, c, int(sizes[c])) for i, c in found.items() if sizes[c] > 1)


def found_clusters(df):
    prices = {r.id: r.price_usd for r in L.money(df.select("id", "price", "service_fee")).collect()}
    return sorted(tuple(r) for r in L.duplicate_clusters(df).collect()), clusters_by_hand(df.collect(), prices)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duplicate_clusters(spark, request, which):
    got, want = found_clusters(L.listings(spark, request.getfixturevalue(which)))
    assert got == want and got


def test_clusters_across_cells_and_through_chains(spark):
    # Made-up listings: a chain over cell borders, a negative longitude, copies, a corner, and one just too far away.
    places = ["0.00009", "0.00019", "0.00029", "0.00029", "0.00040", "-0.00001", None, "x"]
    rows = [(i, " Loft" if i % 2 else "LOFT", "Ann", lat, "-0.00005" if i % 3 else "0.00005", "$10", None) for i, lat in enumerate(places)]
    df = spark.createDataFrame(rows, "id long, airbnb_name string, host_name string, geo_lat string, geo_long string, price string, service_fee string")
    got, want = found_clusters(df)
    assert got == want and got


def test_only_listings_with_shared_names_and_price_are_compared(spark, monkeypatch):
    # Made-up listings: two near copies, one far away, two with names of their own.
    rows = [(1, "Loft", "1.0"), (2, "loft", "1.0001"), (3, "Loft", "9.0"), (4, "Attic", "1.0"), (5, "Cellar", "1.0")]
    df = spark.createDataFrame(rows, "id long, airbnb_name string, geo_lat string").selectExpr(
        "*", "'Ann' host_name", "'2.0' geo_long", "'$10' price", "string(null) service_fee")
    compared, near = [], L.near_places
    monkeypatch.setattr(L, "near_places", lambda places: compared.extend(r.id for r in places.collect()) or near(places))
    assert sorted(map(tuple, L.duplicate_clusters(df).collect())) == [(1, 1, 2), (2, 1, 2)]
    assert sorted(compared) == [1, 2, 3]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_reads_back_unchanged(spark, request, which):
    tables = request.getfixturevalue(which)
    sent, read = L.priced_export(L.listings(spark, tables)), L.read_listings_export_query(spark, tables)
    assert read.schema.simpleString() == sent.schema.simpleString()
    assert read.count() == sent.count() > 0 and sent.exceptAll(read).count() == 0


def test_correlations_by_segment_have_a_short_plan(spark, sf001):
    plan = freedom.profile_by_segment_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange") <= 40


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heart_correlations_by_sex(spark, request, which):
    tables = request.getfixturevalue(which)
    heart = csvfiles.records_of(spark, tables, "heart.csv").select(
        csvfiles.field("Sex").alias("Sex"), *[freedom.T.parse_double(csvfiles.field(c)).alias(c) for c in freedom.HEART_MEASURES]).toPandas()
    heart[list(freedom.HEART_ZERO_MISSING)] = heart[list(freedom.HEART_ZERO_MISSING)].replace(0, float("nan"))
    rows = freedom.profile_by_segment_query(spark, tables).collect()
    assert len({tuple(r[:4]) for r in rows}) == len(rows)
    found = {(r.segment, r.column_a, r.column_b): r for r in rows if r.source == "heart"}
    segments = {s if isinstance(s, str) else None for s in heart.Sex}
    pairs = list(itertools.combinations(freedom.HEART_MEASURES, 2))
    assert set(found) == {(s, *p) for s in segments for p in pairs}
    for (s, a, b), r in found.items():
        both = heart[heart.Sex == s if s else heart.Sex.isna()][[a, b]].dropna()
        assert r.n == len(both)
        if len(both) < 2 or both[a].nunique() < 2 or both[b].nunique() < 2:
            assert r.pearson is None and r.spearman is None
        else:
            assert r.pearson == pytest.approx(both[a].corr(both[b]), abs=1e-9)
            assert r.spearman == pytest.approx(both[a].rank().corr(both[b].rank()), abs=1e-9)
