"""Gaps are filled, known values stay, and the models beat filling by group."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewash.plans import listing_gaps as G, listings as L


def test_listings_are_filled_and_accuracy_reported(spark, sf001, tmp_path):
    df = L.listings(spark, sf001)
    found = {r.id: r for r in G.fill_listings(df, str(tmp_path / "out")).collect()}
    given = G.with_gaps(df).collect()
    assert len(found) == len(given)
    values = {c: {r[c] for r in given} - {None} for c in G.TEXTS}
    for r in given:
        for c in (*G.TEXTS, *G.NUMBERS):
            assert found[r.id][c] == r[c] if r[c] is not None else found[r.id][c] in values.get(c, range(2003, 2023))
    accuracy = {r.column_name: r for r in spark.read.parquet(str(tmp_path / "out/accuracy")).collect()}
    assert accuracy["neighbourhood_group"].model >= accuracy["neighbourhood_group"].group_only - 0.01
    assert all(accuracy[c].model > accuracy[c].group_only + 0.02 for c in ("country", "country_code"))
    assert accuracy["construction_year"].model <= accuracy["construction_year"].group_only * 1.02
    assert all(r.hidden > 1000 for r in accuracy.values())


def test_columns_with_one_value_or_none(spark, sf001, tmp_path):
    df = L.listings(spark, sf001).limit(20).withColumns({
        "country": F.when(F.col("id") % 2 == 0, "Peru"), "country_code": F.lit(None).cast("string"), "neighbourhood_group": F.lit(""),
        "construction_year": F.when(F.col("id") % 3 == 0, " 2010 ").otherwise("unknown")})
    rows = G.fill_listings(df, str(tmp_path / "few")).collect()
    assert {tuple(r)[1:] for r in rows} == {(None, "Peru", None, 2010)} and len(rows) == 20
    assert G.fill_listings(df.where("false"), str(tmp_path / "none")).count() == 0
