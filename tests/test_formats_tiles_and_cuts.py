"""Value formats, weekly figures, map tiles, cut points, growing profiles and snapshot changes against SQL or brute force."""

from __future__ import annotations

import collections
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablewash.operators.changes import snapshot_changes
from tablewash.operators.cut_points import cut_points
from tablewash.operators.formats import value_formats
from tablewash.operators.tiles import map_tiles
from tablewash.plans import calls, cases, listing_formats
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", [(listing_formats.value_formats_query, listing_formats.VALUE_FORMATS_SQL),
                                        (cases.weekly_incidence_query, cases.WEEKLY_INCIDENCE_SQL)])
def test_queries_equal_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)


def test_values_in_no_main_format_are_set_aside(spark):
    rows = [(i, "$1,060 ", None) for i in range(150)] + [(200, "", "x"), (201, "Éa1b22", None)]
    formats, outliers = value_formats(spark.createDataFrame(rows, "id int, a string, b string"), ["a", "b"])
    assert {(r.column_name, r.format, r.row_count, r.is_main) for r in formats.collect()} == {
        ("a", "$9,9 ", 150, True), ("a", "", 1, False), ("a", "a9a9", 1, False), ("b", "a", 1, True)}
    assert {tuple(r) for r in outliers.collect()} == {(200, "a", ""), (201, "a", "Éa1b22")}


def tiles_by_hand(marks, most, zoom=0, x=0, y=0):
    """All tiles with marks, splitting one after another."""
    split = len(marks) > most and zoom < 24
    found = {(zoom, x, y): (len(marks), split)} if marks else {}
    if split:
        parts, n = collections.defaultdict(list), 2 ** (zoom + 1)
        for lat, long in marks:
            column, row = (long + 180) * n / 360, (90 - lat) * n / 180
            parts[min(int(column), n - 1), min(int(row), n - 1)].append((lat, long))
        for (i, j), held in parts.items():
            found |= tiles_by_hand(held, most, zoom + 1, i, j)
    return found


def test_tiles_equal_splitting_one_by_one(spark):
    rng = random.Random(3)
    marks = [(round(rng.gauss(40, 5), 5), round(rng.gauss(-70, 20), 5)) for _ in range(600)] + [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (45.0, -90.0)] * 5
    marks += [(12.34567, 23.45678)] * 30  # too many marks in one place to part
    exact = [tuple(Fraction(str(v)) for v in m) for m in marks]
    df = spark.createDataFrame([*marks, (91.0, 0.0), (None, 1.0), (float("nan"), 0.0)], "latitude double, longitude double")
    found = {(r.zoom, r.tile_x, r.tile_y): (r.marks, r.is_split) for r in map_tiles(df, most_marks=20).collect()}
    assert found == tiles_by_hand(exact, 20)


def information(pairs, cuts):
    """Mutual information in bits between the class and the interval of a number."""
    held = [(sum(v > c for c in cuts), y) for v, y in pairs]
    n, both, left, right = len(held), collections.Counter(held), collections.Counter(i for i, _ in held), collections.Counter(y for _, y in held)
    return sum(k / n * math.log2(k * n / (left[i] * right[y])) for (i, y), k in both.items())


def test_cuts_are_the_best_one_after_another(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, *range(-3, 12)]), rng.choice([1.0, 2.0]), rng.choice([True, False, None])) for _ in range(300)]
    rows = [(a, b, y if a is None or rng.random() < .5 else a in (1, 2, 7, 8, 9)) for a, b, y in rows]
    df = spark.createDataFrame(rows, "a int, b double, y boolean").withColumn("c", F.lit(5))
    found = collections.defaultdict(list)
    for r in sorted(cut_points(df, {c: F.col(c) for c in "abc"}, F.col("y")).collect()):
        found[r.column_name].append((r.cut_no, r.cut_point, r.mutual_information, r.n))
    assert set(found) == {"a", "b"} and len(found["a"]) == 3 and len(found["b"]) == 1
    for i, c in enumerate("ab"):
        pairs, cuts = [(r[i], r[2]) for r in rows if None not in (r[i], r[2])], []
        for no, cut, bits, n in found[c]:
            options = {v: information(pairs, [*cuts, v]) for v in sorted({v for v, _ in pairs})[:-1] if v not in cuts}
            best = min(v for v, got in options.items() if got >= max(options.values()) - 1e-12)
            assert (no, cut, n) == (len(cuts) + 1, best, len(pairs)) and bits == pytest.approx(options[best])
            cuts.append(cut)


def test_growing_profile_from_summaries(spark, sf001, tmp_path):
    df, path = calls.calls(spark, sf001), str(tmp_path / "summaries")
    calls.growing_calls_profile(df.where("timeStamp < '2022-01-01'"), path)
    found = calls.growing_calls_profile(df.where("timeStamp >= '2022-01-01' or timeStamp is null"), path).collect()
    rows = df.select(F.to_date(F.left("timeStamp", F.lit(10))).alias("day"), *calls.PROFILED_COLUMNS).toPandas()
    month = rows.day.map(lambda d: d.replace(day=1))
    assert len(found) == 6 * month.nunique()
    for r in found:
        held = rows[month <= r.month][r.column_name].dropna()
        assert r.non_null == len(held) and abs(r.distinct_estimate - held.nunique()) <= max(1, 0.05 * held.nunique())
        if r.column_name in ("lat", "lng"):
            values = held.astype(float)
            for got, q in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
                assert values.quantile(q - 0.01, "lower") <= got <= values.quantile(q + 0.01, "higher")
        else:
            assert r.q1 is None and r.median is None and r.q3 is None


def test_changes_turn_the_old_snapshot_into_the_new(spark):
    rng = random.Random(4)
    old = {i: {"a": rng.choice([None, "", "x", "X "]), "b.c": rng.choice([None, 1, 2])} for i in rng.sample(range(60_000), 3000)}
    new = {i: dict(r) for i, r in old.items() if i % 97}
    for i in rng.sample(sorted(new), 40):
        new[i][rng.choice(["a", "b.c"])] = rng.choice([None, 3])
    new[-5] = {"a": None, "b.c": None}
    table = lambda rows: spark.createDataFrame([(i, r["a"], None if r["b.c"] is None else str(r["b.c"])) for i, r in rows.items()], "id long, a string, `b.c` string")
    before, after = table(old), table(new)
    changes = snapshot_changes(before, after).collect()
    text = lambda v: None if v is None else str(v)
    expected = {(i, "removed", None, None, None) for i in old.keys() - new.keys()} | {(i, "added", None, None, None) for i in new.keys() - old.keys()} | {
        (i, "changed", c, text(old[i][c]), text(new[i][c])) for i in old.keys() & new.keys() for c in ("a", "b.c") if old[i][c] != new[i][c]}
    assert {tuple(r) for r in changes} == expected and len(changes) == len(expected) > 50
    assert snapshot_changes(before, before).count() == 0


def test_snapshots_are_shuffled_once(spark):
    before, after = (spark.createDataFrame([(1, v)], "id long, a string") for v in "xy")
    plan = snapshot_changes(before, after)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
