"""Misspelt values against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tablewash.operators.misspellings import value_counts
from tablewash.plans import place_names
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_place_names(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(place_names.misspelt_place_names_query(spark, tables), duck(tables), place_names.MISSPELT_PLACE_NAMES_SQL)


def test_nulls_take_no_part(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "b")], "x string, y string")
    assert sorted(map(tuple, value_counts(df, ["x", "y"]).collect())) == [("x", "a", 2), ("y", "b", 1)]
