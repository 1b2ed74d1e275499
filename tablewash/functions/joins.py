"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_totals(rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``totals``, which has one row per value of ``keys``; NULL keys match NULL.

    Adaptive execution splits a hot key only if both sides come straight from a
    shuffle. ``totals`` is usually an aggregate, which is already dealt out by
    its keys and would not be shuffled again. Joining on the keys as one struct
    built after the aggregate makes Spark shuffle that small side, so the
    partition with the hot key's rows can be split over many tasks.
    """
    keyed = totals.select(F.struct(*keys).alias("__key"), *[c for c in totals.columns if c not in keys])
    return rows.withColumn("__key", F.struct(*keys)).join(keyed, "__key", how).drop("__key")
