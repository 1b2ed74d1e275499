"""Grouped reports, quantiles, bins and ranked group statistics.

Grouped reports are partial aggregates: each task combines its rows before the
shuffle, so a hot group costs one row per task in the exchange. Window
functions here run over already-aggregated groups, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_mean(c: str | Column, places: int = 4, scale: int = 0) -> Column:
    """Mean over an exact decimal, rounded half up to ``places``, as a double.

    Averaging decimals makes the result independent of summation order and
    matches SQL engines that average integers as decimals.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.avg(col.cast(f"decimal({20 + scale},{scale})")), places).cast("double")


def summarize(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """One row per group of ``keys`` with named aggregate ``measures``."""
    return df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])


def quartiles(df: DataFrame, col: str | Column, names: Sequence[str] = ("p25", "median", "p75"),
              probs: Sequence[float] = (0.25, 0.5, 0.75), keys: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles by linear interpolation between order statistics,
    overall or per group of ``keys``.

    Spark's percentile keeps a count per distinct value, so memory grows with
    distinct values, not rows; see :func:`approx_quartiles` for huge domains.
    """
    c = F.col(col) if isinstance(col, str) else col
    p = F.percentile(c, list(probs)).alias("__p")
    agg = df.groupBy(*keys).agg(p) if keys else df.agg(p)
    return agg.select(*keys, *[F.col("__p")[i].alias(n) for i, n in enumerate(names)])


def approx_quartiles(df: DataFrame, col: str | Column, names: Sequence[str] = ("p25", "p50", "p75"),
                     probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Percentiles from a mergeable sketch: each is a value of the column whose
    rank error is at most ``1 / accuracy`` of the count."""
    c = F.col(col) if isinstance(col, str) else col
    p = F.percentile_approx(c, list(probs), accuracy).alias("__p")
    return df.agg(p).select(*[F.col("__p")[i].alias(n) for i, n in enumerate(names)])


def stepped_bins(counts: DataFrame, col: str, steps: int = 10, out: str = "bin") -> DataFrame:
    """Bin ``1 + floor(steps * (x - lo) / (hi - lo))``, capped at ``steps``; a
    constant column is bin 1. ``lo`` and ``hi`` are two scalars aggregated first."""
    bounds = counts.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if bounds["lo"] is None:
        return counts.withColumn(out, F.lit(None).cast("int"))
    lo, hi = bounds["lo"], bounds["hi"]
    if hi == lo:
        return counts.withColumn(out, F.lit(1))
    raw = F.floor(F.lit(steps) * (F.col(col).cast("bigint") - F.lit(lo)) / F.lit(hi - lo)) + 1
    return counts.withColumn(out, F.least(raw, F.lit(steps)).cast("int"))


def median_difference(df: DataFrame, key: str, col: str | Column,
                      median_col: str = "median_price", diff_col: str = "median_difference") -> DataFrame:
    """Each group's exact median and its difference from the previous group's,
    groups ordered by key ascending with NULL first."""
    c = F.col(col) if isinstance(col, str) else col
    med = df.groupBy(key).agg(F.median(c).cast("double").alias(median_col))
    prev = F.lag(median_col).over(Window.orderBy(F.col(key).asc_nulls_first()))
    return med.withColumn(diff_col, F.col(median_col) - prev)


def median_percent_rank(df: DataFrame, key: str, col: str | Column,
                        median_col: str = "median_price", rank_col: str = "percent_rank") -> DataFrame:
    """Ascending percentile rank of group medians; equal medians share the lowest rank."""
    c = F.col(col) if isinstance(col, str) else col
    med = df.groupBy(key).agg(F.median(c).cast("double").alias(median_col))
    return med.withColumn(rank_col, F.percent_rank().over(Window.orderBy(median_col)).cast("double"))


def distinct_marks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One mark per distinct combination; equal marks merge, NULL equal to NULL."""
    return df.select(*cols).distinct()


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42, key: str = "id") -> DataFrame:
    """Exactly ``n`` rows without replacement, repeatable for a seed.

    Rows are ordered by a seeded hash of their unique key, so the choice does
    not depend on partitioning; the top-``n`` keeps ``n`` rows per task before
    merging, so nothing close to the table reaches one task.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(h, F.col(key)).limit(n)
