"""Profiles of growing tables from stored summaries, without reading old rows again.

Each period's rows become one small row of counts and sketches. Summaries merge, so the
profile of all rows up to any period needs the summaries alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 4,096 registers estimate distinct values to 1.6 per cent; 1,000 kept values place a quantile to 0.4 per cent of the rows.
DISTINCT_BITS, KEPT_VALUES = 12, 1000
QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def summarise(df: DataFrame, period: str, columns: Sequence[str], numbers: Mapping[str, Column]) -> DataFrame:
    """One row per ``period`` and column: ``non_null``, ``distinct_sketch`` and, for ``numbers``, ``value_sketch``. Rows without a period take no part."""
    def parts(c: str) -> Column:
        values = F.kll_sketch_agg_double(numbers[c], F.lit(KEPT_VALUES)) if c in numbers else F.lit(None).cast("binary")
        return F.struct(F.lit(c).alias("column_name"), F.count(c).alias("non_null"), F.hll_sketch_agg(c, F.lit(DISTINCT_BITS)).alias("distinct_sketch"),
                        (F.count(numbers[c]) if c in numbers else F.lit(0).cast("bigint")).alias("n_values"), values.alias("value_sketch"))
    return df.where(F.col(period).isNotNull()).groupBy(period).agg(F.array(*[parts(c) for c in columns]).alias("c")).select(period, F.inline("c"))


def profile_so_far(summaries: DataFrame, period: str) -> DataFrame:
    """The profile of all rows up to each period, made from its summary and the earlier ones."""
    upto = Window.partitionBy("column_name").orderBy(period).rowsBetween(Window.unboundedPreceding, 0)
    held = F.when(F.col("n_values") > 0, F.col("value_sketch"))
    merged = summaries.select(period, "column_name", F.sum("non_null").over(upto).alias("non_null"), F.sum("n_values").over(upto).alias("n_values"),
                              F.hll_union_agg("distinct_sketch").over(upto).alias("distinct"), F.kll_merge_agg_double(held).over(upto).alias("values"))
    return merged.select(period, "column_name", "non_null", F.hll_sketch_estimate("distinct").alias("distinct_estimate"),
                         *[F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name) for name, q in QUANTILES.items()])
