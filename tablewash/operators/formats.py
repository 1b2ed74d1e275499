"""The formats in which the values of text columns are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.session import cut_lineage

MAIN_SHARE = 0.01


def value_format(text: Column) -> Column:
    """The text with every run of digits as ``9`` and every run of letters as ``a``: ``$1,060`` becomes ``$9,9``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), r"\p{L}+", "a")


def value_formats(df: DataFrame, columns: Sequence[str], id_col: str = "id", main_share: float = MAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """How often each format occurs in each column, and the values that follow no main one.

    Formats have ``column_name``, ``format``, ``row_count``, ``share`` of the column's non-NULL values and
    ``is_main``, from ``main_share`` on. Outliers have the row's id, ``column_name`` and ``value``.
    """
    def written(c: str) -> Column:
        return F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
    held = df.select(id_col, F.inline(F.array(*map(written, columns)))).where("value is not null").withColumn("format", value_format(F.col("value")))
    counts = held.groupBy("column_name", "format").agg(F.count("*").alias("row_count"))
    counts = cut_lineage(counts, "format_counts")
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    share = F.col("row_count") / F.col("total")
    formats = counts.join(totals, "column_name").select("column_name", "format", "row_count", share.alias("share"), (share >= main_share).alias("is_main"))
    # The main formats are few, at most one in a hundred values each.
    main = formats.where("is_main").select("column_name", "format")
    return formats, held.join(F.broadcast(main), ["column_name", "format"], "left_anti").select(id_col, "column_name", "value")
