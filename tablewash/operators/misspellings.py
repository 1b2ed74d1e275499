"""Find rare values that are probably misspellings of frequent ones, without a list of known errors.

Only values that become equal after dropping a letter or two can be within two
edits of each other. Every value lists what is left of it after dropping letters, and a join on that
brings likely pairs together, so no value is compared with all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
RATIO = 100
# Longer values meet on pieces instead, as the ways to drop two letters grow with the square of the length.
LONGEST_DROPPED = 30


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows hold each non-NULL value of ``columns``: ``column_name``, ``value``, ``row_count``."""
    held = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v")
    return df.select(held).select("v.*").where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def _dropped(text: Column) -> Column:
    """The text without one of its letters, for each of them."""
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.left(text, i - 1), F.substring(text, i + 1, F.length(text))))).otherwise(F.array().cast("array<string>"))


def _pieces(text: Column, length: Column, shifts: range) -> Column:
    """The thirds of a text of ``length`` letters, looked for at each of ``shifts`` from their place.

    Two edits leave one of three pieces whole and move it by two letters at most.
    """
    third = F.floor(length / 3).cast("int")
    starts = [(F.lit(1), third), (third + 1, third), (2 * third + 1, length - 2 * third)]
    return F.array(*[F.concat(F.lit(f"{i}|"), length.cast("string"), F.lit("|"), F.substring(text, F.greatest(start + shift, F.lit(1)), size))
                     for i, (start, size) in enumerate(starts) for shift in shifts])


def _keys(rare: bool) -> Column:
    """What a value is joined on. Lengths of values two edits apart differ by two at most, so both kinds overlap by that."""
    text, length = F.col("text"), F.length("text")
    once = _dropped(text)
    drops = F.concat(F.array(text), once, F.flatten(F.transform(once, _dropped)))
    if rare:
        pieces = F.flatten(F.array(*[_pieces(text, length + more, range(-EDITS, EDITS + 1)) for more in range(-EDITS, EDITS + 1)]))
    else:
        pieces = _pieces(text, length, range(1))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.transform(F.concat(F.when(length <= LONGEST_DROPPED + EDITS, drops).otherwise(none),
                                                 F.when(length > LONGEST_DROPPED, pieces).otherwise(none)), lambda k: F.xxhash64(k)))


def misspellings(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each value of :func:`value_counts` within two letter edits of one with ``ratio`` times its rows.

    ``correction`` is the nearest such value, then the one with the most rows,
    then the lowest in binary order. ``distance`` counts inserted, deleted and
    replaced letters regardless of case. Accents and spaces count.
    """
    most = counts.groupBy("column_name").agg(F.max("row_count").alias("most"))
    rare = counts.join(most, "column_name").where(F.col("row_count") * ratio <= F.col("most")).drop("most")
    frequent = counts.where(F.col("row_count") >= ratio)
    folded = lambda df, is_rare: df.withColumn("text", F.lower("value")).withColumn("key", F.explode(_keys(is_rare)))
    better = folded(frequent, False).select("column_name", "key", F.col("value").alias("correction"), F.col("text").alias("other"), F.col("row_count").alias("rows"))
    distance = F.levenshtein("text", "other", EDITS)
    met = folded(rare, True).join(better, ["column_name", "key"]).where(F.col("rows") >= F.col("row_count") * ratio) \
        .withColumn("distance", distance).where("distance >= 0")
    best = F.min(F.struct("distance", (-F.col("rows")).alias("rows"), "correction")).alias("best")
    return met.groupBy("column_name", "value", "row_count").agg(best).select("column_name", "value", "row_count", "best.correction", "best.distance")
