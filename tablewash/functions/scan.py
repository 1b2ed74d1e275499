"""Running positions and sums within groups, without one task per group.

A plain ``row_number().over(Window.partitionBy(key).orderBy(pos))`` sorts a
whole group in one task, so a key holding a third of all rows stalls the job.
Here the ordering column is cut into fixed-width blocks: each (group, block)
is small, a per-block total is aggregated with map-side combining, block
offsets come from a window over those totals (one row per block, not per
row), and the final position is the in-block running value plus the offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


GROUP_KEY = "__gk"
BLOCK = "__blk"


def running_total(df: DataFrame, keys: Sequence[str], order_col: str, out: str,
                  weight: Column | None = None, block: int = DEFAULT_BLOCK,
                  inclusive: bool = True, keep_block: bool = False) -> DataFrame:
    """Add ``out``: the running sum of ``weight`` (default 1) within each group of
    ``keys`` in ascending ``order_col`` order.

    ``order_col`` must be integral and unique within a group. Group keys may be
    NULL; NULL forms a group of its own (the keys travel as one struct, which
    matches NULL to NULL in joins). With ``weight`` omitted and ``inclusive``
    set, ``out`` is the 1-based position of the row in its group.

    The rows are shuffled once, by (group, block), for the in-block running
    sum. Block totals are partial aggregates (one row per block and task in
    their shuffle), offsets come from a window over the totals (one row per
    block), and joining them back on (group, block) moves only that small side. With
    ``keep_block`` the group and block columns stay, so a following running
    total over the same groups and blocks needs no further shuffle.
    """
    keys = list(keys)
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    staged = df
    if GROUP_KEY not in df.columns:
        staged = staged.withColumn(GROUP_KEY, F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0))
    if BLOCK not in df.columns:
        staged = staged.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(block)))
    staged = staged.withColumn("__w", w)
    frame_end = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(GROUP_KEY, BLOCK).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    local = staged.withColumn("__local", F.coalesce(F.sum("__w").over(within), F.lit(0)))
    totals = staged.groupBy(GROUP_KEY, BLOCK).agg(F.sum("__w").alias("__bt"))
    before = Window.partitionBy(GROUP_KEY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(GROUP_KEY, BLOCK, F.coalesce(F.sum("__bt").over(before), F.lit(0)).alias("__off"))
    joined = local.join(offsets, [GROUP_KEY, BLOCK])
    result = joined.withColumn(out, F.col("__off") + F.col("__local")).drop("__w", "__local", "__off")
    return result if keep_block else result.drop(GROUP_KEY, BLOCK)


def position_in_group(df: DataFrame, keys: Sequence[str], order_col: str, out: str,
                      block: int = DEFAULT_BLOCK) -> DataFrame:
    """1-based position of each row within its group, ordered by ``order_col``."""
    return running_total(df, keys, order_col, out, block=block)


def average_ranks(counts: DataFrame, keys: Sequence[str], value: str, count_col: str, out: str,
                  buckets: int = 1024) -> DataFrame:
    """Average rank (ties share the mean of their positions) of each distinct
    ``value`` within ``keys``, from a table of (keys, value, count) rows."""
    return average_ranks_by_counts(counts, keys, value, {count_col: out}, buckets)


def average_ranks_by_counts(counts: DataFrame, keys: Sequence[str], value: str, outs: Mapping[str, str],
                            buckets: int = 1024) -> DataFrame:
    """:func:`average_ranks` for several count columns at once, each with the name of its ranks in ``outs``.

    Each group's value range is cut into ``buckets`` equal-width ranges, so a
    group with billions of distinct values is ranked by many tasks: rows are
    ranked inside their (group, range) and offset by the running total of the
    earlier ranges, which has at most ``buckets`` rows per group.
    """
    keys, before = list(keys), {c: f"__off{i}" for i, c in enumerate(outs)}
    bounds = counts.groupBy(*keys).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(buckets)
    bucket = F.when(width > 0, F.least(F.floor((F.col(value) - F.col("__lo")) / width),
                                       F.lit(buckets - 1))).otherwise(F.lit(0))
    staged = counts.join(bounds, keys).withColumn("__bkt", bucket.cast("int")).drop("__lo", "__hi")
    totals = staged.groupBy(*keys, "__bkt").agg(*[F.sum(c).alias(c) for c in outs])
    earlier = Window.partitionBy(*keys).orderBy("__bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "__bkt", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(off) for c, off in before.items()])
    joined = staged.join(offsets.hint("merge"), keys + ["__bkt"])  # many groups have many ranges
    upto = Window.partitionBy(*keys, "__bkt").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranks = {out: F.col(before[c]) + F.sum(c).over(upto) - (F.col(c) - 1) / 2.0 for c, out in outs.items()}
    return joined.withColumns(ranks).drop("__bkt", *before.values())


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys`` (NULL a group of its own), one column for each of ``probs``.

    Only the ranks of distinct values are computed, range by range, so no task
    holds a whole group's values. Groups without a value get no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("key"), value).agg(F.count("*").alias("copies"))
    sizes = counts.groupBy("key").agg(F.sum("copies").alias("size"))
    last = F.col("rank") + (F.col("copies") - 1) / 2
    ranked = average_ranks(counts, ["key"], value, "copies", "rank").join(sizes, "key")
    place = {n: (F.col("size") - 1) * F.lit(p) + 1 for n, p in probs.items()}
    # A value covers the places up to its last one; the first value to reach a place is the one found there.
    at = [F.min(F.when(last >= side(place[n]), F.col(value))).alias(f"{n}_{side.__name__}") for n in probs for side in (F.floor, F.ceil)]
    found = ranked.groupBy("key", "size").agg(*at)
    return found.select("key.*", *[(F.col(f"{n}_floor") + (F.col(f"{n}_ceil") - F.col(f"{n}_floor")) * (place[n] - F.floor(place[n]))).alias(n)
                                   for n in probs])
