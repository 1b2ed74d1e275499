"""Cut points at which a number says most about a yes-or-no class."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.scan import average_ranks
from tablewash.session import cut_lineage

MOST_CUTS = 3
TIE = 1e-12


def _bits(yes: Column, rows: Column) -> Column:
    """The uncertainty about the class, in bits, summed over the ``rows`` of an interval."""
    part = lambda n: F.when(n > 0, -n * F.log2(n / rows)).otherwise(0.0)
    return part(yes) + part(rows - yes)


def cut_points(df: DataFrame, numbers: Mapping[str, Column], flag: Column, most_cuts: int = MOST_CUTS) -> DataFrame:
    """Up to ``most_cuts`` cuts for each of ``numbers``, chosen one after another for the most mutual information with ``flag``.

    Returns ``column_name``, ``cut_no``, ``cut_point``, ``mutual_information`` in
    bits with the cuts so far, and ``n``, the rows with both values. A cut parts numbers up to it
    from those above. Only running counts of distinct numbers are kept, and each
    cut takes one pass over them for all columns.
    """
    held = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), v.cast("double").alias("value"), flag.cast("int").alias("yes"))
                               for c, v in numbers.items()])).alias("h")
    counts = df.select(held).select("h.*").dropna().groupBy("column_name", "value").agg(F.sum("yes").alias("yes"), F.count("*").alias("rows"))
    counts = cut_lineage(counts, "number_counts")
    for c in ("yes", "rows"):  # ranks are averages over ties; half the ties on top gives the running count
        counts = average_ranks(counts, ["column_name"], "value", c, "rank").withColumn(f"{c}_upto", F.col("rank") + (F.col(c) - 1) / 2).drop("rank")
    upto = cut_lineage(counts.select("column_name", "value", "yes_upto", "rows_upto"), "number_counts_upto")
    ends = {r.column_name: r.last for r in upto.groupBy("column_name").agg(F.max(F.struct("value", "yes_upto", "rows_upto")).alias("last")).collect()}
    # Cuts and the outer ends of each column, as value, flags and rows up to there.
    marks = {c: [(float("-inf"), 0.0, 0.0), tuple(last)] for c, last in ends.items()}
    found = []
    for cut_no in range(1, most_cuts + 1):
        choices = F.lit(None)
        for c, held in marks.items():
            total = held[-1][2]
            of_class = _bits(F.lit(held[-1][1]), F.lit(total))
            intervals = list(zip(held, held[1:]))
            parts = [_bits(F.lit(b[1] - a[1]), F.lit(b[2] - a[2])) for a, b in intervals]
            gain = F.lit(None).cast("double")
            for k, (a, b) in enumerate(intervals):
                rest = sum((p for i, p in enumerate(parts) if i != k), F.lit(0.0))
                split = _bits(F.col("yes_upto") - a[1], F.col("rows_upto") - a[2]) + _bits(b[1] - F.col("yes_upto"), b[2] - F.col("rows_upto"))
                gain = F.when((F.col("value") > a[0]) & (F.col("value") < b[0]), (of_class - rest - split) / total).otherwise(gain)
            choices = F.when(F.col("column_name") == c, gain).otherwise(choices)
        gained = upto.withColumn("gain", choices.cast("double")).where("gain is not null")
        best = gained.groupBy("column_name").agg(F.max("gain").alias("most"))
        chosen = gained.join(best, "column_name").where(F.col("gain") >= F.col("most") - TIE) \
            .groupBy("column_name").agg(F.min(F.struct("value", "yes_upto", "rows_upto", "gain")).alias("cut")).collect()
        for c, (value, yes, rows, gain) in map(tuple, chosen):
            found.append((c, cut_no, value, max(gain, 0.0), int(marks[c][-1][2])))
            marks[c] = sorted([*marks[c], (value, yes, rows)])
    return df.sparkSession.createDataFrame(found, "column_name string, cut_no int, cut_point double, mutual_information double, n bigint")
