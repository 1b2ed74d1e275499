"""Column profiling: counts, types, distributions, duplicates and relationships.

Two shapes of plan are used:

* one ``agg`` with a few aggregates per column, for counts that every task can
  combine before the shuffle (non-NULL, missing, zeros, type fit);
* a long ``(column_name, value)`` form for per-value work (distinct counts, top
  values, extremes), aggregated in two levels so that repeated values collapse
  on the map side.

Per-column and per-pair results come back as long-format rows, so a table of
hundreds of columns gives a tall result rather than a wide one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.functions.joins import join_totals
from tablewash.functions.scan import average_ranks_by_counts, quantiles
from tablewash.session import cut_lineage

# Sub-partitions per column for the first round of top-k selection.
TOPK_SPREAD = 64


def _explode_columns(df: DataFrame, cols: Sequence[str], value: callable = None,
                     value_type: str = "string") -> DataFrame:
    """Long form: one row per (row, column) with ``column_name``, ``position`` and ``value``."""
    conv = value or (lambda c: F.col(c).cast(value_type))
    items = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                      conv(c).alias("value")) for i, c in enumerate(cols)]
    return df.select(F.inline(F.array(*items)))


def profile_info(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, non-NULL count and the row count."""
    aggs = [F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    items = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"nn_{i}").alias("non_null"), F.col("rows").alias("row_count"))
             for i, f in enumerate(df.schema.fields)]
    return one.select(F.inline(F.array(*items)))


def profile_missing(df: DataFrame) -> DataFrame:
    """Per column: NULL count and share of rows. Empty text is not missing."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"m_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing"),
                      F.try_divide(F.col(f"m_{i}"), F.col("rows")).cast("double").alias("missing_share"))
             for i, c in enumerate(df.columns)]
    return one.select(F.inline(F.array(*items)))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-NULL values per column, by a two-level grouping of the
    long form (distinct values collapse in each task before the shuffle)."""
    long = _explode_columns(df, cols).filter(F.col("value").isNotNull())
    values = long.select("column_name", "position", "value").distinct()
    return values.groupBy("column_name", "position").agg(F.count(F.lit(1)).alias("distinct_count"))


def profile_distinct(df: DataFrame) -> DataFrame:
    """Per column: distinct count, and flags for unique and constant columns."""
    cols = df.columns
    total = df.count()
    names = df.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(cols)],
                                            "column_name string, position int")
    counts = distinct_counts(df, cols)
    full = F.broadcast(names).join(counts, ["column_name", "position"], "left").withColumn(
        "distinct_count", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint"))
    return full.select("column_name", "distinct_count",
                       (F.col("distinct_count") == F.lit(total)).alias("is_unique"),
                       (F.col("distinct_count") == 1).alias("is_constant"))


def numeric_columns(df: DataFrame, cols: Sequence[str], missing_tokens: Sequence[str] = ()) -> list[str]:
    """Columns with a non-NULL value whose non-NULL values are all decimal numbers."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("string")
        if missing_tokens:
            v = F.when(~v.isin(list(missing_tokens)), v)
        aggs += [F.count(v).alias(f"n_{i}"), F.count_if(v.isNotNull() & ~T.is_decimal_text(v)).alias(f"b_{i}")]
    row = df.agg(*aggs).first()
    return [c for i, c in enumerate(cols) if row[f"n_{i}"] > 0 and row[f"b_{i}"] == 0]


def profile_describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max
    of each numeric column (all non-NULL values decimal text)."""
    cols = list(cols) if cols is not None else numeric_columns(df, [c for c in df.columns if c != "id"])
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, count bigint, mean double, std double, min double, p25 double, "
                "p50 double, p75 double, max double")
    long = _explode_columns(df, cols, lambda c: T.parse_double(F.col(f"`{c}`").cast("string")), "double")
    long = long.filter(F.col("value").isNotNull())
    stats = long.groupBy("column_name", "position").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = quantiles(long, ["column_name"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return stats.join(quartiles, "column_name").select(
        "column_name", "count", "mean", F.when(F.col("count") > 1, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max")


def profile_zeros(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows whose value equals 0 numerically, per numeric column, and their share."""
    cols = list(cols) if cols is not None else numeric_columns(df, df.columns)
    aggs = [F.count_if(T.parse_double(F.col(f"`{c}`").cast("string")) == 0).alias(f"z_{i}")
            for i, c in enumerate(cols)]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"z_{i}").alias("zeros"),
                      F.try_divide(F.col(f"z_{i}"), F.col("rows")).cast("double").alias("zero_share"))
             for i, c in enumerate(cols)]
    if not items:
        return df.sparkSession.createDataFrame([], "column_name string, zeros bigint, zero_share double")
    return one.select(F.inline(F.array(*items)))


def profile_duplicate_rows(df: DataFrame, exclude: Sequence[str] = ("id",),
                           count_col: str = "occurrences") -> DataFrame:
    """Distinct combinations of all columns but ``exclude`` occurring more than once.
    A group of copies, however large, is combined on the map side."""
    cols = [c for c in df.columns if c not in exclude]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def _top_k(counts: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Exact top-``k`` rows per ``group`` in two rounds: first within hashed
    sub-partitions of each group, then among at most ``TOPK_SPREAD * k``
    survivors, so no task ranks a whole high-cardinality group."""
    spread = F.pmod(F.xxhash64(F.col("value")), F.lit(TOPK_SPREAD))
    first = counts.withColumn("__sub", spread).withColumn(
        "__r1", F.row_number().over(Window.partitionBy(group, "__sub").orderBy(*order)))
    survivors = first.filter(F.col("__r1") <= k).drop("__sub", "__r1")
    ranked = survivors.withColumn(rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k)


def profile_top_values(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each column, ties by value."""
    long = _explode_columns(df, cols).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    order = [F.col("value_count").desc(), F.col("value").asc()]
    top = _top_k(counts, "column_name", order, k)
    return top.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "value_count")


def profile_extremes(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` smallest and largest distinct values of each column, with counts."""
    long = _explode_columns(df, cols, lambda c: T.parse_double(F.col(f"`{c}`").cast("string")), "double")
    counts = (long.filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count")))
    low = _top_k(counts, "column_name", [F.col("value").asc()], k).withColumn("side", F.lit("min"))
    high = _top_k(counts, "column_name", [F.col("value").desc()], k).withColumn("side", F.lit("max"))
    return low.unionByName(high).select("column_name", "side", F.col("rank").cast("int").alias("rank"),
                                        "value", "value_count")


def profile_histogram(df: DataFrame, col: Column, bins: int = 10) -> DataFrame:
    """Equal-width histogram between the minimum and maximum, every bin present."""
    values = df.select(col.alias("x")).filter(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, rows bigint"
    if bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    b = F.when(F.lit(hi == lo), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width if width else 1.0)) + 1, F.lit(bins)))
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    edges = spark.createDataFrame([(i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)],
                                  "bin int, lower double, upper double")
    return F.broadcast(edges).join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def profile_histograms(df: DataFrame, cols: Sequence[str], bins: int = 10, value=None) -> DataFrame:
    """Equal-width histograms of several numeric columns in long form:
    ``column_name, bin, lower, upper, rows``, every bin present.

    Bounds come from one aggregate (two scalars per column); the values are
    then binned in one long-form pass with the bounds of their column.
    """
    value = value or (lambda c: T.parse_double(F.col(f"`{c}`").cast("string")))
    spark = df.sparkSession
    bounds = df.agg(*[F.struct(F.min(value(c)).alias("lo"), F.max(value(c)).alias("hi")).alias(f"b{i}")
                      for i, c in enumerate(cols)]).first()
    edges, lo_hi = [], {}
    for i, c in enumerate(cols):
        lo, hi = bounds[f"b{i}"]["lo"], bounds[f"b{i}"]["hi"]
        if lo is None:
            continue
        width = (hi - lo) / bins
        lo_hi[c] = (lo, hi, width)
        edges += [(c, b, lo + (b - 1) * width, lo + b * width) for b in range(1, bins + 1)]
    schema = "column_name string, bin int, lower double, upper double"
    if not edges:
        return spark.createDataFrame([], schema + ", rows bigint")
    items = []
    for c, (lo, hi, width) in lo_hi.items():
        x = value(c)
        b = F.lit(1) if hi == lo else F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
        items.append(F.struct(F.lit(c).alias("column_name"), F.when(x.isNotNull(), b.cast("int")).alias("bin")))
    long = df.select(F.inline(F.array(*items))).filter(F.col("bin").isNotNull())
    counts = long.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    return F.broadcast(spark.createDataFrame(edges, schema)).join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def _pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL for fewer than
    two such rows or a constant side."""
    ok = (F.count(x) >= 2) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pearson(x: Column, y: Column) -> Column:
    return _pearson(x, y)


def _pair_indexes(n: int) -> tuple[Column, Column]:
    """Positions of the first and second column of each unordered pair of ``n`` columns."""
    pairs = [(i, j) for i in range(n) for j in range(i + 1, n)]
    return F.array(*[F.lit(i) for i, _ in pairs]), F.array(*[F.lit(j) for _, j in pairs])


def _pairs_long(df: DataFrame, cols: Sequence[str], value, keys: Sequence[Column] = ()) -> DataFrame:
    """One row per input row and column pair where both values are present, after ``keys``.

    The row's values form one array; literal arrays of pair indexes are mapped
    to values with ``transform`` and zipped, so generated code stays small
    however wide the table is.
    """
    parsed = df.select(*keys, F.array(*[value(c) for c in cols]).alias("__vals"))
    a, b = _pair_indexes(len(cols))
    zipped = F.arrays_zip(a.alias("a"), b.alias("b"),
                          F.transform(a, lambda k: F.col("__vals")[k]).alias("x"),
                          F.transform(b, lambda k: F.col("__vals")[k]).alias("y"))
    kept = [c for c in parsed.columns if c != "__vals"]
    return parsed.select(*kept, F.inline(zipped)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def _every_pair(stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Statistics by pair index with column names; pairs without common rows have ``n`` = 0."""
    pairs = [(i, j, cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    named = stats.sparkSession.createDataFrame(pairs, "a int, b int, column_a string, column_b string")
    return named.join(stats, ["a", "b"], "left").fillna(0, ["n"])


def pearson_by_sums(df: DataFrame, cols: Sequence[str], value=None) -> DataFrame:
    """Pearson correlation of every unordered pair over rows where both are
    present, from one pass of per-pair sums: the rows are never multiplied by
    the number of pairs, so this scales to very long tables."""
    value = value or (lambda c: T.parse_double(F.col(f"`{c}`").cast("string")))
    vals = df.select(*[value(c).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs, pairs = [], []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            both = F.col(f"v{i}").isNotNull() & F.col(f"v{j}").isNotNull()
            x, y = F.when(both, F.col(f"v{i}")), F.when(both, F.col(f"v{j}"))
            aggs.append(F.struct(F.count(x).alias("n"), _pearson(x, y).alias("r")).alias(f"p{i}_{j}"))
            pairs.append((i, j))
    one = vals.agg(*aggs)
    items = [F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"),
                      F.col(f"p{i}_{j}.n").alias("n"), F.col(f"p{i}_{j}.r").alias("pearson"))
             for i, j in pairs]
    return one.select(F.inline(F.array(*items)))


def _spearman(rx: Column, ry: Column) -> Column:
    """Correlation of average ranks over the ranked rows. Sums of ranks are exact, so unrelated sides give exactly 0."""
    n = F.count(rx)
    # Ranks from 1 to n have the mean (n + 1) / 2, ties or not.
    apart = n * (n + 1.0) * (n + 1.0) / 4
    spread = F.sqrt(F.sum(rx * rx) - apart) * F.sqrt(F.sum(ry * ry) - apart)
    varied = (F.min(rx) < F.max(rx)) & (F.min(ry) < F.max(ry))
    return F.when(varied, F.least(F.greatest(F.try_divide(F.sum(rx * ry) - apart, spread), F.lit(-1.0)), F.lit(1.0)))


def _ranked_rows(rows: DataFrame, width: int) -> DataFrame:
    """Per row of ``segment``, ``row`` and ``values``, its present ``cells``: column index ``a``, ``value`` and ``ranks``.

    ``ranks[b]`` is the value's average rank among the segment's rows that have column ``b`` as well.
    """
    cells = rows.select("segment", "row", "values", F.posexplode("values").alias("a", "value")).where(F.col("value").isNotNull())
    present = {f"n{b}": f"r{b}" for b in range(width)}
    counts = cells.groupBy("segment", "a", "value").agg(*[F.count(F.col("values")[b]).alias(n) for b, n in enumerate(present)])
    ranks = average_ranks_by_counts(counts, ["segment", "a"], "value", present) \
        .select("segment", "a", "value", F.array(*present.values()).alias("ranks"))
    # Repetitive ranks look small when compressed; a merge join keeps them from being gathered.
    ranked = join_totals(cells.drop("values"), ranks.hint("merge"), ["segment", "a", "value"])
    return ranked.groupBy("segment", "row").agg(F.array_sort(F.collect_list(F.struct("a", "value", "ranks"))).alias("cells"))


def segment_profile(df: DataFrame, cols: Sequence[str], segment: Column, value=None) -> DataFrame:
    """Pearson and Spearman correlation of every unordered pair of ``cols`` within each ``segment``.

    Both use the segment's rows where both values are present; ``n`` counts
    them, and every pair of every segment has a row, even where ``n`` is 0.
    A row is shuffled once per column; its pairs are summed up where they arise.
    """
    value = value or (lambda c: T.parse_double(F.col(f"`{c}`").cast("string")))
    # In a struct, a NULL segment equals itself.
    rows = cut_lineage(df.select(F.struct(segment.alias("segment")).alias("segment"), F.monotonically_increasing_id().alias("row"),
                                 F.array(*[value(c) for c in cols]).alias("values")), "numeric_rows")
    pair = lambda e, f: F.struct(e["a"].alias("a"), f["a"].alias("b"), e["value"].alias("x"), f["value"].alias("y"),
                                 e["ranks"][f["a"]].alias("rx"), f["ranks"][e["a"]].alias("ry"))
    later = lambda i: F.slice("cells", i + 2, F.size("cells"))
    pairs = F.flatten(F.transform("cells", lambda e, i: F.transform(later(i), lambda f: pair(e, f))))
    keys = ["segment", "a", "b"]
    stats = _ranked_rows(rows, len(cols)).select("segment", F.inline(pairs)).groupBy(*keys).agg(
        F.count("*").alias("n"), _pearson(F.col("x"), F.col("y")).alias("pearson"), _spearman(F.col("rx"), F.col("ry")).alias("spearman"))
    every = rows.select("segment").distinct().select("segment", F.explode(F.sequence(F.lit(0), F.lit(len(cols) - 1))).alias("a")) \
        .where(F.col("a") < len(cols) - 1).select("*", F.explode(F.sequence(F.col("a") + 1, F.lit(len(cols) - 1))).alias("b"))
    names = F.array(*[F.lit(c) for c in cols])
    return every.join(stats, keys, "left").fillna(0, ["n"]).select(
        "segment.segment", names[F.col("a")].alias("column_a"), names[F.col("b")].alias("column_b"), "n", "pearson", "spearman")


def profile_correlations(df: DataFrame, cols: Sequence[str], value=None) -> DataFrame:
    """:func:`segment_profile` of the whole table as one segment."""
    return segment_profile(df, cols, F.lit(0), value).drop("segment")


def profile_associations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cramér's V (no bias correction) for every unordered pair of categorical columns."""
    long = _pairs_long(df, cols, lambda c: F.col(f"`{c}`").cast("string"))
    cells = long.groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("o"))
    rows_t = cells.groupBy("a", "b", "x").agg(F.sum("o").alias("r"))
    cols_t = cells.groupBy("a", "b", "y").agg(F.sum("o").alias("c"))
    joined = cells.join(rows_t, ["a", "b", "x"]).join(cols_t, ["a", "b", "y"])
    stats = joined.groupBy("a", "b").agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o").cast("double") * F.col("o") / (F.col("r").cast("double") * F.col("c"))).alias("phi"),
        F.count_distinct("x").alias("R"), F.count_distinct("y").alias("C"))
    k = F.least("R", "C")
    v = F.when(k > 1, F.sqrt(F.greatest(F.col("phi") - 1, F.lit(0.0)) / (k - 1)))
    return _every_pair(stats.withColumn("cramers_v", v), cols).select("column_a", "column_b", "n", "cramers_v")


# Patterns for the narrower types a text column may fit.
BOOL_TEXT = r"^(?i)(true|false)\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_DATE = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}\z"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _fits(c: Column) -> dict[str, Column]:
    return {
        "boolean": c.rlike(BOOL_TEXT),
        "bigint": c.rlike(T.INT_PATTERN) & c.try_cast("bigint").isNotNull(),
        "double": c.rlike(T.DECIMAL_PATTERN),
        "date": (c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull())
                | (c.rlike(MONTH_DATE) & F.try_to_date(c, "MMM d, yyyy").isNotNull()),
        "timestamp": c.rlike(ISO_TIMESTAMP) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
    }


def profile_types(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column, the first narrower type every non-NULL value fits
    (boolean, bigint, double, date, timestamp), else string.

    The table is read once in long form, one row per non-NULL cell, and six
    counters per column are combined on the map side; generated code stays
    the same size however many columns there are.
    """
    long = _explode_columns(df, cols).filter(F.col("value").isNotNull())
    v = F.col("value")
    fits = _fits(v)
    stats = long.groupBy("column_name", "position").agg(
        F.count(F.lit(1)).alias("non_null"),
        *[F.count_if(~F.coalesce(fit, F.lit(False))).alias(f"not_{t}") for t, fit in fits.items()])
    choice = F.when(F.lit(False), F.lit(None))
    for t in ("boolean", "bigint", "double", "date", "timestamp"):
        choice = choice.when(F.col(f"not_{t}") == 0, F.lit(t))
    names = df.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(cols)],
                                            "column_name string, position int")
    full = F.broadcast(names).join(stats, ["column_name", "position"], "left")
    return full.select("column_name",
                       F.when(F.col("non_null").isNull(), F.lit("string"))
                       .otherwise(choice.otherwise(F.lit("string"))).alias("suggested_type"),
                       F.coalesce(F.col("non_null"), F.lit(0)).alias("non_null"))


def approx_cardinalities(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column from mergeable HLL sketches.

    With ``2**lg_k`` buckets the relative standard error is about
    ``1.04 / 2**(lg_k/2)`` (0.8% here); small columns stay in the sketch's
    exact coupon mode, so their estimate is the true count. Sketches skip empty
    text, so every value gets a character in front.
    """
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), lg_k)).alias(f"d_{i}")
            for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").cast("bigint").alias("distinct_estimate"))
             for i, c in enumerate(df.columns)]
    return one.select(F.inline(F.array(*items)))


def profile_table(df: DataFrame, duplicates: bool = True, exclude_from_duplicates: Sequence[str] = ("id",)) -> DataFrame:
    """Combined per-column profile: counts, missing share, distinct count, unique
    and constant flags, duplicate rows, and numeric summaries for columns whose
    values are all decimal numbers.

    Statistics come from the long form (one row per non-NULL cell) grouped by
    column, so generated code does not grow with the number of columns.
    ``duplicates=False`` skips the full-row grouping, the most expensive part on
    wide tables.
    """
    cols = df.columns
    spark = df.sparkSession
    rows = df.count()
    long = _explode_columns(df, cols).filter(F.col("value").isNotNull())
    x = T.parse_double(F.col("value"))
    stats = long.groupBy("column_name", "position").agg(
        F.count(F.lit(1)).alias("non_null"), F.count_if(x.isNull()).alias("bad"),
        F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("lo"), F.max(x).alias("hi"))
    distinct = distinct_counts(df, cols)
    names = spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "column_name string, position int")
    full = (F.broadcast(names).join(stats, ["column_name", "position"], "left")
            .join(distinct, ["column_name", "position"], "left"))
    if duplicates:
        keep = [c for c in cols if c not in exclude_from_duplicates]
        dup_col = F.lit(rows - df.select(*keep).distinct().count()).cast("bigint")
    else:
        dup_col = F.lit(None).cast("bigint")
    nn = F.coalesce(F.col("non_null"), F.lit(0))
    numeric = (nn > 0) & (F.col("bad") == 0)
    total = F.lit(rows).cast("bigint")
    return full.select(
        "column_name", total.alias("rows"), nn.alias("non_null"), (total - nn).alias("missing"),
        F.try_divide(total - nn, total).cast("double").alias("missing_share"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        (F.coalesce(F.col("distinct_count"), F.lit(0)) == total).alias("is_unique"),
        (F.coalesce(F.col("distinct_count"), F.lit(0)) == 1).alias("is_constant"),
        dup_col.alias("duplicate_rows"),
        F.when(numeric, F.col("mean")).alias("num_mean"),
        F.when(numeric & (nn > 1), F.col("std")).alias("num_std"),
        F.when(numeric, F.col("lo")).alias("num_min"),
        F.when(numeric, F.col("hi")).alias("num_max"))
