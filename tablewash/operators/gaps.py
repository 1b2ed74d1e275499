"""Fill gaps from all other columns together, with chained models.

Each column with gaps is predicted in turn from the others, which by then are
filled themselves. Values become hashed features, so no list of a column's
values is needed and a missing value just has no feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.joins import join_totals
from tablewash.operators.impute import group_mode
from tablewash.session import cut_lineage

TEXT_FEATURES, NUMBER_FEATURES = 1 << 16, 512
# What a value never seen with a feature counts as, in rows.
SMOOTHING = 0.001
HIDDEN_SHARE = 0.1


def _featured(df: DataFrame, columns: Sequence[str], size: int) -> DataFrame:
    texts = df.withColumns({f"__{c}": F.col(c).cast("string") for c in columns})
    return FeatureHasher(inputCols=[f"__{c}" for c in columns], outputCol="__features", numFeatures=size).transform(texts)


def _fill_text(df: DataFrame, target: str, others: Sequence[str]) -> DataFrame:
    """Fill ``target`` with the value that is likeliest given the other columns."""
    featured = _featured(df, others, TEXT_FEATURES)
    known = featured.where(F.col(target).isNotNull())
    values = known.select(target).distinct().take(2)
    if len(values) < 2:  # nothing to choose from
        return df.withColumn(target, F.coalesce(target, F.lit(values[0][0] if values else None).cast("string")))
    labels = StringIndexer(inputCol=target, outputCol="__label").fit(known)
    model = NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol="__found", smoothing=SMOOTHING).fit(labels.transform(known))
    name = F.get(F.array(*map(F.lit, labels.labels)), F.col("__found").cast("int"))
    return model.transform(featured).withColumn(target, F.coalesce(target, name)).select(*df.columns)


def _fill_number(df: DataFrame, target: str, others: Sequence[str]) -> DataFrame:
    """Fill ``target`` with its expected value given the other columns, rounded and within its range."""
    featured = _featured(df, others, NUMBER_FEATURES)
    lowest, highest = df.agg(F.min(target), F.max(target)).first()
    if lowest == highest:
        return df.withColumn(target, F.coalesce(target, F.lit(lowest).cast(df.schema[target].dataType)))
    model = LinearRegression(featuresCol="__features", labelCol="__label", predictionCol="__found", regParam=0.1, solver="normal") \
        .fit(featured.where(F.col(target).isNotNull()).withColumn("__label", F.col(target).cast("double")))
    found = F.least(F.greatest(F.round("__found"), F.lit(lowest)), F.lit(highest)).cast(df.schema[target].dataType)
    return model.transform(featured).withColumn(target, F.coalesce(target, found)).select(*df.columns)


def fill_gaps(df: DataFrame, texts: Sequence[str], numbers: Sequence[str], helpers: Sequence[str]) -> DataFrame:
    """Fill every NULL in ``texts`` and ``numbers``, each predicted from all the others and ``helpers``.

    Known values stay. Texts get a value of their column, numbers one within
    their column's range. A column without any value stays NULL.
    """
    for target in (*texts, *numbers):
        others = [c for c in (*texts, *numbers, *helpers) if c != target]
        df = cut_lineage((_fill_text if target in texts else _fill_number)(df, target, others), f"filled_{target}")
    return df


def hidden_accuracy(df: DataFrame, texts: Sequence[str], numbers: Sequence[str], helpers: Sequence[str], group: str,
                    id_col: str = "id", share: float = HIDDEN_SHARE) -> DataFrame:
    """How well hidden known values are found again: ``column_name``, ``hidden``, ``model`` and ``group_only``.

    A ``share`` of each column's known values is hidden. For texts the figures are the share
    found again, for numbers the mean absolute error; ``group_only`` fills in the most frequent
    value or the median of the row's ``group`` instead.
    """
    targets = [*texts, *numbers]
    hide = lambda c: F.pmod(F.xxhash64(id_col, F.lit(c)), F.lit(1_000_000)) < share * 1_000_000
    kept = cut_lineage(df.select(id_col, *helpers, *[F.when(~hide(c), F.col(c)).alias(c) for c in targets],
                                 *[F.when(hide(c), F.col(c)).alias(f"hidden_{c}") for c in targets]), "hidden_values")
    guessed = fill_gaps(kept, texts, numbers, helpers)
    for c in targets:
        simple = group_mode(kept, group, [c]).select(group, F.col(c).alias(f"group_{c}")) if c in texts \
            else kept.groupBy(group).agg(F.round(F.median(c)).alias(f"group_{c}"))
        guessed = join_totals(guessed, simple.where(F.col(group).isNotNull()), [group], "left")

    def figure(kind: str, c: str) -> Column:
        found, true = F.col(f"{kind}{c}"), F.col(f"hidden_{c}")
        return F.avg(F.when(true.isNotNull(), F.coalesce(found == true, F.lit(False)).cast("double"))) if c in texts else F.avg(F.abs(found - true))
    rows = [F.struct(F.lit(c).alias("column_name"), F.count(f"hidden_{c}").alias("hidden"), figure("", c).alias("model"), figure("group_", c).alias("group_only"))
            for c in targets]
    return guessed.agg(F.array(*rows).alias("r")).select(F.inline("r"))
