"""Wide country-year freedom index: correlations and profiles by column family."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.operators import profile
from tablewash.plans.csvfiles import field, records_of
from tablewash.sources.tables import read_table

# Columns that hold labels rather than indicator values.
LABEL_COLUMNS = ("id", "countries", "region")
# Token the source uses for a missing indicator.
MISSING_TOKEN = "-"


def freedom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the staged freedom-index table."""
    return read_table(spark, tables_dir, "freedom_scores")


def indicator(c: str) -> Column:
    """An indicator value as a double; NULL, '-' or unparsable is missing."""
    v = F.col(f"`{c}`").cast("string")
    return T.parse_double(F.when(v != MISSING_TOKEN, v))


def profile_correlations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of every pair of numeric indicators."""
    df = freedom(spark, tables_dir)
    cols = [c for c in df.columns if c not in LABEL_COLUMNS]
    return profile.profile_correlations(df, cols, indicator)


def segment_correlations(df: DataFrame, segment: str, target: str, parts: list[str]) -> DataFrame:
    """Pearson correlation of ``target`` with each of ``parts`` within each segment."""
    items = [F.struct(F.lit(p).alias("column_name"), indicator(p).alias("x")) for p in parts]
    long = df.select(F.col(segment), indicator(target).alias("y"), F.inline(F.array(*items)))
    # Rows without both values stay as NULLs, so that segments without a common row appear with n = 0.
    x, y = F.when(F.col("y").isNotNull(), F.col("x")), F.when(F.col("x").isNotNull(), F.col("y"))
    return long.groupBy(segment, "column_name").agg(F.count(x).alias("n"), profile.pearson(y, x).alias("pearson"))


def segment_correlations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the overall score with its personal and economic parts per region."""
    return segment_correlations(freedom(spark, tables_dir), "region", "hf_score", ["pf_score", "ef_score"])


# Numeric heart-study measures, and those in which 0 stands for a missing value.
HEART_MEASURES = ("Age", "RestingBP", "Cholesterol", "FastingBS", "MaxHR", "Oldpeak", "HeartDisease")
HEART_ZERO_MISSING = ("RestingBP", "Cholesterol")


def profile_by_segment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations of all numeric pairs: freedom indicators by region, heart-study measures by sex."""
    scores, heart = freedom(spark, tables_dir), records_of(spark, tables_dir, "heart.csv")
    heart = heart.select(field("Sex").alias("Sex"), *[field(c).alias(c) for c in HEART_MEASURES])

    def measure(c: str) -> Column:
        return F.nullif(indicator(c), F.lit(0.0)) if c in HEART_ZERO_MISSING else indicator(c)

    by_region = profile.segment_profile(scores, [c for c in scores.columns if c not in LABEL_COLUMNS], T.null_blank("region"), indicator)
    by_sex = profile.segment_profile(heart, HEART_MEASURES, F.col("Sex"), measure)
    return by_region.select(F.lit("freedom_scores").alias("source"), "*").unionByName(by_sex.select(F.lit("heart").alias("source"), "*"))


def family_of(name: str) -> str:
    """A column's family: its name before the first '_', or 'other'."""
    return name.split("_", 1)[0] if "_" in name else "other"


def wide_profile_by_family(df: DataFrame, exclude: tuple[str, ...] = ("id",)) -> DataFrame:
    """Missing cells and mean value per column family, from one pass over the
    table in long form (one row per cell, tagged with its family)."""
    cols = [c for c in df.columns if c not in exclude]
    items = [F.struct(F.lit(family_of(c)).alias("family"), F.col(f"`{c}`").cast("string").alias("v"))
             for c in cols]
    long = df.select(F.inline(F.array(*items)))
    x = T.parse_double(F.when(F.col("v") != MISSING_TOKEN, F.col("v")))
    per_family = long.groupBy("family").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("v").isNull() | (F.col("v") == MISSING_TOKEN)).alias("missing_cells"),
        F.avg(x).alias("mean_value"))
    widths = df.sparkSession.createDataFrame(
        [(f, sum(1 for c in cols if family_of(c) == f)) for f in sorted({family_of(c) for c in cols})],
        "family string, n_columns int")
    return F.broadcast(widths).join(per_family, "family", "left").select(
        "family", "n_columns", F.coalesce(F.col("cells"), F.lit(0)).alias("cells"),
        F.coalesce(F.col("missing_cells"), F.lit(0)).alias("missing_cells"),
        F.try_divide(F.col("missing_cells"), F.col("cells")).cast("double").alias("missing_share"),
        F.col("mean_value").cast("double").alias("mean_value"))


def wide_profile_by_family_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells and mean value of the wide freedom table per column family."""
    return wide_profile_by_family(freedom(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _ind(c: str) -> str:
    return (f"case when \"{c}\" <> '-' and regexp_matches(trim(\"{c}\"), {_DEC}) "
            f"then try_cast(trim(\"{c}\") as double) end")


SEGMENT_CORRELATIONS_SQL = "\nunion all\n".join(f"""
select region, '{p}' as column_name, count(*) as n,
  case when count(*) >= 2 and min(x) < max(x) and min(y) < max(y)
       then greatest(least(covar_samp(y, x) / (stddev_samp(y) * stddev_samp(x)), 1), -1) end as pearson
from (select region, {_ind('hf_score')} as y, {_ind(p)} as x from freedom_scores)
where x is not null and y is not null group by region""" for p in ("pf_score", "ef_score"))
