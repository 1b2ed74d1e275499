"""Readers for the staged Parquet tables of one dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The staged tables this package cleans, profiles and reports on.
STAGED_TABLES = (
    "listings_raw", "country_codes", "emergency_calls", "matches", "deliveries",
    "apps", "salaries", "freedom_scores", "csv_lines",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one staged Parquet table; filters and projections push down."""
    return spark.read.parquet(table_path(tables_dir, name))


# The country name and two-letter code lookup used to fill one from the other.
COUNTRY_CODES = [("United States", "US"), ("Canada", "CA"), ("United Kingdom", "GB"), ("Australia", "AU")]


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small literal lookup table."""
    return spark.createDataFrame(rows, schema)


def country_codes_table(spark: SparkSession) -> DataFrame:
    return inline_table(spark, COUNTRY_CODES, "country string, country_code string")


def materialize(df: DataFrame, name: str, temporary: bool = True) -> DataFrame:
    """Store a result under ``name``: a session view, or a managed table."""
    if temporary:
        df.createOrReplaceTempView(name)
    else:
        df.write.mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def drop_materialized(spark: SparkSession, name: str, temporary: bool = True) -> None:
    """Remove a result stored by :func:`materialize`."""
    if temporary:
        spark.catalog.dropTempView(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
