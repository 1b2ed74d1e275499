"""Catalog views of the staged tables: column descriptions and column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.sources.tables import read_table

# Staged tables described by the schema catalog.
CATALOG_TABLES = ("listings_raw", "country_codes", "emergency_calls", "matches", "deliveries",
                  "apps", "salaries", "freedom_scores", "csv_lines")
# Staged tables whose column lists are reported.
COLUMN_LIST_TABLES = ("listings_raw", "emergency_calls", "matches", "deliveries", "apps", "salaries",
                      "freedom_scores")


def schema_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Table, column, 1-based position and Spark type name of every column.

    Only schemas are read (Parquet footers), never rows.
    """
    rows = [(name, f.name, i + 1, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def column_list(catalog: DataFrame, exclude: str = "id") -> DataFrame:
    """Each table's column names in schema order, comma-joined, without ``exclude``."""
    ordered = catalog.filter(F.col("column_name") != exclude)
    return ordered.groupBy("table_name").agg(
        F.expr("listagg(column_name, ',') within group (order by position)").alias("columns"))


def schema_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table, column, position and Spark type of every staged column."""
    return schema_catalog(spark, {t: read_table(spark, tables_dir, t) for t in CATALOG_TABLES})


def column_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged table's column names as one ordered comma-separated list without the id."""
    cat = schema_catalog(spark, {t: read_table(spark, tables_dir, t) for t in COLUMN_LIST_TABLES})
    return column_list(cat)
