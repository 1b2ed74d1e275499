"""The formats in which numbers and dates of the listings are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.formats import value_formats
from tablewash.plans.listings import listings
from tablewash.session import run_dir

COLUMNS = ("construction_year", "price", "service_fee", "minimum_nights", "number_of_reviews", "last_review",
           "calculated_host_listings_count", "availability_365")

VALUE_FORMATS_SQL = """
with held as (unpivot listings_raw on """ + ", ".join(COLUMNS) + """ into name column_name value value),
counts as (
    select column_name, regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '\\p{L}+', 'a', 'g') as format, count(*) as row_count
    from held where value is not null group by all
)
select *, row_count / sum(row_count) over (partition by column_name) as share,
    row_count / sum(row_count) over (partition by column_name) >= 0.01 as is_main
from counts
"""


def value_formats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formats per column; values in no main format are stored beside them, with row id and column."""
    out = run_dir(spark, "value_formats")
    for name, table in zip(("formats", "outliers"), value_formats(listings(spark, tables_dir), COLUMNS)):
        table.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/formats")
