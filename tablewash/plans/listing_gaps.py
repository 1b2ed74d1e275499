"""Missing boroughs, countries and construction years of listings, filled from the listing's other columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.operators.gaps import fill_gaps, hidden_accuracy
from tablewash.plans.listings import listings
from tablewash.session import run_dir

TEXTS, NUMBERS, HELPERS = ("neighbourhood_group", "country", "country_code"), ("construction_year",), ("neighbourhood", "area")
# Listings in one square of so many degrees count as being in the same area.
AREA_DEGREES = 0.02


def with_gaps(df: DataFrame) -> DataFrame:
    """The columns to fill and what helps to fill them; empty texts are missing."""
    place = [F.floor(T.parse_double(c) / AREA_DEGREES).cast("string") for c in ("geo_lat", "geo_long")]
    return df.select("id", *[T.null_blank(c).alias(c) for c in (*TEXTS, "neighbourhood")], T.parse_int("construction_year").alias("construction_year"),
                     F.concat(place[0], F.lit("/"), place[1]).alias("area"))


def fill_listings(df: DataFrame, out: str) -> DataFrame:
    """Fill the gaps and store the rows under ``out``, with the ``accuracy`` on hidden known values."""
    staged = with_gaps(df)
    hidden_accuracy(staged, TEXTS, NUMBERS, HELPERS, "neighbourhood").write.parquet(f"{out}/accuracy")
    fill_gaps(staged, TEXTS, NUMBERS, HELPERS).select("id", *TEXTS, *NUMBERS).write.parquet(f"{out}/listings")
    return df.sparkSession.read.parquet(f"{out}/listings")


def fill_listing_gaps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listings with their missing boroughs, countries, codes and years predicted."""
    return fill_listings(listings(spark, tables_dir), run_dir(spark, "listing_gaps"))
