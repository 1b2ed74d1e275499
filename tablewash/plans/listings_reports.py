"""Stored summary reports, price statistics and map data over priced listings.

The report builders (``report_*``) take an analysis-ready listings frame and
are shared by the full job (:mod:`tablewash.plans.listings_job`). The
``*_query(spark, tables_dir)`` functions run them over the staged listings
after the light preparation the reports need: money parsing, defaults for
missing keys and the availability and review repairs. There every staged row
counts, repeated ones included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.operators import clean, profile, reports
from tablewash.operators.audit import append_log, next_log_id
from tablewash.operators.tiles import map_tiles
from tablewash.plans import listings as L
from tablewash.session import run_dir


def priced(df: DataFrame) -> DataFrame:
    """Staged listings with money parsed and filled, keeping rows with both amounts,
    with default keys and repaired stay and review numbers."""
    df = L.money(df)
    df = clean.drop_incomplete(df, ["price_usd", "service_fee_usd"])
    df = clean.fill_constants(df, {"host_identity_verified": "unconfirmed",
                                   "cancellation_policy": "moderate",
                                   "instant_bookable": "FALSE"})
    df = clean.replace_error_tokens(df, "house_rules", L.ERROR_TOKENS, L.LISTING_DEFAULTS["house_rules"])
    df = clean.fill_constants(df, {"house_rules": L.LISTING_DEFAULTS["house_rules"]})
    df = df.withColumns({
        "number_of_reviews": F.coalesce(T.parse_int("number_of_reviews"), F.lit(0)),
        "availability_365": F.coalesce(T.parse_int("availability_365"), F.lit(0)),
        "review_rate_number": T.parse_int("review_rate_number"),
        "construction_year": T.parse_int("construction_year"),
        "latitude": F.round(L.coordinate("geo_lat"), 6).cast("double"),
        "longitude": F.round(L.coordinate("geo_long"), 6).cast("double"),
    })
    return clean.clamp_range(df, "availability_365", 0, 365)


def priced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged listings after the light preparation the reports need."""
    return priced(L.listings(spark, tables_dir))


def report_host_price(df: DataFrame) -> DataFrame:
    """Reviews, price, fee, availability and rating means by host verification."""
    return reports.summarize(df, ["host_identity_verified"], {
        "avg_reviews": reports.exact_mean("number_of_reviews"),
        "avg_price": reports.exact_mean("price_usd"),
        "avg_service_fee": reports.exact_mean("service_fee_usd"),
        "avg_annual_availability": reports.exact_mean("availability_365"),
        "avg_rating": reports.exact_mean("review_rate_number"),
    })


def report_host_roomtype(df: DataFrame) -> DataFrame:
    """Mean price and listing count by host verification and room type."""
    return reports.summarize(df, ["host_identity_verified", "room_type"], {
        "avg_price": reports.exact_mean("price_usd"),
        "total_listings": F.count(F.lit(1)),
    })


def report_host_neighbourhood(df: DataFrame) -> DataFrame:
    """Listing count by host verification and borough."""
    return reports.summarize(df, ["host_identity_verified", "neighbourhood_group"],
                             {"total_listings": F.count(F.lit(1))})


def report_host_policy(df: DataFrame) -> DataFrame:
    """Listing count by host verification and cancellation policy."""
    return reports.summarize(df, ["host_identity_verified", "cancellation_policy"],
                             {"total_listings": F.count(F.lit(1))})


def report_policy_price(df: DataFrame) -> DataFrame:
    """Mean price, availability and reviews by cancellation policy."""
    return reports.summarize(df, ["cancellation_policy"], {
        "avg_price": reports.exact_mean("price_usd"),
        "avg_availability": reports.exact_mean("availability_365"),
        "avg_reviews": reports.exact_mean("number_of_reviews"),
    })


def report_policy_bookable_price(df: DataFrame) -> DataFrame:
    """Mean total cost (price plus fee) by cancellation policy and instant booking."""
    return reports.summarize(df, ["cancellation_policy", "instant_bookable"], {
        "avg_total_cost": reports.exact_mean(F.col("price_usd") + F.col("service_fee_usd")),
    })


def report_policy_rules(df: DataFrame) -> DataFrame:
    """Mean UTF-8 byte length of house rules: an accented letter counts 2."""
    return reports.summarize(df, ["cancellation_policy"], {
        "avg_rule_complexity": reports.exact_mean(F.octet_length("house_rules")),
    })


def report_policy_location(df: DataFrame) -> DataFrame:
    """Listing count by cancellation policy and borough."""
    return reports.summarize(df, ["cancellation_policy", "neighbourhood_group"],
                             {"total_listings": F.count(F.lit(1))})


# The stored reports and their builders, in the order they are stored.
REPORTS = {
    "report_host_price": report_host_price,
    "report_host_roomtype": report_host_roomtype,
    "report_host_neighbourhood": report_host_neighbourhood,
    "report_host_policy": report_host_policy,
    "report_policy_price": report_policy_price,
    "report_policy_bookable_price": report_policy_bookable_price,
    "report_policy_rules": report_policy_rules,
    "report_policy_location": report_policy_location,
}


def store_report(report: DataFrame, name: str, path: str, audit_path: str, day: _dt.date | None = None) -> DataFrame:
    """Write a report as a table of its own, append its size to the audit log and return the written rows."""
    spark = report.sparkSession
    report.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    entry = (next_log_id(spark, audit_path), day or _dt.date.today(), f"create {name}", written.count(), f"stored at {path}")
    append_log(spark.createDataFrame(
        [entry], "id int, cleaning_date date, operation string, affected_rows bigint, notes string"), audit_path)
    return written


def stored_report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Build a report over the priced staged listings, store it and log its size in the audit log beside it."""
    out = run_dir(spark, name)
    return store_report(REPORTS[name](priced_listings(spark, tables_dir)), name, f"{out}/{name}", f"{out}/audit_log")


def report_host_price_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host verification report over the priced staged listings."""
    return stored_report(spark, tables_dir, "report_host_price")


def report_host_roomtype_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host verification by room type report over the priced staged listings."""
    return stored_report(spark, tables_dir, "report_host_roomtype")


def report_host_neighbourhood_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host verification by borough report over the priced staged listings."""
    return stored_report(spark, tables_dir, "report_host_neighbourhood")


def report_host_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host verification by policy report over the priced staged listings."""
    return stored_report(spark, tables_dir, "report_host_policy")


def report_policy_price_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation policy report over the priced staged listings."""
    return stored_report(spark, tables_dir, "report_policy_price")


def report_policy_bookable_price_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy by instant booking cost report over the priced staged listings."""
    return stored_report(spark, tables_dir, "report_policy_bookable_price")


def report_policy_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy by house-rules length report over the priced staged listings."""
    return stored_report(spark, tables_dir, "report_policy_rules")


def report_policy_location_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy by borough report over the priced staged listings."""
    return stored_report(spark, tables_dir, "report_policy_location")


def price_quartiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and quartiles of price over priced listings (exact, interpolated)."""
    return reports.quartiles(priced_listings(spark, tables_dir), F.col("price_usd"),
                             ("p25", "median", "p75"), (0.25, 0.5, 0.75))


def approx_price_quartiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of price from a mergeable sketch, for inputs too big for exact ones."""
    return reports.approx_quartiles(priced_listings(spark, tables_dir), F.col("price_usd"))


def map_marks_by_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct map marks of location, construction year and price."""
    df = priced_listings(spark, tables_dir).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return reports.distinct_marks(df, ["latitude", "longitude", "construction_year", "price_usd"])


def map_marks_by_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct map marks of location, cancellation policy and price."""
    df = priced_listings(spark, tables_dir).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return reports.distinct_marks(df, ["latitude", "longitude", "cancellation_policy", "price_usd"])


def listing_map_tiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles of the listings map, split until each holds few enough marks."""
    return map_tiles(map_marks_by_year_query(spark, tables_dir))


def construction_year_bins_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal steps over the year range, with listings per year."""
    years = L.listings(spark, tables_dir).select(T.parse_int("construction_year").alias("construction_year"))
    counts = (years.filter(F.col("construction_year").isNotNull())
              .groupBy("construction_year").agg(F.count(F.lit(1)).alias("listings")))
    return reports.stepped_bins(counts, "construction_year", 10, "year_bin").select(
        "construction_year", "year_bin", "listings")


def median_price_difference_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's median price and its difference from the previous borough's."""
    return reports.median_difference(priced_listings(spark, tables_dir), "neighbourhood_group", "price_usd")


def median_price_percent_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boroughs ranked by median price as an ascending percentile rank."""
    return reports.median_percent_rank(priced_listings(spark, tables_dir), "neighbourhood_group", "price_usd")


def approx_cardinalities_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct count of every staged listings column."""
    return profile.approx_cardinalities(L.listings(spark, tables_dir))


def sample_rows_query(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Five repeatable random rows of the staged listings, every column unchanged."""
    return reports.sample_rows(L.listings(spark, tables_dir), n, seed, "id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PRICED_CTE = f"""
with m as (select *, {L._m('price')} as p0, {L._m('service_fee')} as f0 from listings_raw),
priced as (
  select *, coalesce(p0, try_cast(f0 * 5 as integer)) as price_usd,
    coalesce(f0, try_cast(round(p0::decimal(20,0) / 5, 0) as integer)) as service_fee_usd,
    coalesce(host_identity_verified, 'unconfirmed') as hiv,
    coalesce(cancellation_policy, 'moderate') as pol,
    coalesce(instant_bookable, 'FALSE') as ib,
    coalesce({L._i('number_of_reviews')}, 0) as nrev,
    least(greatest(coalesce({L._i('availability_365')}, 0), 0), 365) as avail,
    {L._i('review_rate_number')} as rating,
    {L._i('construction_year')} as cyear,
    case when house_rules is null or lower(house_rules) = lower('#NAME?') then 'Standard rules apply'
         else house_rules end as rules,
    round({L._d('geo_lat')}, 6)::double as latitude, round({L._d('geo_long')}, 6)::double as longitude
  from m),
pl as (select * from priced where price_usd is not null and service_fee_usd is not null)
"""


def _mean(expr: str) -> str:
    return f"round(avg(({expr})::decimal(20,0)), 4)::double"


REPORT_HOST_PRICE_SQL = _PRICED_CTE + f"""
select hiv as host_identity_verified, {_mean('nrev')} as avg_reviews, {_mean('price_usd')} as avg_price,
  {_mean('service_fee_usd')} as avg_service_fee, {_mean('avail')} as avg_annual_availability,
  {_mean('rating')} as avg_rating
from pl group by 1
"""

REPORT_HOST_ROOMTYPE_SQL = _PRICED_CTE + f"""
select hiv as host_identity_verified, room_type, {_mean('price_usd')} as avg_price, count(*) as total_listings
from pl group by 1, 2
"""

REPORT_HOST_NEIGHBOURHOOD_SQL = _PRICED_CTE + """
select hiv as host_identity_verified, neighbourhood_group, count(*) as total_listings from pl group by 1, 2
"""

REPORT_HOST_POLICY_SQL = _PRICED_CTE + """
select hiv as host_identity_verified, pol as cancellation_policy, count(*) as total_listings from pl group by 1, 2
"""

REPORT_POLICY_PRICE_SQL = _PRICED_CTE + f"""
select pol as cancellation_policy, {_mean('price_usd')} as avg_price, {_mean('avail')} as avg_availability,
  {_mean('nrev')} as avg_reviews
from pl group by 1
"""

REPORT_POLICY_BOOKABLE_PRICE_SQL = _PRICED_CTE + f"""
select pol as cancellation_policy, ib as instant_bookable, {_mean('price_usd + service_fee_usd')} as avg_total_cost
from pl group by 1, 2
"""

REPORT_POLICY_RULES_SQL = _PRICED_CTE + f"""
select pol as cancellation_policy, {_mean('strlen(rules)')} as avg_rule_complexity from pl group by 1
"""

REPORT_POLICY_LOCATION_SQL = _PRICED_CTE + """
select pol as cancellation_policy, neighbourhood_group, count(*) as total_listings from pl group by 1, 2
"""

PRICE_QUARTILES_SQL = _PRICED_CTE + """
select quantile_cont(price_usd, 0.25)::double as p25, quantile_cont(price_usd, 0.5)::double as median,
  quantile_cont(price_usd, 0.75)::double as p75 from pl
"""

MAP_MARKS_BY_YEAR_SQL = _PRICED_CTE + """
select distinct latitude, longitude, cyear as construction_year, price_usd from pl
where latitude is not null and longitude is not null
"""

MAP_MARKS_BY_POLICY_SQL = _PRICED_CTE + """
select distinct latitude, longitude, pol as cancellation_policy, price_usd from pl
where latitude is not null and longitude is not null
"""

CONSTRUCTION_YEAR_BINS_SQL = f"""
with y as (select {L._i('construction_year')} as y from listings_raw),
c as (select y, count(*) as n from y where y is not null group by 1),
b as (select min(y) as lo, max(y) as hi from c)
select y as construction_year,
  (case when hi = lo then 1 else least(floor(10 * (y - lo) / (hi - lo)) + 1, 10) end)::integer as year_bin,
  n as listings
from c, b
"""

MEDIAN_PRICE_DIFFERENCE_SQL = _PRICED_CTE + """
select neighbourhood_group, m as median_price,
  m - lag(m) over (order by neighbourhood_group::blob nulls first) as median_difference
from (select neighbourhood_group, median(price_usd)::double as m from pl group by 1)
"""

MEDIAN_PRICE_PERCENT_RANK_SQL = _PRICED_CTE + """
select neighbourhood_group, m as median_price, percent_rank() over (order by m) as percent_rank
from (select neighbourhood_group, median(price_usd)::double as m from pl group by 1)
"""
