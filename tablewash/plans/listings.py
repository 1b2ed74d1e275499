"""Short-term rental listings: typing and single cleaning steps.

Each ``*_query(spark, tables_dir)`` function reads the staged ``listings_raw``
table (and ``country_codes`` where needed) and returns one cleaning step's
result, keyed by the load-order ``id``. The full ordered job that chains
these steps lives in :mod:`tablewash.plans.listings_job`.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their own names; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.operators import clean, dedup, impute
from tablewash.operators.audit import CleaningRun, logged_result
from tablewash.functions.joins import join_totals
from tablewash.operators.graph import connected_components
from tablewash.session import cut_lineage, run_dir
from tablewash.sources import csv_io
from tablewash.sources.tables import read_table

# Integer columns of the staged listings, narrowed from integer text.
INT_COLUMNS = ("construction_year", "minimum_nights", "number_of_reviews", "review_rate_number",
               "calculated_host_listings_count", "availability_365")

# Output column order of the typed table.
TYPED_COLUMNS = (
    "id", "airbnb_id", "airbnb_name", "hostid", "host_identity_verified", "host_name",
    "neighbourhood_group", "neighbourhood", "geo_lat", "geo_long", "country", "country_code",
    "instant_bookable", "cancellation_policy", "room_type", "construction_year", "price_usd",
    "service_fee_usd", "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month",
    "review_rate_number", "calculated_host_listings_count", "availability_365", "house_rules", "license",
)

# Defaults for missing listing attributes.
LISTING_DEFAULTS = {
    "host_identity_verified": "unconfirmed",
    "host_name": "ANONYMOUS",
    "airbnb_name": "UNKNOWN",
    "instant_bookable": "FALSE",
    "cancellation_policy": "moderate",
    "house_rules": "Standard rules apply",
}
# Spreadsheet error tokens that stand for a missing house rule.
ERROR_TOKENS = ("#NAME?",)
# Known whole-value misspellings of borough names.
BOROUGH_SPELLING = {"northgat": "Northgate", "riversid": "Riverside"}
# Year after which review dates are moved into it.
REVIEW_YEAR_CAP = 2022
# Ratio of price to service fee used to fill one from the other.
PRICE_FEE_RATIO = 5


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the staged listings table."""
    return read_table(spark, tables_dir, "listings_raw")


def coordinate(c: str) -> Column:
    """A coordinate as an exact decimal, so means do not depend on summation order."""
    return T.parse_decimal(c, 20, 10)


def typed(df: DataFrame) -> DataFrame:
    """Narrow the staged text columns to their final types; junk becomes NULL."""
    conv = {c: T.parse_int(c) for c in INT_COLUMNS}
    conv.update({
        "price_usd": T.parse_money("price"),
        "service_fee_usd": T.parse_money("service_fee"),
        "geo_lat": F.round(coordinate("geo_lat"), 6).cast("double"),
        "geo_long": F.round(coordinate("geo_long"), 6).cast("double"),
        "reviews_per_month": F.round(T.parse_decimal("reviews_per_month"), 2).cast("double"),
        "instant_bookable": F.when(F.lower("instant_bookable") == "true", True)
                             .when(F.lower("instant_bookable") == "false", False),
        "last_review": T.parse_mdy_date("last_review"),
    })
    return df.withColumns(conv).select(*TYPED_COLUMNS)


def typed_listings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged listings with every column at its final type."""
    return typed(listings(spark, tables_dir))


def null_blank_ids_license_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First step: zero ids become NULL; the licence loses control characters."""
    df = listings(spark, tables_dir).select("id", "airbnb_id", "hostid", "license")
    df = clean.null_sentinels(df, ["airbnb_id", "hostid"], 0)
    return clean.strip_nonprintable(df, ["license"])


def dedup_listing_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated listing keys, keeping the first-loaded row per key; the
    removed row count goes to the audit log."""
    df = listings(spark, tables_dir).select("id", "airbnb_id")
    run = CleaningRun(clean.null_sentinels(df, ["airbnb_id"], 0))
    run.delete("deduplicate listing key", lambda d: dedup.dedup_by_key(d, "airbnb_id", "id"),
               "lowest id kept per airbnb_id; NULL keys kept", reads_twice=True)
    return logged_result(run, "dedup_listing_key")


def fill_listing_defaults_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing attributes and spreadsheet errors become the fixed defaults."""
    cols = list(LISTING_DEFAULTS)
    df = listings(spark, tables_dir).select("id", *cols)
    df = clean.null_blanks(df, cols)
    df = clean.replace_error_tokens(df, "house_rules", ERROR_TOKENS, LISTING_DEFAULTS["house_rules"])
    return clean.fill_constants(df, LISTING_DEFAULTS)


def recode_borough_spelling_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known misspellings of borough names, matched ignoring case and accents."""
    df = listings(spark, tables_dir).select("id", "neighbourhood_group")
    return clean.recode_values(df, "neighbourhood_group", BOROUGH_SPELLING, insensitive=True)


def fill_borough_from_neighbourhood_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A missing borough becomes the one most often seen with the neighbourhood."""
    df = listings(spark, tables_dir).select("id", "neighbourhood", "neighbourhood_group")
    return impute.fill_from_lookup(df, "neighbourhood", "neighbourhood_group")


def fill_country_code_pair_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country from code and code from country, through the code lookup."""
    df = listings(spark, tables_dir).select("id", "country", "country_code")
    ref = read_table(spark, tables_dir, "country_codes")
    return impute.fill_code_pair(df, ref, "country", "country_code")


def delete_unlocated_unconfirmed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop unconfirmed hosts' listings that lack a coordinate; the removed row
    count goes to the audit log."""
    df = listings(spark, tables_dir).select("id", "host_identity_verified", "geo_lat", "geo_long")
    df = clean.null_blanks(df, ["host_identity_verified", "geo_lat", "geo_long"])
    df = clean.fill_constants(df, {"host_identity_verified": "unconfirmed"})
    cond = (F.col("host_identity_verified") == "unconfirmed") & (
        F.col("geo_lat").isNull() | F.col("geo_long").isNull())
    run = CleaningRun(df)
    run.delete("delete unconfirmed rows lacking a coordinate", lambda d: clean.delete_where(d, cond))
    return logged_result(run, "delete_unlocated_unconfirmed").select("id")


def centroids(df: DataFrame) -> DataFrame:
    """Mean coordinates and count per (neighbourhood, country, country_code)."""
    return impute.group_centroids(df, ["neighbourhood", "country", "country_code"],
                                  coordinate("geo_lat"), coordinate("geo_long"), "neighbourhood")


def neighbourhood_centroids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean coordinates and listing count per neighbourhood, country and code."""
    return centroids(listings(spark, tables_dir))


def fill_nearest_neighbourhood_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located listings without a neighbourhood take the best-scoring centroid's labels."""
    df = listings(spark, tables_dir).select("id", "neighbourhood", "country", "country_code",
                                            "geo_lat", "geo_long")
    out = impute.fill_nearest_centroid(df, centroids(df), "neighbourhood", ["country", "country_code"],
                                       coordinate("geo_lat"), coordinate("geo_long"))
    return out.select("id", "neighbourhood", "country", "country_code")


def fill_country_from_borough_mode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing country and code from the borough's most frequent complete pair."""
    df = listings(spark, tables_dir).select("id", "neighbourhood_group", "country", "country_code")
    return impute.fill_group_mode(df, "neighbourhood_group", ["country", "country_code"]).select(
        "id", "country", "country_code")


def fill_coordinates_from_mean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing coordinates from the neighbourhood's mean coordinates."""
    df = listings(spark, tables_dir).select("id", "neighbourhood", "geo_lat", "geo_long")
    out = impute.fill_group_mean(df, "neighbourhood", {"geo_lat": coordinate("geo_lat"),
                                                       "geo_long": coordinate("geo_long")})
    return out.select("id", "geo_lat", "geo_long")


def stay_limits(df: DataFrame) -> DataFrame:
    """Minimum stay default 1, negatives to 1; availability default 0, held in 0..365."""
    df = df.withColumns({"minimum_nights": T.parse_int("minimum_nights"),
                         "availability_365": T.parse_int("availability_365")})
    df = clean.fill_constants(df, {"minimum_nights": 1, "availability_365": 0})
    df = clean.replace_below(df, "minimum_nights", 0, 1)
    return clean.clamp_range(df, "availability_365", 0, 365)


def stay_limits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum stay and yearly availability with defaults and limits applied."""
    df = listings(spark, tables_dir).select("id", "minimum_nights", "availability_365")
    return stay_limits(df)


def fill_year_from_median_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A missing construction year from the neighbourhood's median, rounded half to even."""
    df = listings(spark, tables_dir).select("id", "neighbourhood", "construction_year")
    df = df.withColumn("construction_year", T.parse_int("construction_year"))
    return impute.fill_group_median(df, "neighbourhood", "construction_year").select("id", "construction_year")


def money(df: DataFrame) -> DataFrame:
    """Price and fee text to whole dollars, each filled from the other at 5 to 1."""
    df = clean.parse_currency(df, {"price": "price_usd", "service_fee": "service_fee_usd"})
    return clean.fill_by_ratio(df, "price_usd", "service_fee_usd", PRICE_FEE_RATIO)


def parse_listing_money_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and service fee in whole dollars, each filled from the other at 5 to 1."""
    df = listings(spark, tables_dir).select("id", "price", "service_fee")
    return money(df).select("id", "price_usd", "service_fee_usd")


def reviews_fill(df: DataFrame) -> DataFrame:
    """Missing review count to 0; missing monthly rate to 0.0 only without reviews."""
    df = df.withColumns({
        "number_of_reviews": F.coalesce(T.parse_int("number_of_reviews"), F.lit(0)),
        "reviews_per_month": F.round(T.parse_decimal("reviews_per_month"), 2).cast("double"),
    })
    return clean.fill_when(df, "reviews_per_month", 0.0, F.col("number_of_reviews") == 0)


def reviews_fill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count defaulted to 0; monthly rate 0 only where there are no reviews."""
    df = listings(spark, tables_dir).select("id", "number_of_reviews", "reviews_per_month")
    return reviews_fill(df)


def composite_keys() -> dict[str, Column]:
    """Near-duplicate key: name and host name ignoring case and accents, coordinates
    on a 4-place grid (half to even), and whole-dollar price."""
    return {
        "__k_name": T.fold("airbnb_name"),
        "__k_host": T.fold("host_name"),
        "__k_lat": F.bround(coordinate("geo_lat"), 4),
        "__k_long": F.bround(coordinate("geo_long"), 4),
        "__k_price": T.parse_money("price"),
    }


def dedup_composite_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the first-loaded row of each group; the
    removed row count goes to the audit log."""
    df = listings(spark, tables_dir).select("id", "airbnb_name", "host_name", "geo_lat", "geo_long", "price")
    run = CleaningRun(df)
    run.delete("composite deduplication", lambda d: dedup.dedup_composite(d, composite_keys(), "id"),
               "name, host, 4-place coordinates and price", reads_twice=True)
    return logged_result(run, "dedup_composite").select("id")


def composite_duplicate_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicates composite deduplication would remove, with their rank."""
    df = listings(spark, tables_dir).select("id", "airbnb_name", "host_name", "geo_lat", "geo_long", "price")
    return dedup.composite_duplicate_rows(df, composite_keys(), "id").select("id", "dup_rank")


# Listings whose coordinates differ by at most this many degrees (about 11 metres) may be the same place.
NEAR_DEGREES = "0.0001"


def near_places(places: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between ids of equal ``key`` with ``lat`` and ``long`` each at most ``NEAR_DEGREES`` apart.

    Places lie in cells as wide as that distance, so all places of a cell are
    linked: each gets one link, to the lowest id there. Only places in touching
    cells are compared with each other.
    """
    width = F.lit(NEAR_DEGREES).cast("decimal(10,4)")
    celled = places.withColumns({"x": F.floor(F.col("lat") / width), "y": F.floor(F.col("long") / width)})
    lowest = celled.groupBy("key", "x", "y").agg(F.min("id").alias("b"))
    within = join_totals(celled, lowest, ["key", "x", "y"]).select(F.col("id").alias("a"), "b")
    # Half of the touching cells suffice, since each pair of cells is met from one side.
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))])
    moved = celled.select("key", "id", "lat", "long", "x", "y", F.inline(steps)).select(
        "key", (F.col("x") + F.col("i")).alias("x"), (F.col("y") + F.col("j")).alias("y"),
        F.col("id").alias("a"), F.col("lat").alias("lat_a"), F.col("long").alias("long_a"))
    near = (F.abs(F.col("lat") - F.col("lat_a")) <= width) & (F.abs(F.col("long") - F.col("long_a")) <= width)
    across = moved.join(celled, ["key", "x", "y"]).where(near).select("a", F.col("id").alias("b"))
    return within.unionByName(across)


def duplicate_clusters(df: DataFrame) -> DataFrame:
    """Listings linked, directly or through others, by equal names and price and near coordinates.

    Names compare without case and outer spaces. Returns ``id``, ``cluster_id``
    (the lowest id in the cluster) and ``cluster_size`` for clusters of two or
    more. Listings equal in all of these are first taken together, so that a
    large group of copies is one place. Only places that share names and price
    with another place are compared.
    """
    key = F.struct(F.lower(F.trim("airbnb_name")).alias("name"), F.lower(F.trim("host_name")).alias("host"), "price_usd")
    full = money(df.select("id", "airbnb_name", "host_name", "price", "service_fee", coordinate("geo_lat").alias("lat"),
                           coordinate("geo_long").alias("long"))).dropna().select("id", key.alias("key"), "lat", "long")
    full = cut_lineage(full, "located_listings")  # read twice, and slow to parse
    places = cut_lineage(full.groupBy("key", "lat", "long").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "places")
    # From here on, a key's lowest id and its hash stand for the names and price.
    shared = places.groupBy("key").agg(F.count("*").alias("places"), F.struct(F.min("id"), F.xxhash64("key")).alias("short")).where("places > 1")
    comparable = join_totals(places, shared, ["key"]).select(F.col("short").alias("key"), "id", "lat", "long")
    component = connected_components(near_places(comparable))
    clusters = places.join(component.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "cluster_id", F.coalesce("component", "id"))
    sizes = clusters.groupBy("cluster_id").agg(F.sum("copies").alias("cluster_size")).where("cluster_size > 1")
    known = join_totals(clusters, sizes, ["cluster_id"]).select("key", "lat", "long", "cluster_id", "cluster_size")
    return join_totals(full, known, ["key", "lat", "long"]).select("id", "cluster_id", "cluster_size")


def listing_duplicate_clusters_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-copy listings, found on either side of a coordinate rounding line, too."""
    return duplicate_clusters(listings(spark, tables_dir))


def priced_export(df: DataFrame) -> DataFrame:
    """Typed listings with a price or fee, names and rules safe for CSV, review years capped, without the licence."""
    df = clean.fill_by_ratio(typed(df), "price_usd", "service_fee_usd", PRICE_FEE_RATIO)
    df = clean.sanitize_text(clean.drop_incomplete(df, ["price_usd", "service_fee_usd"]), ["airbnb_name", "house_rules"])
    return clean.cap_year(df, "last_review", REVIEW_YEAR_CAP).select(*[c for c in TYPED_COLUMNS if c != "license"])


def read_listings_export_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export priced listings as CSV, read the export back with declared types and store what was read."""
    out, rows = run_dir(spark, "listings_export"), priced_export(listings(spark, tables_dir))
    csv_io.write_csv(rows, f"{out}/csv")
    csv_io.write_extract(csv_io.read_typed_csv(spark, f"{out}/csv", rows.schema), f"{out}/extract")
    return spark.read.parquet(f"{out}/extract")


def recount_host_listings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stale per-host listing count with the true count."""
    df = listings(spark, tables_dir).select("id", "hostid", "calculated_host_listings_count")
    df = clean.null_sentinels(df, ["hostid"], 0)
    df = df.withColumn("calculated_host_listings_count",
                       T.parse_long("calculated_host_listings_count"))
    return impute.recount_by_key(df, "hostid", "calculated_host_listings_count")


def review_date_fixes(df: DataFrame) -> DataFrame:
    """Side table of (id, original text, corrected date) for month/day/year text."""
    return impute.fix_table(df, "id", "last_review", F.col("last_review").rlike(T.MDY_PATTERN),
                            F.try_to_date("last_review", "M/d/yyyy"))


def parse_review_dates(df: DataFrame) -> DataFrame:
    """Merge corrected dates back by id, overwriting even with NULL; the rest is NULL."""
    fixes = review_date_fixes(df)
    staged = df.withColumn("last_review", F.lit(None).cast("date"))
    return impute.apply_corrections(staged, fixes, "id", "last_review", "corrected_date")


def parse_review_dates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last review dates parsed from month/day/year text through a side table merged by id."""
    df = listings(spark, tables_dir).select("id", "last_review")
    return parse_review_dates(df)


def cap_review_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review dates after 2022 move into 2022, keeping month and day."""
    df = listings(spark, tables_dir).select("id", "last_review")
    df = clean.parse_dates(df, "last_review")
    return clean.cap_year(df, "last_review", REVIEW_YEAR_CAP)


def sanitize_export_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing names and house rules made safe for a comma-separated export."""
    df = listings(spark, tables_dir).select("id", "airbnb_name", "house_rules")
    return clean.sanitize_text(df, ["airbnb_name", "house_rules"])


def pair_frequencies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per (neighbourhood, borough) with a borough: the borough lookup."""
    df = listings(spark, tables_dir)
    return impute.pair_frequencies(df, "neighbourhood", "neighbourhood_group")


def neighbourhood_borough_conflicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhoods recorded under more than one borough, in both orders."""
    df = listings(spark, tables_dir).filter(F.col("neighbourhood").isNotNull())
    pairs = impute.pair_frequencies(df, "neighbourhood", "neighbourhood_group")
    return dedup.dependency_conflicts(pairs, "neighbourhood", "neighbourhood_group").select(
        "neighbourhood", "borough_a", "count_a", "borough_b", "count_b")


def duplicate_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing keys occurring more than once, with their counts."""
    return dedup.duplicate_keys(listings(spark, tables_dir).select("airbnb_id"), "airbnb_id", "key_count")


def duplicate_key_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing row whose non-NULL key repeats, with how often the key occurs."""
    df = clean.null_sentinels(listings(spark, tables_dir).select("id", "airbnb_id"), ["airbnb_id"], 0)
    return dedup.duplicate_key_rows(df, "airbnb_id", "dup_count").select("id", "airbnb_id", "dup_count")


def fingerprint_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings repeating an earlier listing's name-and-host fingerprint, with their rank."""
    df = listings(spark, tables_dir).select("id", "airbnb_name", "host_name")
    return dedup.fingerprint_duplicates(df, ["airbnb_name", "host_name"], "id").select(
        "id", "fingerprint", "dup_rank")


def listing_subgroup_filter_query(spark: SparkSession, tables_dir: str,
                                  room_type: str = "Private room",
                                  borough: str = "Riverside") -> DataFrame:
    """A subgroup chosen by a predicate on exact text; NULL never matches."""
    df = listings(spark, tables_dir).select("id", "room_type", "neighbourhood_group")
    return clean.filter_slice(df, (F.col("room_type") == room_type) & (F.col("neighbourhood_group") == borough))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

_INT = "case when regexp_matches(trim({c}), '^[+-]?[0-9]+$') then try_cast(trim({c}) as integer) end"
_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_DECV = "case when regexp_matches(trim({c}), " + _DEC + ") then try_cast(trim({c}) as decimal(20,10)) end"
_MONEY = ("try_cast(round(case when regexp_matches(regexp_replace({c}, '[$, ]', '', 'g'), " + _DEC +
          ") then try_cast(regexp_replace({c}, '[$, ]', '', 'g') as decimal(38,6)) end) as integer)")
_MDY = ("case when regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        "then try_strptime({c}, '%m/%d/%Y')::date end")


def _exact_mean6(c: str) -> str:
    """Mean of a decimal(20,10) column rounded half away from zero to 6 places, exactly."""
    total = f"sum(({c} * 10000000000)::hugeint)"
    return (f"(sign({total}) * ((2 * abs({total}) + count(*) * 10000) // (2 * count(*) * 10000)))::double"
            " / 1000000")


def _i(c: str) -> str:
    return _INT.format(c=c)


def _m(c: str) -> str:
    return _MONEY.format(c=c)


def _d(c: str) -> str:
    return _DECV.format(c=c)


TYPED_LISTINGS_SQL = f"""
select id, airbnb_id, airbnb_name, hostid, host_identity_verified, host_name,
  neighbourhood_group, neighbourhood,
  round({_d('geo_lat')}, 6)::double as geo_lat, round({_d('geo_long')}, 6)::double as geo_long,
  country, country_code,
  case when lower(instant_bookable) = 'true' then true when lower(instant_bookable) = 'false' then false end
    as instant_bookable,
  cancellation_policy, room_type, {_i('construction_year')} as construction_year,
  {_m('price')} as price_usd, {_m('service_fee')} as service_fee_usd,
  {_i('minimum_nights')} as minimum_nights, {_i('number_of_reviews')} as number_of_reviews,
  {_MDY.format(c='last_review')} as last_review,
  round({_d('reviews_per_month')}, 2)::double as reviews_per_month,
  {_i('review_rate_number')} as review_rate_number,
  {_i('calculated_host_listings_count')} as calculated_host_listings_count,
  {_i('availability_365')} as availability_365, house_rules, license
from listings_raw
"""

NULL_BLANK_IDS_LICENSE_SQL = r"""
select id, nullif(airbnb_id, 0) as airbnb_id, nullif(hostid, 0) as hostid,
  nullif(regexp_replace(license, '[\p{Cc}\p{Cf}]', '', 'g'), '') as license
from listings_raw
"""

DEDUP_LISTING_KEY_SQL = """
with k as (select id, nullif(airbnb_id, 0) as airbnb_id from listings_raw)
select id, airbnb_id from k
where airbnb_id is null or id = (select min(id) from k k2 where k2.airbnb_id = k.airbnb_id)
"""

FILL_LISTING_DEFAULTS_SQL = """
select id,
  coalesce(nullif(host_identity_verified, ''), 'unconfirmed') as host_identity_verified,
  coalesce(nullif(host_name, ''), 'ANONYMOUS') as host_name,
  coalesce(nullif(airbnb_name, ''), 'UNKNOWN') as airbnb_name,
  coalesce(nullif(instant_bookable, ''), 'FALSE') as instant_bookable,
  coalesce(nullif(cancellation_policy, ''), 'moderate') as cancellation_policy,
  case when house_rules is null or house_rules = '' or lower(house_rules) = lower('#NAME?')
       then 'Standard rules apply' else house_rules end as house_rules
from listings_raw
"""

RECODE_BOROUGH_SPELLING_SQL = """
select id,
  case when strip_accents(lower(neighbourhood_group)) = 'northgat' then 'Northgate'
       when strip_accents(lower(neighbourhood_group)) = 'riversid' then 'Riverside'
       else neighbourhood_group end as neighbourhood_group
from listings_raw
"""

FILL_BOROUGH_FROM_NEIGHBOURHOOD_SQL = """
with p as (
  select neighbourhood, neighbourhood_group, count(*) as n from listings_raw
  where neighbourhood is not null and neighbourhood_group is not null group by 1, 2),
best as (
  select neighbourhood, neighbourhood_group as fill from (
    select *, row_number() over (partition by neighbourhood order by n desc, neighbourhood_group::blob) as r
    from p) where r = 1)
select l.id, l.neighbourhood, coalesce(l.neighbourhood_group, b.fill) as neighbourhood_group
from listings_raw l left join best b on l.neighbourhood = b.neighbourhood
"""

FILL_COUNTRY_CODE_PAIR_SQL = """
select l.id, coalesce(l.country, a.country) as country, coalesce(l.country_code, b.country_code) as country_code
from listings_raw l
left join country_codes a on l.country_code = a.country_code
left join country_codes b on l.country = b.country
"""

DELETE_UNLOCATED_UNCONFIRMED_SQL = """
select id from listings_raw
where not (coalesce(nullif(host_identity_verified, ''), 'unconfirmed') = 'unconfirmed'
           and (nullif(geo_lat, '') is null or nullif(geo_long, '') is null))
"""

NEIGHBOURHOOD_CENTROIDS_SQL = f"""
select neighbourhood, country, country_code, avg(lat)::double as avg_lat, avg(lon)::double as avg_long,
  count(*) as listings_count
from (select neighbourhood, country, country_code, {_d('geo_lat')} as lat, {_d('geo_long')} as lon
      from listings_raw) t
where neighbourhood is not null and lat is not null and lon is not null
group by 1, 2, 3
"""

FILL_NEAREST_NEIGHBOURHOOD_SQL = f"""
with t as (select id, neighbourhood, country, country_code, {_d('geo_lat')} as lat, {_d('geo_long')} as lon
           from listings_raw),
c as (select neighbourhood, country, country_code, avg(lat)::double as mlat, avg(lon)::double as mlon,
        count(*) as n from t where neighbourhood is not null and lat is not null and lon is not null
      group by 1, 2, 3),
s as (select t.id, c.neighbourhood, c.country, c.country_code,
        row_number() over (partition by t.id order by
          ((t.lat::double - c.mlat) ^ 2 + (t.lon::double - c.mlon) ^ 2) / ln(c.n + 1),
          c.neighbourhood nulls first, c.country nulls first, c.country_code nulls first) as r
      from t, c where t.neighbourhood is null and t.lat is not null and t.lon is not null)
select t.id,
  case when s.id is not null then s.neighbourhood else t.neighbourhood end as neighbourhood,
  case when s.id is not null then s.country else t.country end as country,
  case when s.id is not null then s.country_code else t.country_code end as country_code
from t left join s on t.id = s.id and s.r = 1
"""

FILL_COUNTRY_FROM_BOROUGH_MODE_SQL = """
with p as (
  select neighbourhood_group, country, country_code, count(*) as n from listings_raw
  where neighbourhood_group is not null and country is not null and country_code is not null
  group by 1, 2, 3),
best as (
  select * from (select *, row_number() over (partition by neighbourhood_group
      order by n desc, country::blob, country_code::blob) as r from p) where r = 1)
select l.id, coalesce(l.country, b.country) as country, coalesce(l.country_code, b.country_code) as country_code
from listings_raw l left join best b on l.neighbourhood_group = b.neighbourhood_group
"""

FILL_COORDINATES_FROM_MEAN_SQL = f"""
with t as (select id, neighbourhood, {_d('geo_lat')} as lat, {_d('geo_long')} as lon from listings_raw),
m as (select neighbourhood, {_exact_mean6('lat')} as mlat, {_exact_mean6('lon')} as mlon from t
      where neighbourhood is not null and lat is not null and lon is not null group by 1)
select t.id, coalesce(round(t.lat, 6)::double, m.mlat) as geo_lat,
  coalesce(round(t.lon, 6)::double, m.mlon) as geo_long
from t left join m on t.neighbourhood = m.neighbourhood
"""

STAY_LIMITS_SQL = f"""
with t as (select id, {_i('minimum_nights')} as mn, {_i('availability_365')} as av from listings_raw)
select id, case when mn is null or mn < 0 then 1 else mn end as minimum_nights,
  case when av is null or av < 0 then 0 when av > 365 then 365 else av end as availability_365
from t
"""

FILL_YEAR_FROM_MEDIAN_SQL = f"""
with t as (select id, neighbourhood, {_i('construction_year')} as y from listings_raw),
m as (select neighbourhood, median(y) as med from t where neighbourhood is not null and y is not null group by 1)
select t.id, coalesce(t.y, round_even(m.med, 0)::integer) as construction_year
from t left join m on t.neighbourhood = m.neighbourhood
"""

PARSE_LISTING_MONEY_SQL = f"""
with t as (select id, {_m('price')} as p, {_m('service_fee')} as f from listings_raw)
select id, coalesce(p, try_cast(f * 5 as integer)) as price_usd,
  coalesce(f, try_cast(round(p::decimal(20,0) / 5, 0) as integer)) as service_fee_usd
from t
"""

REVIEWS_FILL_SQL = f"""
with t as (select id, coalesce({_i('number_of_reviews')}, 0) as n,
             round({_d('reviews_per_month')}, 2)::double as r from listings_raw)
select id, n as number_of_reviews, case when r is null and n = 0 then 0.0 else r end as reviews_per_month
from t
"""

_COMPOSITE_KEYS = f"""
  strip_accents(lower(airbnb_name)) as k1, strip_accents(lower(host_name)) as k2,
  round_even({_d('geo_lat')}, 4) as k3, round_even({_d('geo_long')}, 4) as k4, {_m('price')} as k5
"""

DEDUP_COMPOSITE_SQL = f"""
select min(id) as id from (select id, {_COMPOSITE_KEYS} from listings_raw) t group by k1, k2, k3, k4, k5
"""

COMPOSITE_DUPLICATE_ROWS_SQL = f"""
select id, dup_rank from (
  select id, row_number() over (partition by k1, k2, k3, k4, k5 order by id)::integer as dup_rank
  from (select id, {_COMPOSITE_KEYS} from listings_raw) t) where dup_rank > 1
"""

RECOUNT_HOST_LISTINGS_SQL = """
with t as (select id, nullif(hostid, 0) as hostid,
  case when regexp_matches(trim(calculated_host_listings_count), '^[+-]?[0-9]+$')
       then try_cast(trim(calculated_host_listings_count) as bigint) end as old from listings_raw),
c as (select hostid, count(*) as n from t where hostid is not null group by 1)
select t.id, t.hostid, case when t.hostid is null then t.old else c.n end as calculated_host_listings_count
from t left join c on t.hostid = c.hostid
"""

PARSE_REVIEW_DATES_SQL = f"select id, {_MDY.format(c='last_review')} as last_review from listings_raw"

CAP_REVIEW_YEAR_SQL = f"""
with t as (select id, {_MDY.format(c='last_review')} as d from listings_raw)
select id, case when year(d) > 2022 then (d + to_months((2022 - year(d)) * 12))::date else d end as last_review
from t
"""

SANITIZE_EXPORT_TEXT_SQL = """
select id, translate(airbnb_name, '",' || chr(9) || chr(10), '''.  ') as airbnb_name,
  translate(house_rules, '",' || chr(9) || chr(10), '''.  ') as house_rules
from listings_raw
"""

PAIR_FREQUENCIES_SQL = """
select neighbourhood, neighbourhood_group, count(*) as pair_count from listings_raw
where neighbourhood_group is not null group by 1, 2
"""

NEIGHBOURHOOD_BOROUGH_CONFLICTS_SQL = """
with p as (select neighbourhood, neighbourhood_group, count(*) as n from listings_raw
           where neighbourhood is not null and neighbourhood_group is not null group by 1, 2)
select a.neighbourhood, a.neighbourhood_group as borough_a, a.n as count_a,
  b.neighbourhood_group as borough_b, b.n as count_b
from p a join p b on a.neighbourhood = b.neighbourhood and a.neighbourhood_group <> b.neighbourhood_group
"""

DUPLICATE_KEYS_SQL = """
select airbnb_id, count(*) as key_count from listings_raw group by 1 having count(*) > 1
"""

DUPLICATE_KEY_ROWS_SQL = """
with t as (select id, nullif(airbnb_id, 0) as airbnb_id from listings_raw),
c as (select airbnb_id, count(*) as dup_count from t where airbnb_id is not null group by 1 having count(*) > 1)
select t.id, t.airbnb_id, c.dup_count from t join c on t.airbnb_id = c.airbnb_id
"""

FINGERPRINT_DUPLICATES_SQL = """
select id, fingerprint, dup_rank from (
  select id, fingerprint, row_number() over (partition by fingerprint order by id)::integer as dup_rank
  from (select id, md5(airbnb_name || host_name) as fingerprint from listings_raw) t
  where fingerprint is not null) where dup_rank > 1
"""

LISTING_SUBGROUP_FILTER_SQL = """
select id, room_type, neighbourhood_group from listings_raw
where room_type = 'Private room' and neighbourhood_group = 'Riverside'
"""
