"""App store listings snapshot: column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.functions.joins import join_totals
from tablewash.functions.scan import quantiles
from tablewash.functions.times import parse_iso_ntz
from tablewash.operators import profile
from tablewash.operators.cut_points import cut_points
from tablewash.sources.tables import read_table

# Categorical columns whose most frequent values are reported.
TOP_VALUE_COLUMNS = ("Category", "Content_Rating", "Currency", "Minimum_Android", "Free")
# Numeric columns whose extremes expose outliers.
EXTREME_COLUMNS = ("Price", "Rating_Count", "Maximum_Installs")


def apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the staged app-store table."""
    return read_table(spark, tables_dir, "apps")


# App size text: a number and a unit letter (k, M or G), e.g. 19.5M or 512k.
SIZE_PATTERN = r"^([0-9]+(?:\.[0-9]+)?)([kKmMgG])\z"
# Release and update dates as written by the store, e.g. Feb 26, 2020.
STORE_DATE_PATTERN = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}\z"
# Currency code the store uses for an unknown currency.
UNKNOWN_CURRENCY = "XXX"
FLAG_COLUMNS = ("Free", "Ad_Supported", "In_App_Purchases", "Editors_Choice")


def size_mb(c: str | Column) -> Column:
    """Size text in megabytes: k is 1/1024 MB, G is 1024 MB; other text is NULL."""
    s = F.col(c) if isinstance(c, str) else c
    num = F.regexp_extract(s, SIZE_PATTERN, 1).try_cast("double")
    unit = F.upper(F.regexp_extract(s, SIZE_PATTERN, 2))
    scale = F.when(unit == "K", 1.0 / 1024).when(unit == "M", 1.0).when(unit == "G", 1024.0)
    return F.when(s.rlike(SIZE_PATTERN), num * scale)


def store_date(c: str) -> Column:
    """Store dates such as 'Feb 26, 2020' that are real dates; other text is NULL."""
    return F.when(F.col(c).rlike(STORE_DATE_PATTERN), F.try_to_date(F.col(c), "MMM d, yyyy"))


def installs(c: str) -> Column:
    """Install-band text such as ``10,000+`` to its lower bound."""
    return T.parse_long(F.regexp_replace(F.col(c), r"[,+]", ""))


def typed_apps(df: DataFrame) -> DataFrame:
    """The app snapshot with numbers, flags, sizes, dates and times typed."""
    flags = {c: F.when(F.lower(c) == "true", True).when(F.lower(c) == "false", False) for c in FLAG_COLUMNS}
    conv = {
        "Rating": T.parse_double("Rating"), "Rating_Count": T.parse_long("Rating_Count"),
        "Installs": installs("Installs"), "Minimum_Installs": T.parse_long("Minimum_Installs"),
        "Maximum_Installs": T.parse_long("Maximum_Installs"), "Price": T.parse_double("Price"),
        "Currency": F.when(F.col("Currency") != UNKNOWN_CURRENCY, F.col("Currency")),
        "Size": size_mb("Size"), "Released": store_date("Released"), "Last_Updated": store_date("Last_Updated"),
        "Scraped_Time": parse_iso_ntz("Scraped_Time"), **flags,
    }
    return df.withColumns(conv).withColumnRenamed("Size", "Size_MB")


def typed_apps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app-store snapshot with numbers, flags, sizes in MB, dates and scrape times typed."""
    return typed_apps(apps(spark, tables_dir))


def latest_app_snapshot(df: DataFrame) -> DataFrame:
    """One row per App_Id: the latest scrape (highest id on equal times); rows
    without an App_Id are kept. Winners come from a partial aggregate and an id
    semi-join, so a much re-scraped app never lands in one task."""
    t = parse_iso_ntz("Scraped_Time")
    order = F.struct(t.isNotNull().alias("has"), t.alias("t"), F.col("id").alias("id"))
    keyed = df.filter(F.col("App_Id").isNotNull())
    winners = keyed.groupBy("App_Id").agg(F.max_by("id", order).alias("id")).select("id")
    return df.filter(F.col("App_Id").isNull()).unionByName(df.join(winners, "id", "left_semi"))


def latest_app_snapshot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per app: its latest scrape, rows without an App_Id kept."""
    return typed_apps(latest_app_snapshot(apps(spark, tables_dir)))


def category_report(df: DataFrame) -> DataFrame:
    """Per app category: apps, advertising and purchase shares, mean rating and quartiles of installs, each app once."""
    latest = latest_app_snapshot(df.select("id", "App_Id", "Scraped_Time", "Category", "Ad_Supported", "In_App_Purchases",
                                           "Rating", "Maximum_Installs")).withColumnRenamed("Category", "category")
    flag = {c: F.when(F.lower(c) == "true", 1.0).when(F.lower(c) == "false", 0.0) for c in ("Ad_Supported", "In_App_Purchases")}
    figures = latest.groupBy("category").agg(
        F.count("*").alias("apps"), F.avg(flag["Ad_Supported"]).alias("ad_supported_share"),
        F.avg(flag["In_App_Purchases"]).alias("in_app_purchases_share"), F.avg(T.parse_double("Rating")).alias("mean_rating"))
    spread = quantiles(latest.select("category", T.parse_double("Maximum_Installs").alias("installs")), ["category"], "installs",
                       {"installs_q1": 0.25, "installs_median": 0.5, "installs_q3": 0.75})
    return join_totals(figures, spread, ["category"], "left")


def app_category_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App categories compared on advertising, purchases, ratings and the spread of installs."""
    return category_report(apps(spark, tables_dir))


def profile_info_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, stored type and non-NULL count of every app column."""
    return profile.profile_info(apps(spark, tables_dir))


def profile_top_values_query(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most frequent values of the app table's categorical columns."""
    return profile.profile_top_values(apps(spark, tables_dir), TOP_VALUE_COLUMNS, k)


def profile_extremes_query(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The smallest and largest distinct values of the app table's numeric columns."""
    return profile.profile_extremes(apps(spark, tables_dir), EXTREME_COLUMNS, k)


def profile_types_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns whose values fit a narrower type."""
    df = apps(spark, tables_dir)
    return profile.profile_types(df, [c for c in df.columns if c != "id"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PROFILE_TOP_VALUES_SQL = "select column_name, rank, value, value_count from (\n" + "\nunion all\n".join(
    f"select '{c}' as column_name, value, value_count, row_number() over (order by value_count desc, "
    f"value::blob)::integer as rank from (select \"{c}\" as value, count(*) as value_count from apps "
    f"where \"{c}\" is not null group by 1)" for c in TOP_VALUE_COLUMNS) + "\n) where rank <= 5"

PROFILE_EXTREMES_SQL = "select column_name, side, rank, value, value_count from (\n" + "\nunion all\n".join(
    f"select '{c}' as column_name, '{side}' as side, value, value_count, "
    f"row_number() over (order by value {order})::integer as rank from ("
    f"select try_cast(trim(\"{c}\") as double) as value, count(*) as value_count from apps "
    f"where regexp_matches(trim(\"{c}\"), {_DEC}) group by 1)"
    for c in EXTREME_COLUMNS for side, order in (("min", "asc"), ("max", "desc"))) + "\n) where rank <= 5"

TYPED_APPS_SQL = f"""
select id, App_Name, App_Id, Category,
  case when regexp_matches(trim(Rating), {_DEC}) then try_cast(trim(Rating) as double) end as Rating,
  case when regexp_matches(trim(Rating_Count), '^[+-]?[0-9]+$') then try_cast(trim(Rating_Count) as bigint) end
    as Rating_Count,
  case when regexp_matches(trim(regexp_replace(Installs, '[,+]', '', 'g')), '^[+-]?[0-9]+$')
       then try_cast(trim(regexp_replace(Installs, '[,+]', '', 'g')) as bigint) end as Installs,
  case when regexp_matches(trim(Minimum_Installs), '^[+-]?[0-9]+$') then try_cast(trim(Minimum_Installs) as bigint) end
    as Minimum_Installs,
  case when regexp_matches(trim(Maximum_Installs), '^[+-]?[0-9]+$') then try_cast(trim(Maximum_Installs) as bigint) end
    as Maximum_Installs,
  case when lower(Free) = 'true' then true when lower(Free) = 'false' then false end as Free,
  case when regexp_matches(trim(Price), {_DEC}) then try_cast(trim(Price) as double) end as Price,
  case when Currency <> 'XXX' then Currency end as Currency,
  case when regexp_matches(Size, '^[0-9]+(\\.[0-9]+)?[kKmMgG]$') then
    try_cast(regexp_extract(Size, '^([0-9]+(\\.[0-9]+)?)', 1) as double) *
    case upper(right(Size, 1)) when 'K' then 1.0 / 1024 when 'M' then 1.0 else 1024.0 end end as Size_MB,
  Minimum_Android, Developer_Id, Developer_Website, Developer_Email,
  case when regexp_matches(Released, '^[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}$')
       then try_strptime(Released, '%b %d, %Y')::date end as Released,
  case when regexp_matches(Last_Updated, '^[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}$')
       then try_strptime(Last_Updated, '%b %d, %Y')::date end as Last_Updated,
  Content_Rating, Privacy_Policy,
  case when lower(Ad_Supported) = 'true' then true when lower(Ad_Supported) = 'false' then false end
    as Ad_Supported,
  case when lower(In_App_Purchases) = 'true' then true when lower(In_App_Purchases) = 'false' then false end
    as In_App_Purchases,
  case when lower(Editors_Choice) = 'true' then true when lower(Editors_Choice) = 'false' then false end
    as Editors_Choice,
  case when regexp_matches(Scraped_Time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
       then try_strptime(Scraped_Time, '%Y-%m-%d %H:%M:%S') end as Scraped_Time
from apps
"""

LATEST_APP_SNAPSHOT_IDS_SQL = """
select id from apps where App_Id is null
union all
select id from (
  select id, row_number() over (partition by App_Id order by
    try_strptime(Scraped_Time, '%Y-%m-%d %H:%M:%S') desc nulls last, id desc) as r
  from apps where App_Id is not null) where r = 1
"""

LATEST_APP_SNAPSHOT_SQL = (f"select * from ({TYPED_APPS_SQL}) typed where id in ({LATEST_APP_SNAPSHOT_IDS_SQL})")

APP_CATEGORY_REPORT_SQL = f"""
with ranked as (select *, row_number() over (partition by App_Id order by
  try_strptime(Scraped_Time, '%Y-%m-%d %H:%M:%S') desc nulls last, id desc) as r from apps),
once as (select *, case when regexp_matches(trim(Maximum_Installs), {_DEC}) then try_cast(trim(Maximum_Installs) as double) end as i
  from ranked where r = 1 or App_Id is null)
select Category as category, count(*) as apps,
  avg(case lower(Ad_Supported) when 'true' then 1.0 when 'false' then 0.0 end) as ad_supported_share,
  avg(case lower(In_App_Purchases) when 'true' then 1.0 when 'false' then 0.0 end) as in_app_purchases_share,
  avg(case when regexp_matches(trim(Rating), {_DEC}) then try_cast(trim(Rating) as double) end) as mean_rating,
  quantile_cont(i, 0.25) as installs_q1, quantile_cont(i, 0.5) as installs_median, quantile_cont(i, 0.75) as installs_q3
from once group by 1
"""


def ad_support_cut_points_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At which ratings, installs and prices apps with and without advertising part."""
    numbers = {c: T.parse_double(c) for c in ("Rating", "Rating_Count", "Maximum_Installs", "Price")}
    carries = F.when(F.lower("Ad_Supported") == "true", True).when(F.lower("Ad_Supported") == "false", False)
    return cut_points(apps(spark, tables_dir), numbers, carries)
