"""Emergency dispatch calls: parsing, counting and column profiling."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.functions.times import parse_iso_hour_ntz, parse_iso_ntz
from tablewash.operators import dedup, profile
from tablewash.operators.audit import CleaningRun, logged_result
from tablewash.operators.growing import profile_so_far, summarise
from tablewash.session import run_dir
from tablewash.sources.tables import read_table


def calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the staged emergency-calls table."""
    return read_table(spark, tables_dir, "emergency_calls")


def call_category(title: str | Column = "title") -> Column:
    """The title's text before its first ``': '``, or the whole title."""
    t = F.col(title) if isinstance(title, str) else title
    return F.when(F.instr(t, ": ") > 0, F.substring_index(t, ": ", 1)).otherwise(t)


def title_desc_parts() -> dict[str, Column]:
    """Category and reason from the title; the station field from the description."""
    t = F.col("title")
    rest = F.trim(F.substring(t, F.instr(t, ":") + 1, 1 << 30))
    station = F.try_element_at(F.filter(F.split("desc", ";"), lambda f: F.trim(f).startswith("Station ")), F.lit(1))
    return {"category": F.trim(F.substring_index(t, ":", 1)),
            "reason": F.when(F.instr(t, ":") > 0, F.regexp_replace(rest, r" *-\z", "")),
            "station": F.trim(station)}


def call_desc_station_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and reason from each call's title, and the station from its description."""
    return calls(spark, tables_dir).select("id", *[c.alias(n) for n, c in title_desc_parts().items()])


def fill_places_from_desc(df: DataFrame) -> DataFrame:
    """A missing address or township from the first or second field of a description whose third field is a station."""
    fields = F.transform(F.split("desc", ";"), lambda f: F.trim(f))
    whole = F.get(fields, F.lit(2)).startswith("Station ")
    return df.withColumns({c: F.coalesce(F.col(c), F.when(whole, F.nullif(F.get(fields, F.lit(i)), F.lit(""))))
                           for i, c in enumerate(("addr", "twp"))})


def emergency_calls_cleaning_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, type and store the calls, with the rows changed by each step in an audit log beside them."""
    run = CleaningRun(calls(spark, tables_dir))
    run.delete("remove repeated calls", dedup.dedup_rows, "equal in every column but id")
    run.update("fill address and township", fill_places_from_desc, ["addr", "twp"], "from the description")
    run.note("split title and description, type columns", lambda df: df.select(
        "id", parse_iso_ntz("timeStamp").alias("called_at"), *[c.alias(n) for n, c in title_desc_parts().items()],
        "addr", "twp", "zip", T.parse_double("lat").alias("lat"), T.parse_double("lng").alias("lng")))
    return logged_result(run, "emergency_calls")


def call_types_by_township(df: DataFrame) -> DataFrame:
    """Calls per township and category, and how their share there compares with the whole area.

    The result holds every township with every category. Both lists come from
    the grouped counts, never from single calls.
    """
    known = df.where("twp IS NOT NULL AND title IS NOT NULL")
    cells = known.groupBy("twp", F.trim(F.substring_index("title", ":", 1)).alias("category")).agg(F.count("*").alias("calls"))
    towns = cells.groupBy("twp").agg(F.sum("calls").alias("in_town"))
    categories = cells.groupBy("category").agg(F.sum("calls").alias("in_category"))
    every = towns.crossJoin(categories).crossJoin(cells.agg(F.sum("calls").alias("in_all")))
    share, area = F.col("calls") / F.col("in_town"), F.col("in_category") / F.col("in_all")
    return every.join(cells, ["twp", "category"], "left").fillna(0, ["calls"]).select(
        "twp", "category", "calls", share.alias("township_share"), area.alias("area_share"), (share / area).alias("lift"))


def call_types_by_township_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which call categories a township has more or less of than the whole area."""
    return call_types_by_township(calls(spark, tables_dir))


def count_by_place_hour(df: DataFrame) -> DataFrame:
    """Calls per (township, category, hour); rows without a readable time are left out.
    Partial aggregation keeps a hot township to one row per task in the shuffle."""
    keyed = df.select("twp", call_category("title").alias("category"),
                      parse_iso_hour_ntz("timeStamp").alias("hour"))
    return (keyed.filter(F.col("hour").isNotNull())
            .groupBy("twp", "category", "hour").agg(F.count(F.lit(1)).alias("calls")))


def calls_by_place_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per township, call category and clock hour."""
    return count_by_place_hour(calls(spark, tables_dir))


def dedup_repeated_calls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls without rows that repeat another call in every column but id."""
    return dedup.dedup_rows(calls(spark, tables_dir))


def profile_distinct_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct counts of every call column, flagging unique and constant columns."""
    return profile.profile_distinct(calls(spark, tables_dir))


def profile_emergency_calls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The automated per-column profile of the staged calls."""
    return profile.profile_table(calls(spark, tables_dir))


def constant_and_index_columns(df: DataFrame) -> DataFrame:
    """Per column: constant (no NULL, one value) and index (no NULL, integer
    values, none repeated) flags, and whether the column is kept."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs += [F.count(v).alias(f"n_{i}"),
                 F.count_if(v.isNotNull() & ~v.cast("string").rlike(T.INT_PATTERN)).alias(f"b_{i}")]
    counts = df.agg(*aggs).first()
    rows = counts["rows"]
    info = profile.distinct_counts(df, cols)
    base = df.sparkSession.createDataFrame(
        [(c, i + 1, int(counts[f"n_{i}"]), int(counts[f"b_{i}"])) for i, c in enumerate(cols)],
        "column_name string, position int, non_null bigint, not_int bigint")
    full = F.broadcast(base).join(info, ["column_name", "position"], "left").withColumn(
        "distinct_count", F.coalesce(F.col("distinct_count"), F.lit(0)))
    no_null = F.col("non_null") == F.lit(rows)
    is_constant = no_null & (F.col("distinct_count") == 1)
    is_index = no_null & (F.col("not_int") == 0) & (F.col("distinct_count") == F.lit(rows))
    return full.select("column_name", "position", is_constant.alias("is_constant"),
                       is_index.alias("is_index"), (~is_constant & ~is_index).alias("kept"))


def drop_constant_index_columns_query(spark: SparkSession, tables_dir: str,
                                      output_dir: str | None = None) -> DataFrame:
    """Decide which call columns to drop, and write the table without them."""
    df = calls(spark, tables_dir)
    decisions = constant_and_index_columns(df)
    keep = [r["column_name"] for r in decisions.orderBy("position").collect() if r["kept"]]
    out = output_dir or run_dir(spark, "emergency_calls_trimmed")
    df.select(*[F.col(f"`{c}`") for c in keep]).write.mode("errorifexists").parquet(os.path.join(out, "data"))
    return decisions


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CALL_DESC_STATION_SQL = r"""
select id, trim(split_part(title, ':', 1)) as category,
  case when strpos(title, ':') > 0 then regexp_replace(trim(substr(title, strpos(title, ':') + 1)), ' *-$', '')
  end as reason,
  trim(list_filter(string_split("desc", ';'), lambda x: starts_with(trim(x), 'Station '))[1]) as station
from emergency_calls
"""

CALLS_BY_PLACE_HOUR_SQL = """
select twp, category, hour, count(*) as calls from (
  select twp, case when strpos(title, ': ') > 0 then split_part(title, ': ', 1) else title end as category,
    date_trunc('hour', try_strptime("timeStamp", '%Y-%m-%d %H:%M:%S')) as hour
  from emergency_calls
  where regexp_matches("timeStamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'))
where hour is not null group by 1, 2, 3
"""

# Columns of the staged calls, in schema order.
CALL_COLUMNS = ("id", "lat", "lng", "desc", "zip", "title", "timeStamp", "twp", "addr", "e")


def _per_column(template: str) -> str:
    return "\nunion all\n".join(template.format(c=f'"{c}"', name=c, pos=i + 1) for i, c in enumerate(CALL_COLUMNS))


PROFILE_DISTINCT_SQL = ("select column_name, distinct_count, distinct_count = (select count(*) from emergency_calls)"
                        " as is_unique, distinct_count = 1 as is_constant from (\n" + _per_column(
                            "select '{name}' as column_name, count(distinct {c}) as distinct_count "
                            "from emergency_calls") + ")")

DROP_CONSTANT_INDEX_COLUMNS_SQL = (
    "select column_name, position, is_constant, is_index, not is_constant and not is_index as kept from (\n"
    "select column_name, position, nn = n and d = 1 as is_constant, nn = n and bad = 0 and d = n as is_index "
    "from (\n" + _per_column(
        "select '{name}' as column_name, {pos} as position, count(*) as n, count({c}) as nn, "
        "count(distinct {c}) as d, count(*) filter (where {c} is not null and not "
        "regexp_matches({c}::varchar, '^[+-]?[0-9]+$')) as bad from emergency_calls") + "))")

DEDUP_REPEATED_CALLS_SQL = """
select * from emergency_calls where id in (
  select min(id) from emergency_calls group by lat, lng, "desc", zip, title, "timeStamp", twp, addr, e)
"""

EMERGENCY_CALLS_CLEANING_SQL = rf"""
with once as ({DEDUP_REPEATED_CALLS_SQL}),
fields as (select *, list_transform(string_split("desc", ';'), lambda x: trim(x)) as f from once),
places as (select *, coalesce(starts_with(f[3], 'Station '), false) as whole from fields)
select p.id, try_strptime("timeStamp", '%Y-%m-%d %H:%M:%S') as called_at, s.category, s.reason, s.station,
  coalesce(addr, case when whole then nullif(f[1], '') end) as addr,
  coalesce(twp, case when whole then nullif(f[2], '') end) as twp, zip, try_cast(lat as double) as lat, try_cast(lng as double) as lng
from places p join ({CALL_DESC_STATION_SQL}) s using (id)
"""

CALL_TYPES_BY_TOWNSHIP_SQL = """
with k as (select twp, trim(split_part(title, ':', 1)) as category from emergency_calls where twp is not null and title is not null),
t as (select twp, count(*) as n from k group by 1), c as (select category, count(*) as n from k group by 1)
select t.twp, c.category, count(k.twp) as calls, count(k.twp) / t.n as township_share, c.n / (select count(*) from k) as area_share,
  (count(k.twp) / t.n) / (c.n / (select count(*) from k)) as lift
from t cross join c left join k on k.twp = t.twp and k.category = c.category group by t.twp, c.category, t.n, c.n
"""


PROFILED_COLUMNS = ("lat", "lng", "zip", "title", "twp", "addr")


def growing_calls_profile(calls: DataFrame, summaries: str) -> DataFrame:
    """Add the summaries of ``calls`` by month to those stored under ``summaries``, and profile all calls so far from them alone.

    ``calls`` holds whole months that are not summarised yet.
    """
    month = F.trunc(parse_iso_ntz("timeStamp"), "month").alias("month")
    summarise(calls.select(month, *PROFILED_COLUMNS), "month", PROFILED_COLUMNS, {c: T.parse_double(c) for c in ("lat", "lng")}) \
        .write.mode("append").partitionBy("month").parquet(summaries)
    return profile_so_far(calls.sparkSession.read.parquet(summaries), "month")


def growing_calls_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of all emergency calls up to each month, from one stored summary a month."""
    return growing_calls_profile(read_table(spark, tables_dir, "emergency_calls"), run_dir(spark, "call_summaries"))
