"""Twenty-over cricket: per-innings totals and column profiles of the match tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.operators import profile
from tablewash.sources.tables import read_table


def innings_totals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs, wickets and balls per (match, innings), with the match's season and
    winner and the batting team of the innings' first delivery.

    Rows repeated in every column but ``id`` count once: a grouping over all
    other columns (combined on the map side) keeps one copy with its lowest id.
    Per-innings totals are partial aggregates, so a long match stays cheap.
    """
    cols = [c for c in deliveries.columns if c != "id"]
    unique = deliveries.groupBy(*cols).agg(F.min("id").alias("id"))
    balls = unique.select(
        T.parse_long("match_id").alias("match_id"), T.parse_int("inning").alias("inning"),
        "batting_team", "id",
        T.parse_long("total_runs").alias("total_runs"), T.parse_long("is_wicket").alias("is_wicket"))
    totals = balls.groupBy("match_id", "inning").agg(
        F.min_by("batting_team", "id").alias("batting_team"),
        F.sum("total_runs").alias("runs"), F.sum("is_wicket").alias("wickets"),
        F.count(F.lit(1)).alias("deliveries"))
    info = matches.select(F.col("id").alias("match_id"), "season", "winner")
    return totals.join(info, "match_id", "left").select(
        "match_id", "inning", "season", "winner", "batting_team", "runs", "wickets", "deliveries")


def innings_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, wickets and balls per match innings, with the match's season and winner."""
    return innings_totals(read_table(spark, tables_dir, "deliveries"), read_table(spark, tables_dir, "matches"))


def batting_season_stats(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs, balls faced, boundaries, dismissals, strike rate and average per season and batter.

    Repeated deliveries count once. A delivery counts for its batter and for
    the player dismissed, who may be at the other end. Players who never batted
    in a season get no row.
    """
    runs = F.coalesce(T.parse_long("batsman_runs"), F.lit(0))
    seasons = matches.select(F.col("id").alias("match_id"), "season")
    balls = deliveries.drop("id").distinct().withColumn("match_id", T.parse_long("match_id")).join(seasons, "match_id", "left")
    out = F.when(~F.col("dismissal_kind").eqNullSafe("retired hurt"), F.col("player_dismissed"))
    faced = ~F.col("extras_type").eqNullSafe("wides")
    roles = F.array(
        F.struct(F.col("batter"), F.lit(1).alias("batted"), runs.alias("runs"), faced.cast("int").alias("faced"), F.lit(0).alias("out")),
        F.struct(out.alias("batter"), F.lit(0).alias("batted"), F.lit(0).cast("bigint").alias("runs"), F.lit(0).alias("faced"), F.lit(1).alias("out")))
    totals = balls.select("season", F.inline(roles)).where("batter IS NOT NULL").groupBy("season", "batter").agg(
        F.sum("batted").alias("batted"), F.sum("runs").alias("runs"), F.sum("faced").alias("balls_faced"),
        F.count_if(F.col("runs") == 4).alias("fours"), F.count_if(F.col("runs") == 6).alias("sixes"), F.sum("out").alias("dismissals"))
    return totals.where("batted > 0").drop("batted").withColumns({
        "strike_rate": F.try_divide(F.col("runs") * 100.0, "balls_faced"),
        "average": F.try_divide(F.col("runs").cast("double"), "dismissals")})


def batting_season_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batter's runs, strike rate and average per season."""
    return batting_season_stats(read_table(spark, tables_dir, "deliveries"), read_table(spark, tables_dir, "matches"))


def profile_missing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the match table."""
    return profile.profile_missing(read_table(spark, tables_dir, "matches"))


def profile_zeros_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero values per numeric column of ball-by-ball deliveries."""
    return profile.profile_zeros(read_table(spark, tables_dir, "deliveries"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_INTV = "case when regexp_matches(trim({c}), '^[+-]?[0-9]+$') then try_cast(trim({c}) as bigint) end"

INNINGS_TOTALS_SQL = f"""
with u as (
  select min(id) as id, match_id, inning, batting_team, total_runs, is_wicket from deliveries
  group by match_id, inning, batting_team, bowling_team, "over", ball, batter, bowler,
    non_striker, batsman_runs, extra_runs, total_runs, extras_type, is_wicket, player_dismissed,
    dismissal_kind, fielder),
b as (select {_INTV.format(c='match_id')} as match_id, {_INTV.format(c='inning')}::integer as inning,
        batting_team, id, {_INTV.format(c='total_runs')} as total_runs, {_INTV.format(c='is_wicket')} as is_wicket
      from u),
t as (select match_id, inning, arg_min_null(batting_team, id) as batting_team, sum(total_runs)::bigint as runs,
        sum(is_wicket)::bigint as wickets, count(*) as deliveries from b group by 1, 2)
select t.match_id, t.inning, m.season, m.winner, t.batting_team, t.runs, t.wickets, t.deliveries
from t left join matches m on m.id = t.match_id
"""

_MATCH_COLUMNS = ("id", "season", "city", "date", "match_type", "player_of_match", "venue", "team1", "team2",
                  "toss_winner", "toss_decision", "winner", "result", "result_margin", "target_runs",
                  "target_overs", "super_over", "method", "umpire1", "umpire2")

PROFILE_MISSING_SQL = "\nunion all\n".join(
    f"select '{c}' as column_name, count(*) filter (where \"{c}\" is null) as missing, "
    f"(count(*) filter (where \"{c}\" is null))::double / count(*) as missing_share from matches"
    for c in _MATCH_COLUMNS)

_DELIVERY_COLUMNS = ("id", "match_id", "inning", "batting_team", "bowling_team", "over", "ball", "batter",
                     "bowler", "non_striker", "batsman_runs", "extra_runs", "total_runs", "extras_type",
                     "is_wicket", "player_dismissed", "dismissal_kind", "fielder")
_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PROFILE_ZEROS_SQL = "select column_name, zeros, zeros::double / n as zero_share from (\n" + "\nunion all\n".join(
    f"select '{c}' as column_name, count(*) as n, count(\"{c}\") as nn, "
    f"count(*) filter (where \"{c}\" is not null and not regexp_matches(trim(\"{c}\"::varchar), {_DEC})) as bad, "
    f"count(*) filter (where regexp_matches(trim(\"{c}\"::varchar), {_DEC}) "
    f"and try_cast(trim(\"{c}\"::varchar) as double) = 0) as zeros from deliveries"
    for c in _DELIVERY_COLUMNS) + "\n) where nn > 0 and bad = 0"

BATTING_SEASON_STATS_SQL = f"""
with balls as (
  select d.*, m.season, coalesce({_INTV.format(c="batsman_runs")}, 0) as r
  from (select distinct * exclude (id) from deliveries) d left join matches m on m.id = {_INTV.format(c="match_id")}),
outs as (select season, player_dismissed as batter, count(*) as n from balls
  where player_dismissed is not null and dismissal_kind is distinct from 'retired hurt' group by 1, 2),
bats as (select season, batter, sum(r)::bigint as runs, count(*) filter (extras_type is distinct from 'wides') as balls_faced,
    count(*) filter (r = 4) as fours, count(*) filter (r = 6) as sixes from balls where batter is not null group by 1, 2)
select b.*, coalesce(o.n, 0) as dismissals, 100.0 * runs / nullif(balls_faced, 0) as strike_rate, runs / o.n as average
from bats b left join outs o on o.batter = b.batter and o.season is not distinct from b.season
"""
