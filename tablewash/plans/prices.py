"""Cleaning of weekly regional prices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.operators import dedup
from tablewash.operators.audit import CleaningRun, append_log, next_log_id
from tablewash.session import run_dir
from tablewash.sources.tables import read_table


def without_totals(prices: DataFrame, groups: DataFrame) -> DataFrame:
    """``prices`` without the rows whose volume is the sum of their member regions' volumes.

    Sums are exact decimals and may differ by a thousandth. Members are those
    that ``groups`` names directly; their repeated rows count once. A row stays
    if its own or a member's volume is missing or no number.
    """
    volume = T.parse_decimal("total_volume", 20, 6)
    once = prices.dropDuplicates([c for c in prices.columns if c != "id"])
    members = once.join(groups.where("region <> group_region"), "region") \
        .groupBy(F.col("group_region").alias("region"), "date", "type") \
        .agg(F.sum(volume).alias("__sum"), F.count_if(volume.isNull()).alias("__unknown"))
    near = F.abs(volume - F.col("__sum")) <= F.col("__sum") * F.lit("0.001").cast("decimal(4,3)")
    is_total = F.coalesce((F.col("__unknown") == 0) & near, F.lit(False))
    return prices.join(members, ["region", "date", "type"], "left").where(~is_total).select(*prices.columns)


def rows_summing_other_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional prices without region totals; the number of removed rows goes to an audit log beside the result."""
    prices, out = read_table(spark, tables_dir, "regional_prices"), run_dir(spark, "regional_prices")
    without_totals(prices, read_table(spark, tables_dir, "region_groups")).write.mode("errorifexists").parquet(f"{out}/data")
    kept, log = spark.read.parquet(f"{out}/data"), f"{out}/audit_log"
    entry = (next_log_id(spark, log), _dt.date.today(), "remove region totals", prices.count() - kept.count(), "regional_prices")
    append_log(spark.createDataFrame(
        [entry], "id int, cleaning_date date, operation string, affected_rows bigint, notes string"), log)
    return kept


def organic_report(cleaned: DataFrame) -> DataFrame:
    """Mean prices of organic and conventional goods, their ratio, and the organic share of volume, per region and year."""
    def of(kind: str, c: str):
        return F.when(F.col("type") == kind, F.col(c))

    known = cleaned.where(F.col("type").isin("conventional", "organic")).dropna(subset=["date", "average_price", "total_volume"])
    return known.groupBy("region", F.year("date").alias("year")).agg(
        F.avg(of("conventional", "average_price")).alias("conventional_price"),
        F.avg(of("organic", "average_price")).alias("organic_price"),
        F.try_divide(F.avg(of("organic", "average_price")), F.avg(of("conventional", "average_price"))).alias("price_ratio"),
        F.try_divide(F.coalesce(F.sum(of("organic", "total_volume")), F.lit(0.0)), F.sum("total_volume")).alias("organic_share"))


def regional_prices_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and store the regional prices and a report on organic ones; step counts go to an audit log beside them."""
    out, groups = run_dir(spark, "regional_prices"), read_table(spark, tables_dir, "region_groups")
    run = CleaningRun(read_table(spark, tables_dir, "regional_prices"))
    run.delete("remove region totals", lambda df: without_totals(df, groups), reads_twice=True)
    run.delete("remove repeated rows", dedup.dedup_rows, "equal in every column but id", reads_twice=True)
    run.note("drop row_index", lambda df: df.drop("row_index"), affected="none")
    run.note("type dates, prices and volumes", lambda df: df.withColumns({
        "date": F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("date", "yyyy-MM-dd")),
        "average_price": T.parse_double("average_price"), "total_volume": T.parse_double("total_volume")}))
    run.finish().write.mode("errorifexists").parquet(f"{out}/cleaned")
    organic_report(spark.read.parquet(f"{out}/cleaned")).write.mode("errorifexists").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    run.log_value("store organic price report", report.count())
    append_log(run.log(spark), f"{out}/audit_log")
    return report


ROWS_SUMMING_OTHER_ROWS_SQL = """
WITH once AS (SELECT DISTINCT * EXCLUDE (id) FROM regional_prices),
sums AS (
  SELECT g.group_region AS region, o.date, o.type, sum(TRY_CAST(o.total_volume AS DECIMAL(18,6))) AS s,
         count(*) FILTER (TRY_CAST(o.total_volume AS DECIMAL(18,6)) IS NULL) AS unknown
  FROM once o JOIN region_groups g ON o.region = g.region AND g.region <> g.group_region GROUP BY ALL)
SELECT p.* FROM regional_prices p LEFT JOIN sums USING (region, date, type)
WHERE NOT coalesce(unknown = 0 AND abs(TRY_CAST(total_volume AS DECIMAL(18,6)) - s) * 1000 <= s, false)
"""

REGIONAL_PRICES_JOB_SQL = f"""
with kept as ({ROWS_SUMMING_OTHER_ROWS_SQL}),
typed as (select region, type, try_strptime(date, '%Y-%m-%d') as d, try_cast(average_price as double) as p, try_cast(total_volume as double) as v
  from (select distinct * exclude (id) from kept) where type in ('conventional', 'organic')),
means as (select region, year(d)::integer as year, avg(p) filter (type = 'conventional') as c, avg(p) filter (type = 'organic') as o,
  coalesce(sum(v) filter (type = 'organic'), 0) / nullif(sum(v), 0) as s
  from typed where d is not null and p is not null and v is not null group by 1, 2)
select region, year, c as conventional_price, o as organic_price, o / nullif(c, 0) as price_ratio, s as organic_share from means
"""
