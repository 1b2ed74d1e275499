"""Checks and weekly figures of the daily case counts by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.sources.tables import read_table

SHARES = ("active_ratio", "discharge_ratio", "death_ratio")


def ratio_sum_check(df: DataFrame, shares: tuple[str, ...] = SHARES, tolerance: str = "0.01") -> DataFrame:
    """Rows whose per cent shares don't sum to 100, with ``ratio_sum``.

    Sums are exact decimals. Rounding to two places may leave them off by
    ``tolerance``. A share that is missing or no number makes the sum NULL,
    and such rows are flagged, too.
    """
    total = sum((T.parse_decimal(c, 20, 6) for c in shares[1:]), T.parse_decimal(shares[0], 20, 6))
    off = F.abs(F.col("ratio_sum") - 100) > F.lit(tolerance).cast("decimal(10,6)")
    return df.withColumn("ratio_sum", total).where(F.col("ratio_sum").isNull() | off) \
        .withColumn("ratio_sum", F.col("ratio_sum").cast("double"))


def ratio_sum_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case counts whose active, discharge and death shares don't sum to 100 per cent."""
    return ratio_sum_check(read_table(spark, tables_dir, "case_counts")).select("id", "report_date", "state", "ratio_sum")


def weekly_incidence(df: DataFrame) -> DataFrame:
    """New cases since a state's previous date, and in the seven days up to each date, also per 100,000 people.

    Totals are counts to date. Repeated dates count once, by the highest id; rows
    without a date or total take no part. Figures are NULL where an earlier total is missing.
    """
    staged = df.select("state", F.when(F.col("report_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("report_date", "yyyy-MM-dd")).alias("report_date"),
                       F.struct("id", T.parse_long("total_cases").alias("total"), T.parse_long("population").alias("population")).alias("last"))
    days = staged.where("report_date is not null and last.total is not null").groupBy("state", "report_date").agg(F.max("last").alias("last")) \
        .select("state", "report_date", "last.total", "last.population")
    # A state has one row per day by now, so its whole history is short.
    by_day = Window.partitionBy("state").orderBy(F.datediff("report_date", F.lit("1970-01-01")))
    week = by_day.rangeBetween(-7, -7)
    counted = days.withColumns({"new_cases": F.col("total") - F.lag("total").over(by_day), "week_cases": F.col("total") - F.max("total").over(week)})
    return counted.select("state", "report_date", "new_cases", "week_cases",
                          (F.col("week_cases") * 100000 / F.nullif(F.col("population"), F.lit(0))).alias("week_per_100k"))


def weekly_incidence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases and weekly incidence of every state and date."""
    return weekly_incidence(read_table(spark, tables_dir, "case_counts"))


WEEKLY_INCIDENCE_SQL = """
with days as (
    select state, try_cast(report_date as date) as report_date, try_cast(total_cases as bigint) as total, try_cast(population as bigint) as population
    from case_counts where try_cast(report_date as date) is not null and try_cast(total_cases as bigint) is not null
    qualify row_number() over (partition by state, report_date order by id desc) = 1
)
select a.state, a.report_date, a.total - lag(a.total) over (partition by a.state order by a.report_date) as new_cases, a.total - b.total as week_cases,
    (a.total - b.total) * 100000 / nullif(a.population, 0) as week_per_100k
from days a left join days b on a.state is not distinct from b.state and b.report_date = a.report_date - 7
"""

RATIO_SUM_CHECK_SQL = """
WITH sums AS (
  SELECT id, report_date, state, TRY_CAST(active_ratio AS DECIMAL(18,6)) + TRY_CAST(discharge_ratio AS DECIMAL(18,6))
         + TRY_CAST(death_ratio AS DECIMAL(18,6)) AS s FROM case_counts)
SELECT id, report_date, state, CAST(s AS DOUBLE) AS ratio_sum FROM sums WHERE s IS NULL OR abs(s - 100) > 0.01
"""
