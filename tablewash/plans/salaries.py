"""Data-job salary survey: summaries, duplicates, distribution, associations, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import text as T
from tablewash.operators import profile
from tablewash.sources.tables import read_table

# Categorical survey columns compared pairwise by Cramér's V.
CATEGORICAL_COLUMNS = ("experience_level", "employment_type", "job_title", "salary_currency",
                       "employee_residence", "remote_ratio", "company_location", "company_size")


def salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the staged salary-survey table."""
    return read_table(spark, tables_dir, "salaries")


def profile_describe_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the salary survey."""
    return profile.profile_describe(salaries(spark, tables_dir))


def profile_duplicate_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully identical survey rows (ignoring the id) and how often each occurs."""
    return profile.profile_duplicate_rows(salaries(spark, tables_dir), ("id",), "occurrences")


def profile_histogram_query(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin histogram of salaries in US dollars."""
    return profile.profile_histogram(salaries(spark, tables_dir), T.parse_double("salary_in_usd"), bins)


def profile_associations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cramér's V between pairs of categorical survey columns."""
    return profile.profile_associations(salaries(spark, tables_dir), CATEGORICAL_COLUMNS)


def iqr_outliers(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Rows outside ``k`` interquartile ranges of their group's quartiles.

    Quartiles are exact per group (one counter per distinct value); the fence
    table has one row per group and is joined back with NULL matching NULL.
    """
    vals = df.select("id", group, T.parse_double(value).alias(value)).filter(F.col(value).isNotNull())
    q = vals.groupBy(group).agg(F.percentile(value, [0.25, 0.75]).alias("__q"))
    fences = q.select(F.col(group).alias("__g"),
                      (F.col("__q")[0] - k * (F.col("__q")[1] - F.col("__q")[0])).alias("lower_fence"),
                      (F.col("__q")[1] + k * (F.col("__q")[1] - F.col("__q")[0])).alias("upper_fence"))
    joined = vals.join(fences, vals[group].eqNullSafe(fences["__g"]), "inner")
    return joined.filter((F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence"))).select(
        "id", group, value, "lower_fence", "upper_fence")


def salary_iqr_outliers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salaries outside the 1.5 interquartile-range fences of their experience level."""
    return iqr_outliers(salaries(spark, tables_dir), "experience_level", "salary_in_usd")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_SALARY_COLUMNS = ("work_year", "experience_level", "employment_type", "job_title", "salary", "salary_currency",
                   "salary_in_usd", "employee_residence", "remote_ratio", "company_location", "company_size")

PROFILE_DESCRIBE_SQL = "select column_name, count, mean, std, min, p25, p50, p75, max from (\n" + \
    "\nunion all\n".join(
        f"select '{c}' as column_name, count(\"{c}\") as nn, "
        f"count(*) filter (where \"{c}\" is not null and not regexp_matches(trim(\"{c}\"), {_DEC})) as bad, "
        f"count(v) as count, avg(v) as mean, case when count(v) > 1 then stddev_samp(v) end as std, "
        f"min(v) as min, quantile_cont(v, 0.25) as p25, quantile_cont(v, 0.5) as p50, "
        f"quantile_cont(v, 0.75) as p75, max(v) as max from (select \"{c}\", case when regexp_matches("
        f"trim(\"{c}\"), {_DEC}) then try_cast(trim(\"{c}\") as double) end as v from salaries)"
        for c in _SALARY_COLUMNS) + "\n) where nn > 0 and bad = 0"

PROFILE_DUPLICATE_ROWS_SQL = ("select " + ", ".join(_SALARY_COLUMNS) + ", count(*) as occurrences from salaries "
                              "group by all having count(*) > 1")

PROFILE_HISTOGRAM_SQL = f"""
with v as (select try_cast(trim(salary_in_usd) as double) as x from salaries
           where regexp_matches(trim(salary_in_usd), {_DEC})),
b as (select min(x) as lo, max(x) as hi, (max(x) - min(x)) / 10 as w from v),
c as (select (case when hi = lo then 1 else least(floor((x - lo) / w) + 1, 10) end)::integer as bin,
        count(*) as rows from v, b group by 1),
e as (select range::integer as bin from range(1, 11))
select e.bin, lo + (e.bin - 1) * w as lower, lo + e.bin * w as upper, coalesce(c.rows, 0) as rows
from e cross join b left join c on c.bin = e.bin
where lo is not null
"""

SALARY_IQR_OUTLIERS_SQL = f"""
with v as (select id, experience_level, try_cast(trim(salary_in_usd) as double) as x from salaries
           where regexp_matches(trim(salary_in_usd), {_DEC})),
q as (select experience_level, quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.75) as q3 from v group by 1),
f as (select experience_level, q1 - 1.5 * (q3 - q1) as lower_fence, q3 + 1.5 * (q3 - q1) as upper_fence from q)
select v.id, v.experience_level, v.x as salary_in_usd, f.lower_fence, f.upper_fence
from v join f on v.experience_level is not distinct from f.experience_level
where v.x < f.lower_fence or v.x > f.upper_fence
"""


def _cramers_pair(a: str, b: str) -> str:
    return f"""select '{a}' as column_name_a, '{b}' as column_name_b, n, cv from (
  select sum(o) as n, case when least(count(distinct x), count(distinct y)) > 1 then
    sqrt(greatest(sum(o * o / (r * c)) - 1, 0) / (least(count(distinct x), count(distinct y)) - 1)) end as cv
  from (select x, y, o, sum(o) over (partition by x) as r, sum(o) over (partition by y) as c from (
    select "{a}" as x, "{b}" as y, count(*)::double as o from salaries
    where "{a}" is not null and "{b}" is not null group by 1, 2)))"""


PROFILE_ASSOCIATIONS_SQL = ("select column_name_a as column_a, column_name_b as column_b, n::bigint as n, "
                            "cv as cramers_v from (\n" + "\nunion all\n".join(
                                _cramers_pair(CATEGORICAL_COLUMNS[i], CATEGORICAL_COLUMNS[j])
                                for i in range(len(CATEGORICAL_COLUMNS))
                                for j in range(i + 1, len(CATEGORICAL_COLUMNS))) + "\n)")
