"""Reports, profiles and dataset queries against their reference SQL."""

from __future__ import annotations

import pytest

from tablewash.plans import apps, calls, cases, cricket, freedom, listings_reports as R, prices, salaries
from tests.oracle import assert_same, duck

CASES = [
    (R.report_host_price_query, R.REPORT_HOST_PRICE_SQL),
    (R.report_host_roomtype_query, R.REPORT_HOST_ROOMTYPE_SQL),
    (R.report_host_neighbourhood_query, R.REPORT_HOST_NEIGHBOURHOOD_SQL),
    (R.report_host_policy_query, R.REPORT_HOST_POLICY_SQL),
    (R.report_policy_price_query, R.REPORT_POLICY_PRICE_SQL),
    (R.report_policy_bookable_price_query, R.REPORT_POLICY_BOOKABLE_PRICE_SQL),
    (R.report_policy_rules_query, R.REPORT_POLICY_RULES_SQL),
    (R.report_policy_location_query, R.REPORT_POLICY_LOCATION_SQL),
    (R.price_quartiles_query, R.PRICE_QUARTILES_SQL),
    (R.map_marks_by_year_query, R.MAP_MARKS_BY_YEAR_SQL),
    (R.map_marks_by_policy_query, R.MAP_MARKS_BY_POLICY_SQL),
    (R.construction_year_bins_query, R.CONSTRUCTION_YEAR_BINS_SQL),
    (R.median_price_difference_query, R.MEDIAN_PRICE_DIFFERENCE_SQL),
    (R.median_price_percent_rank_query, R.MEDIAN_PRICE_PERCENT_RANK_SQL),
    (calls.call_desc_station_query, calls.CALL_DESC_STATION_SQL),
    (calls.calls_by_place_hour_query, calls.CALLS_BY_PLACE_HOUR_SQL),
    (calls.profile_distinct_query, calls.PROFILE_DISTINCT_SQL),
    (calls.drop_constant_index_columns_query, calls.DROP_CONSTANT_INDEX_COLUMNS_SQL),
    (cricket.innings_totals_query, cricket.INNINGS_TOTALS_SQL),
    (cricket.profile_missing_query, cricket.PROFILE_MISSING_SQL),
    (cricket.profile_zeros_query, cricket.PROFILE_ZEROS_SQL),
    (apps.profile_top_values_query, apps.PROFILE_TOP_VALUES_SQL),
    (apps.profile_extremes_query, apps.PROFILE_EXTREMES_SQL),
    (salaries.profile_describe_query, salaries.PROFILE_DESCRIBE_SQL),
    (salaries.profile_duplicate_rows_query, salaries.PROFILE_DUPLICATE_ROWS_SQL),
    (salaries.profile_histogram_query, salaries.PROFILE_HISTOGRAM_SQL),
    (salaries.profile_associations_query, salaries.PROFILE_ASSOCIATIONS_SQL),
    (salaries.salary_iqr_outliers_query, salaries.SALARY_IQR_OUTLIERS_SQL),
    (cases.ratio_sum_check_query, cases.RATIO_SUM_CHECK_SQL),
    (prices.rows_summing_other_rows_query, prices.ROWS_SUMMING_OTHER_ROWS_SQL),
    (prices.regional_prices_job_query, prices.REGIONAL_PRICES_JOB_SQL),
    (calls.emergency_calls_cleaning_job_query, calls.EMERGENCY_CALLS_CLEANING_SQL),
    (calls.call_types_by_township_query, calls.CALL_TYPES_BY_TOWNSHIP_SQL),
    (apps.app_category_report_query, apps.APP_CATEGORY_REPORT_SQL),
    (cricket.batting_season_stats_query, cricket.BATTING_SEASON_STATS_SQL),
    (freedom.segment_correlations_query, freedom.SEGMENT_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_added_queries(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    assert_same(apps.typed_apps_query(spark, tables), con, apps.TYPED_APPS_SQL)
    assert_same(apps.latest_app_snapshot_query(spark, tables).select("id"), con, apps.LATEST_APP_SNAPSHOT_IDS_SQL)
    assert_same(calls.dedup_repeated_calls_query(spark, tables), con, calls.DEDUP_REPEATED_CALLS_SQL)
