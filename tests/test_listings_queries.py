"""Each listings cleaning step against its reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from tablewash.plans import listings as L
from tests.oracle import assert_same, duck

CASES = [
    (L.typed_listings_query, L.TYPED_LISTINGS_SQL),
    (L.null_blank_ids_license_query, L.NULL_BLANK_IDS_LICENSE_SQL),
    (L.dedup_listing_key_query, L.DEDUP_LISTING_KEY_SQL),
    (L.fill_listing_defaults_query, L.FILL_LISTING_DEFAULTS_SQL),
    (L.recode_borough_spelling_query, L.RECODE_BOROUGH_SPELLING_SQL),
    (L.fill_borough_from_neighbourhood_query, L.FILL_BOROUGH_FROM_NEIGHBOURHOOD_SQL),
    (L.fill_country_code_pair_query, L.FILL_COUNTRY_CODE_PAIR_SQL),
    (L.delete_unlocated_unconfirmed_query, L.DELETE_UNLOCATED_UNCONFIRMED_SQL),
    (L.neighbourhood_centroids_query, L.NEIGHBOURHOOD_CENTROIDS_SQL),
    (L.fill_nearest_neighbourhood_query, L.FILL_NEAREST_NEIGHBOURHOOD_SQL),
    (L.fill_country_from_borough_mode_query, L.FILL_COUNTRY_FROM_BOROUGH_MODE_SQL),
    (L.fill_coordinates_from_mean_query, L.FILL_COORDINATES_FROM_MEAN_SQL),
    (L.stay_limits_query, L.STAY_LIMITS_SQL),
    (L.fill_year_from_median_query, L.FILL_YEAR_FROM_MEDIAN_SQL),
    (L.parse_listing_money_query, L.PARSE_LISTING_MONEY_SQL),
    (L.reviews_fill_query, L.REVIEWS_FILL_SQL),
    (L.dedup_composite_query, L.DEDUP_COMPOSITE_SQL),
    (L.composite_duplicate_rows_query, L.COMPOSITE_DUPLICATE_ROWS_SQL),
    (L.recount_host_listings_query, L.RECOUNT_HOST_LISTINGS_SQL),
    (L.parse_review_dates_query, L.PARSE_REVIEW_DATES_SQL),
    (L.cap_review_year_query, L.CAP_REVIEW_YEAR_SQL),
    (L.sanitize_export_text_query, L.SANITIZE_EXPORT_TEXT_SQL),
    (L.pair_frequencies_query, L.PAIR_FREQUENCIES_SQL),
    (L.neighbourhood_borough_conflicts_query, L.NEIGHBOURHOOD_BOROUGH_CONFLICTS_SQL),
    (L.duplicate_keys_query, L.DUPLICATE_KEYS_SQL),
    (L.duplicate_key_rows_query, L.DUPLICATE_KEY_ROWS_SQL),
    (L.fingerprint_duplicates_query, L.FINGERPRINT_DUPLICATES_SQL),
    (L.listing_subgroup_filter_query, L.LISTING_SUBGROUP_FILTER_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)
