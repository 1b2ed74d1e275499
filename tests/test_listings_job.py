"""The ordered cleaning job: audit log, invariants, exports and stored reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tablewash.plans import listings as L


# Made-up listings: what each differs in from a clean one.
FLAWS = {
    1: {"calculated_host_listings_count": "3"},
    2: {"price": "$1,060 ", "service_fee": "$212 "},
    3: {"airbnb_id": 1},
    4: dict.fromkeys(["host_identity_verified", "host_name", "airbnb_name", "instant_bookable", "cancellation_policy", "house_rules"]),
    5: {"neighbourhood_group": "northgat", "minimum_nights": "-3", "availability_365": "-5", "number_of_reviews": None,
        "reviews_per_month": None, "last_review": None},
    6: {"neighbourhood_group": None, "country": None, "availability_365": "400", "minimum_nights": None, "price": None,
        "house_rules": "#NAME?", "construction_year": None},
    7: {"neighbourhood": None, "service_fee": None, "last_review": "2/3/2030", "license": "\r"},
    8: {"host_identity_verified": "unconfirmed", "geo_lat": None},
    9: {"geo_lat": None, "airbnb_name": 'Big, "new"', "house_rules": "No pets, no noise"},
    10: {"airbnb_name": "Loft 1", "geo_lat": "40.01000"},
}


def test_deleting_steps_log_their_counts(spark, sf001):
    import glob
    raw = L.listings(spark, sf001).count()
    for query, name in ((L.dedup_listing_key_query, "dedup_listing_key"),
                        (L.delete_unlocated_unconfirmed_query, "delete_unlocated_unconfirmed"),
                        (L.dedup_composite_query, "dedup_composite")):
        kept = query(spark, sf001).count()
        base = spark.sparkContext.getCheckpointDir().replace("file:", "")
        logs = sorted(glob.glob(f"{base}/{name}-*/audit_log"), key=os.path.getmtime)
        entry = spark.read.parquet(logs[-1]).collect()
        assert len(entry) == 1 and entry[0].affected_rows == raw - kept
