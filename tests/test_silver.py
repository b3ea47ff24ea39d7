"""Silver tables against independent SQL over the same bronze records."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from venuelake.plans import silver

CASES = [
    ("latest_listing_per_club", silver.LATEST_LISTING_PER_CLUB_SQL),
    ("silver_clubs", silver.SILVER_CLUBS_SQL),
    ("silver_facilities", silver.SILVER_FACILITIES_SQL),
    ("silver_features", silver.SILVER_FEATURES_SQL),
    ("silver_activities", silver.SILVER_ACTIVITIES_SQL),
    ("silver_club_plans", silver.SILVER_CLUB_PLANS_SQL),
    ("silver_schedules", silver.SILVER_SCHEDULES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_silver_matches_sql(spark, sf001, name, sql):
    df = getattr(silver, name)(spark, sf001)
    assert assert_matches(df, sql, sf001) > 0
