"""Hand-written listings through the whole path: JSON lines -> silver ->
gold -> data tests -> measures. The records are made up for the test."""

from __future__ import annotations

import json

import pytest
from venuelake.plans import gold, silver
from venuelake.sources.bronze import read_bronze_lines

DAY = "year=2026/month=09/day=05"

# Made-up listings: a superseded version of club 1 and its newest version
# (padding, mixed leaf types, repeated children, a split shift, an unmapped
# day key); club 2 delivered twice; club 3 with empty collections and a
# trailing tab; club 4 with null collections and no city.
CLEAN = [
    {"location_id": 1, "club_name": "Old North", "city_state": "Gamma", "plan_names": ["Legacy"],
     "facilities": [{"id": 99, "name": "Gone"}], "scraped_at": "2026-09-05T05:00:00+00:00"},
    {"location_id": 1, "club_name": "  North  ", "city_state": " Alpha ", "latitude": "4.65", "longitude": -74.05,
     "prices": {"smart": {"value": 70}, "black": {"value": "99.5"}, "black_sin_permanencia": {"value": 120}},
     "plan_names": ["Smart", "Black", "Smart"],
     "schedules": {"Lun": [{"table": {"weekday": "Lun", "time": "05-12"}}, {"table": {"weekday": "Lun", "time": "14-22"}},
                           {"table": {"weekday": "Lun", "time": "05-12"}}],
                   "Sáb": [{"table": {"weekday": "Sáb", "time": "08-17"}}],
                   "Mié": [{"table": {"weekday": "Mié", "time": "05-22"}}]},
     "facilities": [{"id": 10, "name": "Showers"}, {"id": 10, "name": "Showers"}, {"id": 11, "name": "Parking"}],
     "features": [{"id": 20, "name": "Wifi"}], "activities": [{"id": 30, "name": "Dance"}],
     "promotion": {"id": "7", "name": " Intro ", "title": "First month", "kind": "discount"},
     "opened": True, "franchise": "false", "sales_available": True, "scraped_at": "2026-09-05T06:00:00.500000+00:00"},
    *[{"location_id": 2, "club_name": "East", "city_state": "Alpha", "prices": {"fit": {"value": 60}, "smart": None},
       "plan_names": ["Fit"], "schedules": {"Dom": [{"table": {"weekday": "Dom", "time": "09-14"}}]},
       "facilities": [{"id": 10, "name": "Showers"}], "features": [],
       "activities": [{"id": 30, "name": "Dance"}, {"id": 31, "name": "Yoga"}], "promotion": None,
       "sales_available": False, "scraped_at": "2026-09-05T06:00:01+00:00"}] * 2,
    {"location_id": 3, "club_name": "South\t", "city_state": "Beta", "prices": {}, "plan_names": [], "schedules": {},
     "facilities": [], "features": [], "activities": [], "opened": False, "scraped_at": "2026-09-05T06:00:02+00:00"},
    {"location_id": 4, "club_name": "West", "city_state": None, "prices": {"smart": {"value": 80}},
     "plan_names": ["Smart"], "facilities": None, "sales_available": True, "scraped_at": "2026-09-05T06:00:03+00:00"},
]

# Made-up failing rows: two clubs without an id, a facility id under another
# name, a null feature element and a slot without hours.
FAILING = [
    {"location_id": None, "club_name": "No id A", "scraped_at": "2026-09-05T07:00:00+00:00"},
    {"location_id": None, "club_name": "No id B", "scraped_at": "2026-09-05T07:00:01+00:00"},
    {"location_id": 5, "facilities": [{"id": 10, "name": "Shower room"}], "scraped_at": "2026-09-05T07:00:02+00:00"},
    {"location_id": 6, "features": [None], "schedules": {"Mar": [{"table": {"weekday": "Mar"}}]},
     "scraped_at": "2026-09-05T07:00:03+00:00"},
]


def _models(spark, tmp_path, records):
    folder = tmp_path / DAY
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text("\n".join(json.dumps(r) for r in records) + "\n")
    bronze, rejected = read_bronze_lines(spark, str(tmp_path))
    assert rejected.count() == 0
    latest = silver.latest_listings(bronze)
    tables = silver.silver_tables_from(latest)
    return tables, gold.gold_models_from(tables), latest.select("run_date")


def _pairs(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_clean_fixture_silver_tables(spark, tmp_path):
    tables, _, _ = _models(spark, tmp_path, CLEAN)
    clubs = {r.location_id: r for r in tables["clubs"].collect()}
    assert sorted(clubs) == [1, 2, 3, 4]
    north = clubs[1]
    assert (north.club_name, north.city_state, north.latitude, north.franchise) == ("North", "Alpha", 4.65, False)
    assert (north.price_smart, north.price_black, north.price_fit, north.price_black_no_commitment) == (70.0, 99.5, None, 120.0)
    assert (north.promotion_id, north.promotion_name) == (7, " Intro ")
    assert clubs[3].club_name == "South\t"
    assert _pairs(tables["facilities"], "location_id", "facility_id") == [(1, 10), (1, 11), (2, 10)]
    assert _pairs(tables["features"], "location_id", "feature_id") == [(1, 20)]
    assert _pairs(tables["activities"], "location_id", "activity_id") == [(1, 30), (2, 30), (2, 31)]
    assert _pairs(tables["club_plans"], "location_id", "plan_name") == [(1, "Black"), (1, "Smart"), (2, "Fit"), (4, "Smart")]
    assert _pairs(tables["schedules"], "location_id", "day_name", "opening_hours") == [
        (1, "Monday", "05-12"), (1, "Monday", "14-22"), (1, "Saturday", "08-17"), (2, "Sunday", "09-14")
    ]


def test_plan_names_that_differ_by_case_or_spaces_are_reported(spark):
    # Made-up plans: one name in three spellings on one day, and once on another.
    rows = [(5, 1, "Black"), (5, 2, "BLACK "), (5, 3, "black"), (5, 3, "Black"), (5, 1, "Smart"), (5, 1, None), (6, 1, "Black")]
    plans = spark.createDataFrame(rows, "run_date int, location_id long, plan_name string")
    found = [tuple(r) for r in gold.plan_name_variants_from(plans).collect()]
    assert found == [(5, "black", ["BLACK ", "Black", "black"], 3, 3)]
