"""Nearest clubs, weekly hours and trends, against reference SQL and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tests.oracle import assert_matches
from venuelake.operators import nearest
from venuelake.operators.nearest import nearest_points
from venuelake.plans import network

CASES = [
    ("nearest_club", network.NEAREST_CLUB_SQL),
    ("club_weekly_hours", network.CLUB_WEEKLY_HOURS_SQL),
    ("kpi_trends", network.KPI_TRENDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_network_matches_sql(spark, sf001, name, sql):
    assert assert_matches(getattr(network, name)(spark, sf001), sql, sf001) > 0


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    apart = min(abs(lon1 - lon2), 360 - abs(lon1 - lon2))
    h = math.sin(math.radians(abs(lat1 - lat2)) / 2) ** 2
    h += math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(apart) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 6)


def _check(spark, places):
    rows = [(k, *place) for k, place in enumerate(places)]
    frame = spark.createDataFrame(rows, "id long, lat double, lon double")
    found = {r["id"]: (r["nearest"], r["distance_km"]) for r in nearest_points(frame, "id", "lat", "lon").collect()}
    real = {k: p for k, p in enumerate(places) if None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180}
    assert set(found) == set(real)
    for k, place in real.items():
        other, km = found[k]
        best = min((_km(place, p), o) for o, p in real.items() if o != k)
        assert km == pytest.approx(best[0], abs=1e-5)
        assert _km(place, real[other]) == pytest.approx(best[0], abs=1e-5)


def test_nearest_points_equal_all_pairs(spark, monkeypatch):
    draw = random.Random(4)
    spread = [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(150)]
    town = [(4.6 + draw.gauss(0, 0.001), -74.1 + draw.gauss(0, 0.001)) for _ in range(150)]
    edges = [(90.0, 10.0), (90.0, -70.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0), (9.9, -179.99), (0.0, 179.9)]
    odd = [(None, 1.0), (1.0, None), (91.0, 0.0), (0.0, -181.0), (float("nan"), 0.0)]
    monkeypatch.setattr(nearest, "CROWDED", 20)
    _check(spark, spread + town + town[:5] + edges + odd)


def test_few_points(spark):
    frame = spark.createDataFrame([(5, 1.0, 1.0)], "id long, lat double, lon double")
    assert [tuple(r) for r in nearest_points(frame, "id", "lat", "lon").collect()] == [(5, None, None)]
    assert nearest_points(frame.where("id = 0"), "id", "lat", "lon").collect() == []
    ties = [(0.0, 0.0), (0.0, 1.0), (0.0, -1.0), (1.0, 0.0)]
    frame = spark.createDataFrame([(9 - k, *p) for k, p in enumerate(ties)], "id long, lat double, lon double")
    found = {r["id"]: r["nearest"] for r in nearest_points(frame, "id", "lat", "lon").collect()}
    assert found[9] == 6  # three are equally near


def test_opening_hours_of_every_kind(spark):
    day = dt.date(2026, 8, 3)
    slots = [
        (1, "Monday", ["05-22"]), (1, "Tuesday", ["5:30 - 22:00", "21-24:00"]), (1, "Saturday", ["24 HORAS", "08-12"]),
        (2, "Monday", ["08-12", "12-14", "09-10"]), (2, "Sunday", ["10-12", "11-13", "15-16"]),
        (3, "Monday", ["cerrado", None, "22-05", "10-10", "05:60-07", "10-24:01", "1-2-3", ""]),
        (None, "Friday", ["00:15-00:45"]),
    ]
    rows = [(day, club, name, text) for club, name, texts in slots for text in texts]
    fact = spark.createDataFrame(rows, "run_date date, location_id long, day_name string, opening_hours string")
    found = {r["location_id"]: tuple(r)[2:] for r in network.weekly_hours_from(fact).collect()}
    assert found == {1: (17 + 18.5 + 24, 24.0, 3, 0), 2: (6 + 4, 4.0, 2, 0), 3: (0.0, 0.0, 0, 8), None: (0.5, 0.0, 1, 0)}


def test_trends_with_missing_days(spark):
    days = {1: 10, 2: None, 4: 30, 8: 50, 11: 20, 30: 5}
    rows = [(dt.date(2026, 8, d), v) for d, v in days.items()]
    found = network.trends_from(spark.createDataFrame(rows, "run_date date, clubs long"))
    assert {r["run_date"].day: tuple(r)[2:] for r in found.collect()} == {
        1: (10, None, None, 10), 2: (None, 10, None, 10), 4: (30, None, None, 20),
        8: (50, 30, 10, 40), 11: (20, 50, 30, 35), 30: (5, 20, None, 5),
    }
