"""Reports sort and shuffle only the listing fields that they use."""

from __future__ import annotations

import pytest

from venuelake.clubs import BRONZE_SCHEMA
from venuelake.plans import  silver
from venuelake.sources.tables import read_bronze_records

NAMES = [f"{table}.name" for table in silver.SERVICES]


@pytest.fixture(scope="module")
def listings(spark, tmp_path_factory) -> str:
    """A folder with three listings, made up for the test: club 7 twice, and club 8."""
    rows = []
    for club, name, hour in (("7", "Old", 5), ("07", "New", 6), ("8", None, 5)):
        service = {"id": 1, "name": name, "description": "Made up", "icon_svg_slug": "made-up"}
        record = dict.fromkeys(BRONZE_SCHEMA.names) | {"location_id": club, "scraped_at": f"2026-09-05T0{hour}:00:00Z"}
        rows.append(record | {"facilities": [service, None], "features": [service], "year": 2026, "month": 9, "day": 5})
    folder = str(tmp_path_factory.mktemp("listings"))
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(f"{folder}/bronze_records.parquet")
    return folder


def test_parts_of_services_come_from_the_same_listing(spark, listings):
    latest = silver.latest_listings(read_bronze_records(spark, listings), ["facilities.id", "facilities.name"])
    facilities = silver.silver_services_from(latest, "facilities", "facility").drop("run_date")
    found = {tuple(row) for row in facilities.collect()}
    assert found == {(7, 1, "New", None, None), (7, None, None, None, None), (8, 1, None, None, None), (8, None, None, None, None)}
