"""The star schema over all run dates, against reference SQL and on listings made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from venuelake.plans import history, silver, star_history
from venuelake.session import new_run_dir

FIELDS = [*silver.CLUB_FIELDS, "plan_names", "facilities", "features", "activities"]


@pytest.fixture(scope="module")
def latest(spark, sf001):
    return silver.load_latest(spark, sf001, FIELDS, shared=True)


@pytest.fixture(scope="module")
def star(spark, latest):
    return star_history.build_star(latest, new_run_dir(spark, "star-test"))


def test_fact_and_versions_match_sql(star, sf001):
    columns = ["run_date", "location_id", "valid_from", "n_services", "n_plans"]
    assert assert_matches(star["fact_club_day"], star_history.CLUB_DAYS_SQL, sf001, columns) > 0
    assert assert_matches(star["dim_club_version"], history.CLUB_SCD2_HISTORY_SQL, sf001) > 0


def test_keys_lead_to_their_rows(star):
    fact, versions = star["fact_club_day"], star["dim_club_version"]
    linked = fact.join(versions, ["club_key", "location_id", "valid_from"])
    assert linked.count() == fact.count()
    within = (F.col("run_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("run_date") < F.col("valid_to")))
    assert linked.where(~within).count() == 0
    services = star["bridge_club_service"].join(star["dim_service"], "service_key")
    assert services.count() == star["bridge_club_service"].count() == fact.agg(F.sum("n_services")).first()[0]
    assert star["bridge_club_plan"].join(star["dim_plan"], "plan_key").count() == fact.agg(F.sum("n_plans")).first()[0]
    assert star_history.key_faults(star).count() == 0


def test_later_days_change_no_earlier_row(spark, latest, star):
    days = sorted(r[0] for r in latest.select("run_date").distinct().collect())
    until = days[len(days) // 2]
    earlier = star_history.build_star(latest.where(F.col("run_date") <= until), new_run_dir(spark, "star-test"))
    for table in ("fact_club_day", "bridge_club_service", "bridge_club_plan"):
        before, now = earlier[table], star[table].where(F.col("run_date") <= until).select(*earlier[table].columns)
        assert before.count() == now.count() > 0
        assert before.exceptAll(now).count() == 0


def test_broken_keys_are_reported(star):
    broken = {**star, "dim_plan": star["dim_plan"].where(F.lit(False)),
              "dim_club_version": star["dim_club_version"].unionAll(star["dim_club_version"])}
    found = {(r["table_name"], r["check_name"]) for r in star_history.key_faults(broken).distinct().collect()}
    assert found == {("bridge_club_plan", "relationships"), ("dim_club_version", "unique")}


def test_no_listings(spark, latest):
    tables = star_history.build_star(latest.where(F.lit(False)), new_run_dir(spark, "star-test"))
    assert {name: table.count() for name, table in tables.items()} == dict.fromkeys(tables, 0)
    assert len(tables) == 6
