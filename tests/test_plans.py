"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

import pytest

from venuelake.plans import dashboard, gold, history, silver
from venuelake.plans.snapshot import _bronze_days
from venuelake.sources.tables import read_bronze_records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", ["silver_facilities", "silver_features", "silver_activities",
                                  "silver_club_plans", "silver_schedules"])
def test_child_tables_shuffle_once(spark, sf0001, name):
    plan = _plan(getattr(silver, name)(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_latest_is_partially_aggregated_before_the_shuffle(spark, sf0001):
    plan = _plan(silver.latest_listing_per_club(spark, sf0001))
    assert "partial_max_by" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("query", [
    silver.silver_clubs, gold.gold_data_tests, dashboard.dashboard_measures,
    history.club_scd2_history,
])
def test_no_python_in_plans(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_day_scoped_run_pushes_the_day_filter_to_the_scan(spark, sf0001):
    bronze = read_bronze_records(spark, sf0001)
    plan = _plan(_bronze_days(bronze, [dt.date(2026, 9, 5)]))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "EqualTo(year,2026)" in pushed and "EqualTo(month,9)" in pushed


def test_multi_branch_queries_read_bronze_once(spark, sf0001):
    plan = _plan(dashboard.dashboard_measures(spark, sf0001))
    assert "Scan parquet" not in plan
