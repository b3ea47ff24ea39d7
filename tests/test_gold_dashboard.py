"""Gold models, data tests and dashboard measures against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from venuelake.plans import dashboard, gold

GOLD = [(name, sql) for name, sql in gold.MODELS_SQL.items()] + [
    ("build_gold_models", gold.BUILD_GOLD_MODELS_SQL),
    ("gold_data_tests", gold.GOLD_DATA_TESTS_SQL),
    ("unique_violations", gold.UNIQUE_VIOLATIONS_SQL),
]
DASHBOARD = [
    ("kpi_overview", dashboard.KPI_OVERVIEW_SQL),
    ("kpi_geography", dashboard.KPI_GEOGRAPHY_SQL),
    ("kpi_plans", dashboard.KPI_PLANS_SQL),
    ("kpi_services", dashboard.KPI_SERVICES_SQL),
    ("dashboard_measures", dashboard.DASHBOARD_MEASURES_SQL),
    ("clubs_by_city", dashboard.CLUBS_BY_CITY_SQL),
    ("service_coverage", dashboard.SERVICE_COVERAGE_SQL),
    ("plan_pricing", dashboard.PLAN_PRICING_SQL),
    ("club_detail", dashboard.CLUB_DETAIL_SQL),
]


@pytest.mark.parametrize("name,sql", GOLD, ids=[c[0] for c in GOLD])
def test_gold_matches_sql(spark, sf001, name, sql):
    assert_matches(getattr(gold, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", DASHBOARD, ids=[c[0] for c in DASHBOARD])
def test_dashboard_matches_sql(spark, sf001, name, sql):
    assert assert_matches(getattr(dashboard, name)(spark, sf001), sql, sf001) > 0


def test_relationship_orphans_empty_on_own_models(spark, sf001):
    assert gold.relationship_orphans(spark, sf001).count() == 0


def test_service_name_conflicts_match_unique_failures(spark, sf001):
    conflicts = gold.service_name_conflicts(spark, sf001).collect()
    assert conflicts and all(r.n_names == len(r.names) > 1 for r in conflicts)
    violations = {
        (r.run_date, r.model, r.value)
        for r in gold.unique_violations(spark, sf001).collect() if r.model != "dim_club"
    }
    assert {(r.run_date, f"dim_{r.kind}", str(r.service_id)) for r in conflicts} <= violations


def test_plan_name_variants_fold_case_and_spaces(spark, sf001):
    for row in gold.plan_name_variants(spark, sf001).collect():
        assert len({v.strip().lower() for v in row.variants}) == 1 and row.n_variants == len(row.variants)


@pytest.mark.parametrize("name,sql", [("service_name_conflicts", gold.SERVICE_NAME_CONFLICTS_SQL),
                                      ("plan_name_variants", gold.PLAN_NAME_VARIANTS_SQL)])
def test_added_reports_match_sql(spark, sf001, name, sql):
    assert_matches(getattr(gold, name)(spark, sf001), sql, sf001)
