"""Club history queries against reference SQL, and incremental maintenance."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from venuelake.functions.parse import run_date
from venuelake.plans import club_tables, history
from venuelake.sources.tables import read_bronze_records

CASES = [
    ("club_presence", history.CLUB_PRESENCE_SQL),
    ("club_price_changes", history.CLUB_PRICE_CHANGES_SQL),
    ("club_scd2_history", history.CLUB_SCD2_HISTORY_SQL),
    ("club_openings_closures", history.CLUB_OPENINGS_CLOSURES_SQL),
    ("service_changes", history.SERVICE_CHANGES_SQL),
    ("promotion_periods", history.PROMOTION_PERIODS_SQL),
    ("club_current_state", history.CLUB_CURRENT_STATE_SQL),
    ("history_daily_run", history.HISTORY_DAILY_RUN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_matches_sql(spark, sf001, name, sql):
    assert assert_matches(getattr(history, name)(spark, sf001), sql, sf001) > 0


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _tables(spark, root, runs):
    """Rows of the three kept tables."""
    readers = [club_tables.current_state, club_tables.version_history, club_tables.change_report]
    return [_rows(read(spark, root, runs)) for read in readers]


@pytest.fixture(scope="module")
def bronze(spark, sf0001):
    return read_bronze_records(spark, sf0001).withColumn("run_date", run_date()).cache()


@pytest.fixture(scope="module")
def at_once(spark, bronze, tmp_path_factory):
    """The kept tables after one run over every run date."""
    root = str(tmp_path_factory.mktemp("once"))
    return _tables(spark, root, club_tables.apply_new_days(spark, bronze, root))


def test_an_empty_first_run_makes_the_tables(spark, bronze, tmp_path):
    root = str(tmp_path)
    runs = club_tables.apply_new_days(spark, bronze.where("false"), root)
    assert _tables(spark, root, runs) == [[], [], []]
    runs = club_tables.apply_new_days(spark, bronze, root)
    assert len(_tables(spark, root, runs)[0]) > 0
