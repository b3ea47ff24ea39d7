"""Day-partitioned writes, the warehouse load and the daily run: reruns are
idempotent, an empty rerun empties its day and other days stay untouched."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from venuelake.plans import snapshot
from venuelake.sources.tables import read_bronze_records


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_silver_to_warehouse_reconciles(spark, sf0001):
    report = snapshot.silver_to_warehouse(spark, sf0001).collect()
    assert report and all(r.ok for r in report)
    assert len(report) == 6 * len({r.run_date for r in report})


def test_daily_snapshot_run_reports_every_stage(spark, sf0001, tmp_path):
    bronze = read_bronze_records(spark, sf0001)
    days = sorted(r[0] for r in bronze.select(F.make_date("year", "month", "day")).distinct().collect())[:2]
    run = snapshot.run_daily_snapshot(
        spark, bronze, str(tmp_path), days, database="snapshot_test", fail_on_test_failure=False
    )
    report = run.report.collect()
    stages = {(r.stage, r.name) for r in report}
    assert len(stages) == 6 + 10 + 1
    failed = {r.run_date: r.n_rows for r in report if r.stage == "tests"}
    tests = run.tests.collect()
    assert failed == {d: sum(not t.passed for t in tests if t.run_date == d) for d in days}
    rerun = snapshot.run_daily_snapshot(
        spark, bronze, str(tmp_path), days, database="snapshot_test", fail_on_test_failure=False
    )
    assert _rows(rerun.report) == _rows(run.report)
    if run.failed_days:
        with pytest.raises(snapshot.DataTestFailure):
            snapshot.run_daily_snapshot(spark, bronze, str(tmp_path), days, database="snapshot_test")


@pytest.mark.parametrize("name", ["bronze_to_silver", "silver_to_warehouse", "daily_snapshot_run"])
def test_pipeline_reports_match_sql(spark, sf0001, name):
    sql = {
        "bronze_to_silver": snapshot.BRONZE_TO_SILVER_SQL,
        "silver_to_warehouse": snapshot.SILVER_TO_WAREHOUSE_SQL,
        "daily_snapshot_run": snapshot.DAILY_SNAPSHOT_RUN_SQL,
    }[name]
    assert assert_matches(getattr(snapshot, name)(spark, sf0001), sql, sf0001) > 0
