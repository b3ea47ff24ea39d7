"""The run from fetched pages to measures: against SQL, stopped at every stage, and with late pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from venuelake.plans import crawl, daily_crawl
from venuelake.sources.tables import PAGE_SCHEMA, read_listing_pages


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def pages(spark, sf0001):
    """The pages of at most two days."""
    pages = read_listing_pages(spark, sf0001)
    days = sorted(r[0] for r in pages.select(F.to_date("fetched_at")).distinct().collect())[:2]
    return pages.where(F.to_date("fetched_at").isin(days)).cache()


@pytest.fixture(scope="module")
def at_once(spark, pages, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("crawl"))
    return _rows(daily_crawl.run_daily_crawl(spark, pages, root, "day", fail_on_test_failure=False))


def test_measures_match_sql(spark, sf001):
    found = daily_crawl.crawl_to_dashboard(spark, sf001)
    assert assert_matches(found, daily_crawl.CRAWL_TO_DASHBOARD_SQL, sf001) > 0


@pytest.mark.parametrize("stage", ["_publish", "_land", "_build_silver", "_build_gold", "_test", "_measure"])
def test_a_stopped_run_goes_on(spark, pages, at_once, tmp_path, monkeypatch, stage):
    """The stage does all its work and is stopped before the journal hears of it."""
    real = getattr(daily_crawl, stage)

    def stops(*args):
        real(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(daily_crawl, stage, stops)
        with pytest.raises(KeyboardInterrupt):
            daily_crawl.run_daily_crawl(spark, pages, str(tmp_path), "day")
    found = daily_crawl.run_daily_crawl(spark, pages, str(tmp_path), "day", fail_on_test_failure=False)
    assert _rows(found) == at_once


def test_late_pages_join_their_day(spark, pages, at_once, tmp_path):
    for name, part in (("first", "fetch_id % 3 > 0"), ("late", "fetch_id % 3 = 0")):
        daily_crawl.run_daily_crawl(spark, pages.where(part), str(tmp_path), name, fail_on_test_failure=False)
    days = [row[0] for row in at_once]
    assert _rows(daily_crawl.read_days(spark, f"{tmp_path}/gold", daily_crawl.MEASURES, days).select(
        *[c.split()[0] for c in daily_crawl.MEASURE_COLUMNS.split(", ")])) == at_once


def test_pages_without_listings(spark, tmp_path):
    at = dt.datetime(2026, 8, 1, 12)
    rows = [(1, "u?page=1", at, 500, "down"), (2, "u?page=1", at, 200, "{}"), (3, "u?page=1", at, 200, "{bad")]
    found = daily_crawl.run_daily_crawl(spark, spark.createDataFrame(rows, PAGE_SCHEMA), str(tmp_path), "none")
    assert found.collect() == []
