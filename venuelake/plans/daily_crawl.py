"""From fetched listing pages to the dashboard in one run that can be stopped at any point.

Every listing is published to a topic, read back from there as a stream and landed as raw
JSON lines under the local day of its fetch. Silver and gold tables of the touched days are
built from the landed lines, the data tests run on the written models, and then the day's
measures are published. A journal notes each finished stage: a run that is started again
under the same name goes on after the last one and neither loses nor repeats a listing.

Runs of other names add to the same tables: pages that arrive late for a day are landed
beside its earlier lines, and the day is built again from all of them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake import clubs
from venuelake.functions.parse import local_date, to_instant
from venuelake.operators.dedupe import union_by_name
from venuelake.operators.quality import run_checks
from venuelake.plans import crawl, dashboard, gold
from venuelake.plans.snapshot import DataTestFailure, with_retry, write_silver
from venuelake.session import ensure_checkpoint_dir, new_run_dir, use_utc
from venuelake.sources.bronze import read_bronze_lines
from venuelake.sources.journal import Journal, finished_results
from venuelake.sources.pages import parse_pages
from venuelake.sources.snapshots import read_days, run_dates_of, write_days
from venuelake.sources.tables import read_listing_pages
from venuelake.sources.topic import message_text, publish_messages
from venuelake.streaming.landing import land_stream, read_landed, read_messages_stream

BY = ["run_date"]
MEASURES = "daily_dashboard"
MEASURE_COLUMNS = (
    "run_date DATE, n_messages BIGINT, n_failed_tests BIGINT, total_clubs BIGINT, cities_covered BIGINT, "
    "total_activities BIGINT, total_facilities BIGINT, total_features BIGINT, avg_clubs_per_city DOUBLE, "
    "top_city_share DOUBLE, sales_availability_rate DOUBLE, total_plans BIGINT, clubs_with_smart_price BIGINT, "
    "clubs_with_fit_price BIGINT, clubs_with_black_price BIGINT, clubs_without_plans BIGINT, "
    "avg_activities_per_club DOUBLE, avg_facilities_per_club DOUBLE, avg_features_per_club DOUBLE, "
    "avg_services_per_club DOUBLE, schedule_coverage DOUBLE"
)


def _publish(spark: SparkSession, pages: DataFrame, topics: str) -> dict:
    """Publish to a topic of this attempt alone, so that an earlier attempt's rest is never read."""
    topic = f"{topics.rstrip('/')}/listings-{uuid.uuid4().hex}"
    publish_messages(crawl.listing_messages_from(parse_pages(pages)), topic)
    return {"topic": topic}


def _land(spark: SparkSession, topic: str, root: str) -> dict:
    """Land the topic's messages under the local day that their page was fetched."""
    attempt = uuid.uuid4().hex
    folder = f"{root}/bronze/{attempt}"
    fetched = F.get_json_object(message_text(F.col("value")), "$.scraped_at")
    messages = read_messages_stream(spark, topic)
    land_stream(messages, folder, f"{root}/_checkpoints/{attempt}", 1_000_000, local_date(to_instant(fetched), clubs.LOCAL_ZONE))
    lines = spark.read.text(folder)
    days = run_dates_of(read_landed(spark, folder)) if "year" in lines.columns else []
    return {"folder": folder, "days": [day.isoformat() for day in days]}


def _landed_on(spark: SparkSession, root: str, days: list[dt.date]) -> list[str]:
    """Folders with landed lines of any of the days, over all finished landings."""
    wanted = {day.isoformat() for day in days}
    return [r["folder"] for r in finished_results(spark, f"{root}/_journal", "land") if wanted & set(r["days"])]


def _build_silver(spark: SparkSession, root: str, days: list[dt.date]) -> dict:
    parts = [read_bronze_lines(spark, folder, days) for folder in _landed_on(spark, root, days)]
    records, rejected = (union_by_name(frames) for frames in zip(*parts, strict=True))
    bad = rejected.select(F.make_date("year", "month", "day").alias("run_date"), "line")
    write_days(bad, f"{root}/silver", "bad_lines", days)
    write_silver(spark, records, f"{root}/silver", days)
    return {}


def _build_gold(spark: SparkSession, root: str, days: list[dt.date]) -> dict:
    tables = {name: read_days(spark, f"{root}/silver", name, days) for name in clubs.SILVER_TABLES}
    for name, model in gold.gold_models_from(tables).items():
        write_days(model, f"{root}/gold", name, days, files_per_day=1)
    return {}


def _models(spark: SparkSession, root: str, days: list[dt.date]) -> dict[str, DataFrame]:
    return {name: read_days(spark, f"{root}/gold", name, days) for name in clubs.GOLD_MODELS}


def _test(spark: SparkSession, root: str, days: list[dt.date]) -> dict:
    periods = spark.createDataFrame([(day,) for day in days], "run_date DATE")
    tests = run_checks(_models(spark, root, days), gold.data_test_rules(), periods, BY)
    write_days(tests.coalesce(1), f"{root}/gold", "data_tests", days)
    return {}


def _measure(spark: SparkSession, root: str, days: list[dt.date]) -> dict:
    tests = read_days(spark, f"{root}/gold", "data_tests", days)
    failed = tests.groupBy(*BY).agg(F.count_if(~F.col("passed")).alias("n_failed_tests"))
    lines = union_by_name([read_landed(spark, folder) for folder in _landed_on(spark, root, days)])
    landed = lines.where(F.col("run_date").isin(days)).groupBy(*BY).agg(F.count("*").alias("n_messages"))
    measures = dashboard.dashboard_measures_from(_models(spark, root, days))
    measures = landed.join(failed, BY).join(measures, BY, "left")
    write_days(measures.coalesce(1), f"{root}/gold", MEASURES, days)
    return {}


def run_daily_crawl(
    spark: SparkSession,
    pages: DataFrame,
    root: str,
    name: str,
    topics: str | None = None,
    fail_on_test_failure: bool = True,
) -> DataFrame:
    """Bring fetched ``pages`` to the dashboard; one row of measures per day that they touch.

    ``name`` identifies the run: started again, it goes on where it stopped. ``topics`` is where
    its topic is made: a folder (by default below ``root``) or ``kafka://<servers>``. Days with
    failed tests are published too; at the end they raise :class:`DataTestFailure`, if asked.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    journal = Journal(spark, f"{root}/_journal/{name}")

    def stage(step: str, action: Callable[[], dict]) -> dict:
        return journal.run(step, lambda: with_retry(step, action))

    topic = stage("publish", lambda: _publish(spark, pages, topics or f"{root}/topics"))["topic"]
    days = [dt.date.fromisoformat(day) for day in stage("land", lambda: _land(spark, topic, root))["days"]]
    if not days:
        return spark.createDataFrame([], MEASURE_COLUMNS)
    for step, action in (("silver", _build_silver), ("gold", _build_gold), ("tests", _test), ("measures", _measure)):
        stage(step, lambda action=action: action(spark, root, days))
    names = [column.split()[0] for column in MEASURE_COLUMNS.split(", ")]
    measures = read_days(spark, f"{root}/gold", MEASURES, days).select(*names)
    if fail_on_test_failure and measures.where("n_failed_tests > 0").limit(1).count():
        raise DataTestFailure("data tests failed; see data_tests beside the models")
    return measures


def crawl_to_dashboard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish all fetched listings, land them, build and test the models, and return the measures per day."""
    root = root or new_run_dir(spark, "daily-crawl")
    return run_daily_crawl(spark, read_listing_pages(spark, data_dir), root, "all-pages", fail_on_test_failure=False)


# Reference SQL (DuckDB): bronze straight from the pages, then the models' own reference SQL.
# The chain's zone is UTC+1 over the whole span of the data; the SQL applies that offset.

_SERVICES = "STRUCT(id BIGINT, name VARCHAR, description VARCHAR, icon_svg_slug VARCHAR)[]"
_TYPED = {
    "prices": "MAP(VARCHAR, STRUCT(value VARCHAR))",
    "plan_names": "VARCHAR[]",
    "schedules": 'MAP(VARCHAR, STRUCT("table" STRUCT(weekday VARCHAR, "time" VARCHAR))[])',
    "facilities": _SERVICES,
    "features": _SERVICES,
    "activities": _SERVICES,
    "promotion": "STRUCT(id VARCHAR, name VARCHAR, title VARCHAR, kind VARCHAR)",
}
_MOVED = {
    "location_id": "id",
    "club_name": "name",
    "address_first_line": "address.first_line",
    "address_second_line": "address.second_line",
    "city_state": "address.third_line",
    "latitude": "address.position.latitude",
    "longitude": "address.position.longitude",
}
_FIELDS_SQL = ", ".join(
    f"CAST(json_extract(loc, '$.{field}') AS {_TYPED[field]}) AS {field}"
    if field in _TYPED
    else f"json_extract_string(loc, '$.{_MOVED.get(field, field)}') AS {field}"
    for field in clubs.LISTING_FIELDS
    if field not in ("source_url", "scraped_at")
)
CRAWL_TO_DASHBOARD_SQL = f"""
WITH bronze_records AS MATERIALIZED (
  SELECT {_FIELDS_SQL}, url AS source_url,
    strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS scraped_at,
    year(local) AS year, month(local) AS month, day(local) AS day
  FROM (SELECT *, timezone('UTC', fetched_at) + INTERVAL 1 HOUR AS local FROM {crawl.LOCATIONS_SQL})
  WHERE json_type(loc) <> 'NULL')
SELECT m.run_date, n.n_messages, t.n_failed_tests, m.* EXCLUDE (run_date)
FROM ({dashboard.DASHBOARD_MEASURES_SQL}) m
JOIN (SELECT make_date(year, month, day) AS run_date, count(*) AS n_messages FROM bronze_records GROUP BY ALL) n USING (run_date)
JOIN (SELECT run_date, count(*) FILTER (WHERE NOT passed) AS n_failed_tests
      FROM ({gold.GOLD_DATA_TESTS_SQL}) GROUP BY run_date) t USING (run_date)
"""
