"""The daily snapshot pipeline: bronze -> silver (Parquet per table and day)
-> warehouse tables -> gold models -> data tests -> dashboard measures.

Every stage takes the run dates as an argument (never the clock) and
replaces exactly those days in its output, so rerunning a day, also after a
failure part-way, gives the same tables. The latest listings are
checkpointed once to the reliable checkpoint folder and all six silver
tables are derived from that copy.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake import clubs
from venuelake.operators.dedupe import union_by_name
from venuelake.operators.profile import duplicate_keys, duplicate_summary, null_profile, profile_shape
from venuelake.operators.quality import run_checks
from venuelake.plans import dashboard, gold, silver
from venuelake.plans.streams import land_topic
from venuelake.session import ensure_checkpoint_dir, new_run_dir, use_utc
from venuelake.sources.bronze import read_bronze_lines
from venuelake.sources.snapshots import publish_table, read_days, run_dates_of, write_days
from venuelake.sources.tables import read_bronze_records

log = logging.getLogger(__name__)
BY = ["run_date"]
T = TypeVar("T")


class DataTestFailure(RuntimeError):
    """Raised at the end of a run when any data test failed."""


def with_retry(stage: str, action: Callable[[], T], attempts: int = 2) -> T:
    """Run a stage, retrying it once when it raises."""
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except DataTestFailure:
            raise
        except Exception:
            if attempt == attempts:
                raise
            log.warning("stage %s failed, retrying", stage, exc_info=True)
    raise AssertionError("unreachable")


def _bronze_days(bronze: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    if days is None:
        return bronze
    # Filter on the partition-style columns so the scan can prune files.
    keep = F.lit(False)
    for day in days:
        keep = keep | ((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))
    return bronze.where(keep)


@dataclass
class SilverRun:
    days: list[dt.date]
    counts: DataFrame
    profiles: dict[str, DataFrame]


def files_per_day(latest: DataFrame, rows_per_file: int) -> int:
    """Files per table and day so that a file holds about ``rows_per_file``
    club rows on the busiest day (child tables hold a few rows per club)."""
    busiest = latest.groupBy(*BY).count().agg(F.max("count")).first()[0] or 0
    return max(1, -(-busiest // rows_per_file))


def write_silver(
    spark: SparkSession,
    bronze: DataFrame,
    silver_root: str,
    days: Sequence[dt.date] | None,
    rows_per_file: int = 1_000_000,
) -> tuple[DataFrame, dict[str, DataFrame], list[dt.date]]:
    """Write the six silver tables of ``bronze``, replacing the folders of ``days``.

    Returns the latest listings, the written tables and the days.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    latest = silver.latest_listings(bronze).checkpoint()
    days = sorted(run_dates_of(latest) if days is None else days)
    spread = files_per_day(latest, rows_per_file)
    for name, df in silver.silver_tables_from(latest).items():
        write_days(df, silver_root, name, days, files_per_day=spread, spread_by="location_id")
    return latest, {name: read_days(spark, silver_root, name, days) for name in clubs.SILVER_TABLES}, days


def bronze_to_silver_run(
    spark: SparkSession,
    bronze: DataFrame,
    silver_root: str,
    days: Sequence[dt.date] | None = None,
    rows_per_file: int = 1_000_000,
) -> SilverRun:
    """Write the six silver tables for ``days`` (default: every bronze day).

    Returns per-day row and distinct-key counts read back from the written
    Parquet, plus row, null and duplicate-key profiles of bronze and silver.
    """
    scoped = _bronze_days(bronze, days)
    latest, written, days = write_silver(spark, scoped, silver_root, days, rows_per_file)
    counts = silver_counts(written, days, spark)
    keyed = scoped.withColumn("run_date", F.make_date("year", "month", "day"))
    profiles = {
        "bronze_shape": profile_shape(keyed, clubs.KEY_TEXT, BY, len(clubs.LISTING_FIELDS)),
        "bronze_nulls": null_profile(keyed, clubs.LISTING_FIELDS, BY),
        "bronze_duplicate_keys": duplicate_keys(keyed, [clubs.KEY_TEXT], BY).groupBy(*BY).agg(
            F.count(F.lit(1)).alias("n_keys"), F.sum("n").alias("n_rows")
        ),
        "silver_nulls": null_profile(written["clubs"], clubs.SILVER_CLUB_COLUMNS[1:], BY),
        "silver_duplicates": duplicate_summary(written, clubs.SILVER_GRAINS, latest.select(*BY), BY),
    }
    # The profiles are reported beside silver as one long table, one folder
    # per day. It holds a few rows per run date and column, so one task
    # writes it.
    write_days(profile_report(profiles).coalesce(1), silver_root, "_profiles", days)
    return SilverRun(days, counts, profiles)


def read_landed_bronze(
    spark: SparkSession, landed_root: str, silver_root: str, days: Sequence[dt.date] | None = None
) -> tuple[DataFrame, DataFrame, list[dt.date]]:
    """Good landed lines as bronze records, after setting the bad ones aside.

    Bad lines go to ``bad_lines`` beside the silver tables, one folder per
    run date. Returns the records, the bad lines and the run dates: ``days``,
    or every day that has a line.
    """
    records, rejected = read_bronze_lines(spark, landed_root, days)
    if days is None:
        lines = spark.read.text(landed_root)
        days = run_dates_of(lines.select(F.make_date("year", "month", "day").alias("run_date")))
    bad = rejected.select(F.make_date("year", "month", "day").alias("run_date"), "line")
    write_days(bad, silver_root, "bad_lines", days)
    return records, read_days(spark, silver_root, "bad_lines", days), days


def landed_to_silver_run(
    spark: SparkSession, landed_root: str, silver_root: str, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Build the silver tables from landed JSON lines; rows and keys per table and day.

    ``bad_lines`` is reported as a table of its own, without keys.
    """
    use_utc(spark)
    records, bad, days = read_landed_bronze(spark, landed_root, silver_root, days)
    _, written, _ = write_silver(spark, records, silver_root, days)
    n_bad = _days_frame(spark, days).join(bad.groupBy(*BY).count(), BY, "left").select(
        *BY,
        F.lit("bad_lines").alias("table_name"),
        F.coalesce("count", F.lit(0)).alias("n_rows"),
        F.lit(None).cast("bigint").alias("n_keys"),
    )
    return silver_counts(written, days, spark).unionByName(n_bad)


def profile_report(profiles: dict[str, DataFrame]) -> DataFrame:
    """All profiles as ``(run_date, profile, column_name, measure, value)``."""
    parts = []
    for name, df in profiles.items():
        label = next((c for c in ("column_name", "table_name") if c in df.columns), None)
        measures = [c for c in df.columns if c not in (*BY, "column_name", "table_name")]
        long = df.unpivot([*BY, label] if label else BY, measures, "measure", "value")
        parts.append(long.select(
            *BY,
            F.lit(name).alias("profile"),
            (F.col(label) if label else F.lit(None).cast("string")).alias("column_name"),
            "measure",
            F.col("value").cast("bigint").alias("value"),
        ))
    return union_by_name(parts)


def _days_frame(spark: SparkSession, days: Sequence[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], "run_date DATE")


def silver_counts(written: dict[str, DataFrame], days: Sequence[dt.date], spark: SparkSession) -> DataFrame:
    """Rows and distinct keys (null counted once) per table and day; tables
    are reported as ``silver_<table>``."""
    parts = [
        df.groupBy(*BY).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("location_id")).alias("n_keys"),
        ).withColumn("table_name", F.lit(f"silver_{name}"))
        for name, df in written.items()
    ]
    names = F.array(*[F.lit(f"silver_{n}") for n in written])
    expected = _days_frame(spark, days).select(*BY, F.explode(names).alias("table_name"))
    return expected.join(union_by_name(parts), [*BY, "table_name"], "left").select(
        *BY, "table_name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
    )


def load_warehouse(
    spark: SparkSession,
    silver_root: str,
    database: str,
    warehouse_root: str,
    days: Sequence[dt.date],
) -> DataFrame:
    """Load each day's six silver tables into catalog tables and reconcile.

    Reads only the days' Parquet parts (failing when a day has none), loads
    them with upper-case column names and compares row counts per day.
    """
    parts = []
    for name in clubs.SILVER_TABLES:
        source = read_days(spark, silver_root, name, days)
        publish_table(source, spark, database, name, f"{warehouse_root}/{name}", days)
        n_source = source.groupBy(*BY).agg(F.count(F.lit(1)).alias("n_source"))
        target = spark.table(f"{database}.{name}").where(F.col("RUN_DATE").isin(list(days)))
        n_target = target.groupBy(F.col("RUN_DATE").alias("run_date")).agg(
            F.count(F.lit(1)).alias("n_target")
        )
        expected = _days_frame(spark, days).withColumn("table_name", F.lit(name))
        parts.append(
            expected.join(n_source, BY, "left").join(n_target, BY, "left").select(
                *BY, "table_name",
                F.coalesce("n_source", F.lit(0)).cast("bigint").alias("n_source"),
                F.coalesce("n_target", F.lit(0)).cast("bigint").alias("n_target"),
            )
        )
    report = union_by_name(parts).withColumn("ok", F.col("n_source") == F.col("n_target"))
    return report


def warehouse_silver(spark: SparkSession, database: str, days: Sequence[dt.date]) -> dict[str, DataFrame]:
    """The loaded warehouse tables, with silver column names, for ``days``."""
    out = {}
    for name in clubs.SILVER_TABLES:
        table = spark.table(f"{database}.{name}").where(F.col("RUN_DATE").isin(list(days)))
        out[name] = table.toDF(*[c.lower() for c in table.columns])
    return out


@dataclass
class SnapshotRun:
    report: DataFrame
    tests: DataFrame
    measures: DataFrame
    failed_days: list[dt.date]


def run_daily_snapshot(
    spark: SparkSession,
    bronze: DataFrame,
    root: str,
    days: Sequence[dt.date] | None = None,
    database: str = "warehouse",
    fail_on_test_failure: bool = True,
) -> SnapshotRun:
    """Run every stage for ``days`` (default: every day present in bronze).

    Silver is written first, then loaded, then the models are built and
    tested; models and measures of a day are published only when all of its
    30 tests pass. Each stage is retried once. With ``fail_on_test_failure``
    the run raises :class:`DataTestFailure` after reporting.
    """
    use_utc(spark)
    silver_run = with_retry("silver", lambda: bronze_to_silver_run(spark, bronze, f"{root}/silver", days))
    days = silver_run.days
    loaded = with_retry(
        "load", lambda: load_warehouse(spark, f"{root}/silver", database, f"{root}/warehouse", days)
    )
    if loaded.where(~F.col("ok")).limit(1).count():
        raise RuntimeError("warehouse load did not reconcile")
    silver_tables = warehouse_silver(spark, database, days)
    gold.register_views(gold.staging_views(silver_tables))
    models = gold.gold_models_from(silver_tables)
    gold.register_views(models)
    periods = _days_frame(spark, days)
    tests = with_retry(
        "tests", lambda: run_checks(models, gold.data_test_rules(), periods, BY).checkpoint()
    )
    failed = tests.groupBy(*BY).agg(F.count_if(~F.col("passed")).cast("bigint").alias("n_rows"))
    failed_days = [r[0] for r in failed.where(F.col("n_rows") > 0).select(*BY).collect()]
    passed_days = [d for d in days if d not in set(failed_days)]
    measures = dashboard.dashboard_measures_from(models)
    if passed_days:
        def publish() -> None:
            for name, df in models.items():
                write_days(df, f"{root}/gold", name, passed_days)
            write_days(measures, f"{root}/gold", "dashboard_measures", passed_days)

        with_retry("publish", publish)
    report = union_by_name([
        silver_run.counts.select(*BY, F.lit("silver").alias("stage"), F.col("table_name").alias("name"), "n_rows"),
        gold.model_counts(models, periods).select(*BY, F.lit("gold").alias("stage"), F.col("model").alias("name"), "n_rows"),
        failed.select(*BY, F.lit("tests").alias("stage"), F.lit("failed").alias("name"), "n_rows"),
    ])
    run = SnapshotRun(report, tests, measures, failed_days)
    if fail_on_test_failure and failed_days:
        raise DataTestFailure(f"data tests failed on {len(failed_days)} run date(s)")
    return run


# Query entry points.


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every bronze day's silver tables; per-day rows and keys."""
    root = new_run_dir(spark, "silver")
    return bronze_to_silver_run(spark, read_bronze_records(spark, data_dir), root).counts


def landed_lines_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as JSON lines, set bad lines aside and build silver from the files."""
    root = new_run_dir(spark, "landed-silver")
    land_topic(spark, data_dir, root)
    return landed_to_silver_run(spark, f"{root}/bronze", f"{root}/silver")


def silver_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, load it into warehouse tables and reconcile counts."""
    run = new_run_dir(spark, "warehouse")
    silver_run = bronze_to_silver_run(spark, read_bronze_records(spark, data_dir), f"{run}/silver")
    database = "warehouse_" + run.rsplit("/", 1)[-1][:12]
    return load_warehouse(spark, f"{run}/silver", database, f"{run}/warehouse", silver_run.days)


def daily_snapshot_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run date end to end; rows per stage, including failed tests."""
    run = new_run_dir(spark, "daily-snapshot")
    database = "snapshot_" + run.rsplit("/", 1)[-1][:12]
    bronze = read_bronze_records(spark, data_dir)
    result = run_daily_snapshot(spark, bronze, run, database=database, fail_on_test_failure=False)
    return result.report


# Reference SQL (DuckDB) for the pipeline reports, over the silver and gold
# reference SQL; used by the tests as an independent check.

_SILVER_SQL = {
    "clubs": silver.SILVER_CLUBS_SQL,
    "facilities": silver.SILVER_FACILITIES_SQL,
    "features": silver.SILVER_FEATURES_SQL,
    "activities": silver.SILVER_ACTIVITIES_SQL,
    "club_plans": silver.SILVER_CLUB_PLANS_SQL,
    "schedules": silver.SILVER_SCHEDULES_SQL,
}

_SILVER_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT run_date, 'silver_{name}' AS table_name, count(*) AS n_rows, "
    f"count(DISTINCT location_id) + max(CASE WHEN location_id IS NULL THEN 1 ELSE 0 END) AS n_keys "
    f"FROM ({sql}) GROUP BY run_date"
    for name, sql in _SILVER_SQL.items()
)

BRONZE_TO_SILVER_SQL = f"""
WITH run_dates AS (SELECT DISTINCT make_date(year, month, day) AS run_date FROM bronze_records),
names AS (SELECT unnest([{", ".join(f"'silver_{n}'" for n in _SILVER_SQL)}]) AS table_name),
counts AS ({_SILVER_COUNTS_SQL})
SELECT d.run_date, names.table_name, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_keys, 0) AS n_keys
FROM run_dates d CROSS JOIN names LEFT JOIN counts c USING (run_date, table_name)
"""

SILVER_TO_WAREHOUSE_SQL = f"""
SELECT run_date, substr(table_name, 8) AS table_name, n_rows AS n_source, n_rows AS n_target, true AS ok
FROM ({BRONZE_TO_SILVER_SQL})
"""

DAILY_SNAPSHOT_RUN_SQL = f"""
SELECT run_date, 'silver' AS stage, table_name AS name, n_rows FROM ({BRONZE_TO_SILVER_SQL})
UNION ALL SELECT run_date, 'gold', model, n_rows FROM ({gold.BUILD_GOLD_MODELS_SQL})
UNION ALL SELECT run_date, 'tests', 'failed', count(*) FILTER (WHERE NOT passed)
  FROM ({gold.GOLD_DATA_TESTS_SQL}) GROUP BY run_date
"""
