"""The warehouse's six silver tables, kept current by loading changed rows only.

Each run date's silver rows are compared with those of the run date before. Only rows that
were added, changed or removed are written, and all tables of a run become visible in one step
(see ``sources.kept_tables``). In the catalog, ``<table>_changes`` holds these rows and the view
``<table>`` the current table. Where settings name an external database, its tables get the same
changes, day by day.

A run reads only run dates that are new or have late records since they were loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake import clubs
from venuelake.functions.parse import run_date
from venuelake.operators.changes import row_changes
from venuelake.operators.dedupe import union_by_name
from venuelake.plans import silver
from venuelake.session import ensure_checkpoint_dir, new_run_dir, use_utc
from venuelake.sources.database import Database, merge_statements
from venuelake.sources.kept_tables import DAYS, finish_run, finished_runs, first_changed_day, first_day, last_day, new_run, read_runs
from venuelake.sources.snapshots import run_dates_of
from venuelake.sources.tables import read_bronze_records

REPORT = "report"
KINDS = ["inserted", "updated", "deleted"]
APPLIED = "LOADED_DAYS"


class LoadFailure(RuntimeError):
    """Raised when a table doesn't hold the silver rows after loading."""


def _keys(table: str) -> list[str]:
    return [key.upper() for key in clubs.SILVER_GRAINS[table]]


def table_on(spark: SparkSession, root: str, runs: Sequence[str], table: str, day: dt.date | None = None) -> DataFrame:
    """A warehouse table as it was after ``day`` was loaded; by default as it is now."""
    changes = read_runs(spark, root, table, runs, "RUN_DATE")
    if day is not None:
        changes = changes.where(F.col("RUN_DATE") <= F.lit(day))
    keys = _keys(table)
    columns = [c for c in changes.columns if c not in ("RUN_DATE", "CHANGE")]
    values = [c for c in columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct("CHANGE", *values), "RUN_DATE").alias("_last"))
    return latest.where("_last.CHANGE <> 'deleted'").select(*keys, "_last.*").select(*columns)


def _write_changes(spark: SparkSession, root: str, run: str, table: str, rows: DataFrame, days: list[dt.date], before: Sequence[str]) -> None:
    """Write what each of ``days`` changes in one table, starting from the state before the first."""
    rows = rows.toDF(*[c.upper() for c in rows.columns])
    steps = spark.createDataFrame([(day, k + 1) for k, day in enumerate(days)], "RUN_DATE date, _STEP int")
    states = rows.join(steps, "RUN_DATE").drop("RUN_DATE")
    if before:
        known = table_on(spark, root, before, table, days[0] - dt.timedelta(days=1))
        states = states.unionByName(known.withColumn("_STEP", F.lit(0)))
    changes = row_changes(states, _keys(table), "_STEP", len(days)).where("change <> 'unchanged'")
    changes = changes.join(steps, "_STEP").drop("_STEP").withColumnRenamed("change", "CHANGE")
    changes.write.parquet(f"{root}/{table}/{run}")


def _load_report(spark: SparkSession, root: str, run: str, tables: dict[str, DataFrame], days: list[dt.date], before: Sequence[str]) -> DataFrame:
    """Rows per day and table by what happened to them, with the day's silver rows as ``n_source``."""
    names = spark.createDataFrame([(day, name) for day in days for name in tables], "run_date date, table_name string")
    counts, sources = [], []
    for name, rows in tables.items():
        sources.append(rows.groupBy("run_date").agg(F.count("*").alias("n_source")).withColumn("table_name", F.lit(name)))
        written = spark.read.schema("CHANGE string, RUN_DATE date").parquet(f"{root}/{name}/{run}")
        counts.append(
            written.groupBy(F.col("RUN_DATE").alias("run_date"))
            .agg(*[F.count_if(F.col("CHANGE") == kind).alias(f"n_{kind}") for kind in KINDS])
            .withColumn("table_name", F.lit(name))
        )
    grain = ["run_date", "table_name"]
    found = names.join(union_by_name(counts), grain, "left").join(union_by_name(sources), grain, "left").fillna(0)
    at_start = F.lit(0)
    if before:
        earlier = read_runs(spark, root, REPORT, before, "run_date").where(F.col("run_date") < F.lit(days[0]))
        start = earlier.groupBy("table_name").agg(F.max_by("n_target", "run_date").alias("_start"))
        found, at_start = found.join(start, "table_name", "left"), F.coalesce("_start", F.lit(0))
    so_far = Window.partitionBy("table_name").orderBy("run_date")
    found = found.withColumn("n_target", at_start + F.sum(F.col("n_inserted") - F.col("n_deleted")).over(so_far))
    found = found.withColumn("n_unchanged", F.col("n_target") - F.col("n_inserted") - F.col("n_updated"))
    return found.select(*grain, "n_inserted", "n_updated", "n_deleted", "n_unchanged", "n_target", "n_source")


def load_changes(spark: SparkSession, bronze: DataFrame, root: str) -> list[str]:
    """Load every run date of ``bronze`` that the tables under ``root`` don't have as it is now.

    Returns the finished runs. Without such a day nothing is written. Raises ``LoadFailure``,
    and leaves the tables as they were, if a table's rows don't come to its silver rows.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    runs = finished_runs(spark, root)
    bronze = bronze.withColumn("_day", run_date())
    records = bronze.groupBy(F.col("_day").alias("run_date")).agg(F.count("*").alias("n_records")).checkpoint()
    since = first_changed_day(spark, root, runs, records)
    if since is None:
        return runs
    latest = silver.latest_listings(bronze.where(F.col("_day") >= F.lit(since)).drop("_day")).checkpoint()
    tables = silver.silver_tables_from(latest)
    days = run_dates_of(latest)
    run = new_run(spark, root, since, days[-1])
    for name, rows in tables.items():
        _write_changes(spark, root, run, name, rows, days, runs)
    report = _load_report(spark, root, run, tables, days, runs).checkpoint()
    wrong = report.where("n_target <> n_source").first()
    if wrong:
        raise LoadFailure(f"{wrong['table_name']} has {wrong['n_target']} rows on {wrong['run_date']}, silver {wrong['n_source']}")
    report.drop("n_source").coalesce(1).write.parquet(f"{root}/{REPORT}/{run}")
    records.where(F.col("run_date") >= F.lit(since)).coalesce(1).write.parquet(f"{root}/{DAYS}/{run}")
    finish_run(spark, root, run)
    return finished_runs(spark, root)


def load_report(spark: SparkSession, root: str, runs: Sequence[str]) -> DataFrame:
    """What each run date changed in each table, over all runs."""
    return read_runs(spark, root, REPORT, runs, "run_date")


def attach(spark: SparkSession, root: str, runs: Sequence[str], database: str) -> None:
    """Show the tables in the catalog: the table ``<table>_changes`` and the view ``<table>`` of its current rows.

    Only metadata changes: each run is a partition, whose folder was written by the load.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in clubs.SILVER_TABLES:
        name = f"{database}.{table}_changes"
        columns = spark.read.parquet(f"{root}/{table}/{runs[-1]}").schema
        if not spark.catalog.tableExists(name):
            listed = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns)
            spark.sql(f"CREATE TABLE {name} ({listed}, `LOAD` string) USING parquet PARTITIONED BY (`LOAD`) LOCATION '{root}/{table}'")
        shown = {row[0].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for run in shown - set(runs):
            spark.sql(f"ALTER TABLE {name} DROP PARTITION (`LOAD` = '{run}')")  # the table is external: files stay
        added = [f"PARTITION (`LOAD` = '{run}') LOCATION '{root}/{table}/{run}'" for run in runs if run not in shown]
        if added:
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
        replaced = "".join(
            f" AND NOT (`LOAD` = '{run}' AND RUN_DATE >= DATE'{first_day(later).isoformat()}')"
            for run, later in zip(runs, runs[1:], strict=False)
            if last_day(run) >= first_day(later)
        )
        keys = ", ".join(_keys(table))
        values = ", ".join(["CHANGE", *[c for c in columns.names if c not in (*_keys(table), "CHANGE", "RUN_DATE")]])
        shown_columns = ", ".join(c if c in _keys(table) else f"_last.{c}" for c in columns.names if c not in ("CHANGE", "RUN_DATE"))
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT {shown_columns} FROM ("
            f"SELECT {keys}, max_by(struct({values}), RUN_DATE) AS _last FROM {name} WHERE true{replaced} GROUP BY {keys}"
            f") WHERE _last.CHANGE <> 'deleted'"
        )


def update_database(spark: SparkSession, root: str, runs: Sequence[str], target: Database) -> list[dt.date]:
    """Bring an external database's tables to each later run date in turn; returns the days applied.

    Only rows that differ are sent and touched. A day's tables change in one transaction with the
    note in ``LOADED_DAYS`` that it is done, so a stopped run goes on with the day it was at. The
    latest day is compared again on every run, which takes up late records. Missing tables are made.
    """
    report = load_report(spark, root, runs)
    days = run_dates_of(report)
    target.append(spark.createDataFrame([], "RUN_DATE date"), APPLIED)
    done = target.read(spark, APPLIED).agg(F.max("RUN_DATE")).first()[0]
    waiting = [day for day in days if done is None or day >= done]
    for day in waiting:
        statements = []
        for table in clubs.SILVER_TABLES:
            wanted, name = table_on(spark, root, runs, table, day), table.upper()
            target.append(wanted.limit(0), name)
            stored = target.read(spark, name).select(*wanted.columns)
            states = stored.withColumn("_STEP", F.lit(0)).unionByName(wanted.withColumn("_STEP", F.lit(1)))
            changes = row_changes(states, _keys(table), "_STEP", 1).where("change <> 'unchanged'")
            changes = changes.drop("_STEP").withColumnRenamed("change", "CHANGE")
            target.replace(changes, f"{name}_STAGED")
            statements += merge_statements(target.name(name), target.name(f"{name}_STAGED"), _keys(table), wanted.columns)
        if day != done:
            statements.append(f"INSERT INTO {target.name(APPLIED)} (\"RUN_DATE\") VALUES (DATE '{day.isoformat()}')")
        target.execute(spark, statements)
        expected = {r["table_name"]: r["n_target"] for r in report.where(F.col("run_date") == F.lit(day)).collect()}
        for table, n_rows in expected.items():
            found = target.read(spark, table.upper()).count()
            if found != n_rows:
                raise LoadFailure(f"{table} has {found} rows in the database after {day}, silver {n_rows}")
    return waiting


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load what each run date adds, changes or removes in the warehouse's six silver tables.

    Give the same ``root`` every day; without one the tables start afresh in a folder of this run.
    ``database`` names the catalog database that shows them. ``settings`` (see ``sources.database``)
    name an external database that gets the same tables.
    """
    root = root or new_run_dir(spark, "warehouse-changes")
    runs = load_changes(spark, read_bronze_records(spark, data_dir), root)
    if runs:
        attach(spark, root, runs, database or "warehouse_" + root.rstrip("/").rpartition("/")[2][:12].replace("-", "_"))
        if settings:
            update_database(spark, root, runs, Database(settings))
    return load_report(spark, root, runs)


# Reference SQL (DuckDB): consecutive run dates compared pair by pair.


def _changes_sql(table: str) -> str:
    keys = clubs.SILVER_GRAINS[table]
    same = " AND ".join(f"n.{key} IS NOT DISTINCT FROM o.{key}" for key in keys)
    return f"""
SELECT d.run_date, '{table}' AS table_name,
  (SELECT count(*) FROM {table} n WHERE n.run_date = d.run_date AND NOT EXISTS (
    SELECT 1 FROM {table} o WHERE o.run_date = d.previous AND {same})) AS n_inserted,
  (SELECT count(*) FROM {table} n JOIN {table} o ON o.run_date = d.previous AND {same}
    WHERE n.run_date = d.run_date AND n.content IS DISTINCT FROM o.content) AS n_updated,
  (SELECT count(*) FROM {table} o WHERE o.run_date = d.previous AND NOT EXISTS (
    SELECT 1 FROM {table} n WHERE n.run_date = d.run_date AND {same})) AS n_deleted,
  (SELECT count(*) FROM {table} n WHERE n.run_date = d.run_date) AS n_target
FROM run_dates d"""


_STATES_SQL = ", ".join(
    f"{name} AS MATERIALIZED (SELECT s.run_date, {', '.join(f's.{key}' for key in clubs.SILVER_GRAINS[name])}, "
    f"regexp_replace(CAST(to_json(s) AS VARCHAR), '\"run_date\":\"[^\"]*\"', '') AS content FROM ({sql}) s)"
    for name, sql in silver.SILVER_TABLES_SQL.items()
)

WAREHOUSE_INCREMENTAL_LOAD_SQL = f"""
WITH {_STATES_SQL},
run_dates AS (
  SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous
  FROM (SELECT DISTINCT make_date(year, month, day) AS run_date FROM bronze_records)),
changes AS ({" UNION ALL ".join(_changes_sql(name) for name in silver.SILVER_TABLES_SQL)})
SELECT run_date, table_name, n_inserted, n_updated, n_deleted, n_target - n_inserted - n_updated AS n_unchanged, n_target
FROM changes
"""
