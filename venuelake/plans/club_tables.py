"""The daily job that keeps two club tables up to date: current state and
version history.

A run reads only run dates that wait to be applied, however many there are, and
works on one row per known club and one per club and new day. When records landed
on a run date after it was applied, the runs from that day on are done again. The
parts it writes (see ``sources.kept_tables``):

* ``clubs``: every club's current state, with its open version. Only the
  newest part is read; a storage rule may expire older ones.
* ``closed``: versions that this run closed. All parts together are the history.
* ``report``: what each run date changed.
* ``days``: the number of bronze records applied per run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake import clubs
from venuelake.functions.parse import run_date
from venuelake.operators.dedupe import latest_per_key
from venuelake.operators.history import type2_versions
from venuelake.plans import silver
from venuelake.session import ensure_checkpoint_dir, use_utc
from venuelake.sources.kept_tables import (
    DAYS,
    finished_runs,
    first_changed_day,
    first_day,
    last_day,
    read_runs,
    write_run,
)

KEY = "location_id"
PERIOD = "run_date"
TRACKED = list(clubs.TRACKED_ATTRIBUTES)


def merge_club_state(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Upsert silver club rows into the current state, one row per club.

    A stored row is replaced only by a later ``scraped_at``; a row without
    one never replaces a row with one; on equal times the later run date
    wins. The merge is order-independent and idempotent, so rerunning a day
    or applying days in another order gives the same table.
    """
    combined = day_rows.where(F.col(KEY).isNotNull()).select(*clubs.SILVER_CLUB_COLUMNS)
    if state is not None:
        combined = state.select(*clubs.SILVER_CLUB_COLUMNS).unionByName(combined)
    order = [F.col("scraped_at").isNotNull(), F.col("scraped_at"), F.col(PERIOD)]
    return latest_per_key(combined, [KEY], order).select(*clubs.SILVER_CLUB_COLUMNS)


def _day_report(seen: DataFrame, run_dates: DataFrame, n_before: int) -> DataFrame:
    """Per run date: new, changed, unchanged and stale clubs, and clubs known afterwards.

    ``seen`` has ``known`` rows for the clubs as they stood before.
    """
    order = Window.partitionBy(KEY).orderBy(PERIOD)
    attributes = F.struct(*TRACKED)
    previous, stored = F.col("_previous"), F.col("_stored")
    rows = seen.select(
        PERIOD,
        "known",
        "scraped_at",
        attributes.alias("_attributes"),
        F.lag(attributes).over(order).alias("_previous"),
        F.max("scraped_at").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_stored"),
    ).where(~F.col("known"))
    same = previous.eqNullSafe(F.col("_attributes"))
    counts = rows.groupBy(PERIOD).agg(
        F.count("*").alias("n_clubs"),
        F.count_if(previous.isNull()).alias("n_new"),
        F.count_if(previous.isNotNull() & ~same).alias("n_changed"),
        F.count_if(previous.isNotNull() & same).alias("n_unchanged"),
        F.count_if(stored.isNotNull() & (F.col("scraped_at").isNull() | (stored > F.col("scraped_at")))).alias("n_stale"),
    )
    columns = [c for c in counts.columns if c != PERIOD]
    filled = run_dates.join(counts, PERIOD, "left").select(PERIOD, *[F.coalesce(c, F.lit(0)).alias(c) for c in columns])
    # One row per run date, so a window over all of them stays small.
    return filled.withColumn("n_current", F.lit(n_before) + F.sum("n_new").over(Window.orderBy(PERIOD)))


def apply_new_days(spark: SparkSession, bronze: DataFrame, root: str) -> list[str]:
    """Apply the run dates of ``bronze`` that the tables under ``root`` don't have as they are now.

    Returns the finished runs, which the readers below take. Without such run
    dates nothing is written, except for a first run, which makes the tables.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    runs = finished_runs(spark, root)
    records = bronze.groupBy(run_date().alias(PERIOD)).agg(F.count("*").alias("n_records")).checkpoint()
    since = first_changed_day(spark, root, runs, records)
    if runs and since is None:
        return runs
    since = since or dt.date(1970, 1, 1)
    while runs and last_day(runs[-1]) >= since:  # its tables hold a day that has changed
        since = min(since, first_day(runs[-1]))
        runs = runs[:-1]
    known, n_before = None, 0
    if runs:
        known = read_runs(spark, root, "clubs", runs[-1:])
        n_before = read_runs(spark, root, "report", runs[-1:]).agg(F.max("n_current")).first()[0]
    bronze = bronze.where((F.col("year") >= since.year) & (run_date() >= F.lit(since)))
    latest = silver.latest_listings(bronze, silver.CLUB_FIELDS).checkpoint()
    rows = silver.silver_clubs_from(latest).where(F.col(KEY).isNotNull())

    seen = rows.select(KEY, PERIOD, *TRACKED, "scraped_at", F.lit(False).alias("known"))
    if known is not None:
        before = known.select(KEY, F.col("valid_from").alias(PERIOD), "tracked.*", "scraped_at", F.lit(True).alias("known"))
        seen = before.unionByName(seen)
    versions = type2_versions(seen, KEY, PERIOD, TRACKED)
    still_open = versions.where("is_current").select(KEY, "valid_from", F.struct(*TRACKED).alias("tracked"))
    tables = {
        "clubs": merge_club_state(known, rows).join(still_open, KEY),
        "closed": versions.where("not is_current"),
        "report": _day_report(seen, latest.select(PERIOD).distinct(), n_before or 0).coalesce(1),
        DAYS: records.where(F.col(PERIOD) >= F.lit(since)).coalesce(1),
    }
    last = records.agg(F.max(PERIOD)).first()[0] or since
    return [*runs, write_run(spark, root, tables, since, last)]


def current_state(spark: SparkSession, root: str, runs: list[str]) -> DataFrame:
    """Each club's most recently scraped silver row."""
    return read_runs(spark, root, "clubs", runs[-1:]).select(*clubs.SILVER_CLUB_COLUMNS)


def version_history(spark: SparkSession, root: str, runs: list[str]) -> DataFrame:
    """All versions of every club's tracked attributes, closed ones and open ones."""
    closed = read_runs(spark, root, "closed", runs)
    still_open = read_runs(spark, root, "clubs", runs[-1:]).select(
        KEY, "valid_from", F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"), "tracked.*"
    )
    return closed.unionByName(still_open)


def change_report(spark: SparkSession, root: str, runs: list[str]) -> DataFrame:
    """What each applied run date changed."""
    return read_runs(spark, root, "report", runs)
