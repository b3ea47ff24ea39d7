"""Club history across run dates: presence, price changes, type-2 versions,
openings and closures, service changes, promotion periods and the merged
current state.

History uses the silver club rows of every run date with a non-null key; a
club's appearances are the run dates on which it has a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake import clubs
from venuelake.operators.dedupe import union_by_name
from venuelake.operators.history import (
    appear_disappear,
    consecutive_runs,
    period_index,
    presence,
    set_changes,
    value_changes,
)
from venuelake.plans import club_tables, silver
from venuelake.session import new_run_dir
from venuelake.sources.tables import read_bronze_records

KEY = "location_id"
PERIOD = "run_date"


def _club_rows(spark: SparkSession, data_dir: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Latest listings (materialised once, as several branches read them)
    and the run dates present in bronze."""
    latest = silver.load_latest(spark, data_dir, fields, shared=True)
    return latest, latest.select(PERIOD)


def _silver_club_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    latest, periods = _club_rows(spark, data_dir, silver.CLUB_FIELDS)
    return silver.silver_clubs_from(latest).where(F.col(KEY).isNotNull()), periods


def club_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last run date of each club, its appearances and the run dates it missed in
    between.
    """
    latest, periods = _club_rows(spark, data_dir, [])
    appearances = latest.where(F.col(KEY).isNotNull()).select(KEY, PERIOD)
    out = presence(appearances, KEY, PERIOD, period_index(periods, PERIOD))
    return out.select(
        KEY,
        F.col("first_period").alias("first_run_date"),
        F.col("last_period").alias("last_run_date"),
        F.col("n_periods").alias("n_run_dates"),
        "n_missing",
    )


def club_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a headline price between consecutive appearances."""
    return price_changes_from(_silver_club_history(spark, data_dir)[0])


def price_changes_from(rows: DataFrame) -> DataFrame:
    """Price changes from silver club rows with an id."""
    labels = {column: plan for plan, _, column in clubs.PRICE_PLANS}
    prices = rows.select(KEY, PERIOD, *[F.col(c).alias(p) for c, p in labels.items()])
    long = prices.unpivot([KEY, PERIOD], list(labels.values()), "plan", "price")
    changes = value_changes(long, [KEY, "plan"], PERIOD, "price")
    return changes.select(
        KEY, "plan", PERIOD,
        F.col("previous_period").alias("previous_run_date"),
        F.col("old_value").alias("old_price"),
        F.col("new_value").alias("new_price"),
    )


def price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs per run date and plan whose headline price rose, fell, appeared or vanished."""
    rows, periods = _silver_club_history(spark, data_dir)
    changes = price_changes_from(rows).select("plan", F.col("run_date").alias(PERIOD), "old_price", "new_price")
    old, new = F.col("old_price"), F.col("new_price")
    kinds = {
        "n_rose": new > old,
        "n_fell": new < old,
        "n_appeared": old.isNull() & new.isNotNull(),
        "n_vanished": old.isNotNull() & new.isNull(),
    }
    counts = changes.groupBy(PERIOD, "plan").agg(*[F.count_if(test).alias(name) for name, test in kinds.items()])
    plans = F.explode(F.array(*[F.lit(plan) for plan, _, _ in clubs.PRICE_PLANS])).alias("plan")
    days = periods.distinct().select(PERIOD, plans)
    return days.join(counts, [PERIOD, "plan"], "left").select(
        PERIOD, "plan", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in kinds]
    )


def club_openings_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs that appear in or vanish from the listing between consecutive run dates."""
    latest, periods = _club_rows(spark, data_dir, [])
    appearances = latest.where(F.col(KEY).isNotNull()).select(PERIOD, KEY)
    return appear_disappear(appearances, KEY, PERIOD, period_index(periods, PERIOD))


def service_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service ids a club added or removed since its previous appearance."""
    latest, _ = _club_rows(spark, data_dir, [t for _, t, _ in clubs.SERVICE_KINDS])
    keyed = latest.where(F.col(KEY).isNotNull())
    parts = []
    for kind, table, prefix in clubs.SERVICE_KINDS:
        bridge = silver.silver_services_from(keyed, table, prefix)
        parts.append(
            bridge.where(F.col(f"{prefix}_id").isNotNull()).select(
                KEY, PERIOD, F.lit(kind).alias("kind"), F.col(f"{prefix}_id").alias("service_id")
            )
        )
    members = union_by_name(parts)
    appearances = keyed.select(KEY, PERIOD)
    changes = set_changes(members, appearances, KEY, PERIOD, ["kind", "service_id"])
    return changes.select(
        KEY, PERIOD, F.col("previous_period").alias("previous_run_date"), "kind", "service_id", "change"
    )


def promotion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive calendar days on which a club carried a promotion."""
    rows, _ = _silver_club_history(spark, data_dir)
    promoted = rows.where(F.col("promotion_id").isNotNull()).select(
        KEY, "promotion_id", PERIOD, "promotion_name"
    )
    islands = consecutive_runs(promoted, [KEY, "promotion_id"], PERIOD)
    return islands.groupBy(KEY, "promotion_id", "_island").agg(
        F.min(PERIOD).alias("start_date"),
        F.max(PERIOD).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.min("promotion_name").alias("promotion_name"),
    ).drop("_island")


def _kept(spark: SparkSession, data_dir: str, root: str | None) -> tuple[SparkSession, str, list[str]]:
    """Bring the kept club tables under ``root`` up to date with bronze."""
    root = root or new_run_dir(spark, "club-tables")
    return spark, root, club_tables.apply_new_days(spark, read_bronze_records(spark, data_dir), root)


def club_current_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest silver row per club over all run dates, from a table kept between runs.

    Give the same ``root`` every day and only new run dates are read; without
    one the tables start afresh in a folder of this run.
    """
    return club_tables.current_state(*_kept(spark, data_dir, root))


def club_scd2_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Type-2 history of each club's tracked attributes, from a table kept between runs.

    ``root`` is as for the current state; both jobs may share it.
    """
    return club_tables.version_history(*_kept(spark, data_dir, root))


def history_daily_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply new run dates to the kept club tables and report what each day changed."""
    return club_tables.change_report(*_kept(spark, data_dir, root))


# Reference SQL (DuckDB) for the history queries, over the silver reference
# SQL; used by the tests as an independent check.

_HISTORY = f"""
WITH s AS (SELECT * FROM ({silver.SILVER_CLUBS_SQL}) WHERE location_id IS NOT NULL),
run_dates AS (SELECT DISTINCT make_date(year, month, day) AS run_date FROM bronze_records)
"""

CLUB_PRESENCE_SQL = f"""{_HISTORY},
spans AS (SELECT location_id, min(run_date) AS f, max(run_date) AS l, count(*) AS n FROM s GROUP BY 1)
SELECT location_id, f AS first_run_date, l AS last_run_date, n AS n_run_dates,
  (SELECT count(*) FROM run_dates d WHERE d.run_date > spans.f AND d.run_date < spans.l
     AND NOT EXISTS (SELECT 1 FROM s x WHERE x.location_id = spans.location_id AND x.run_date = d.run_date))
    AS n_missing
FROM spans
"""

CLUB_PRICE_CHANGES_SQL = f"""{_HISTORY},
long AS (
  SELECT location_id, run_date, 'smart' AS plan, price_smart AS price FROM s
  UNION ALL SELECT location_id, run_date, 'black', price_black FROM s
  UNION ALL SELECT location_id, run_date, 'fit', price_fit FROM s
  UNION ALL SELECT location_id, run_date, 'black_no_commitment', price_black_no_commitment FROM s),
lagged AS (
  SELECT *, lag(run_date) OVER w AS previous_run_date, lag(price) OVER w AS old_price
  FROM long WINDOW w AS (PARTITION BY location_id, plan ORDER BY run_date))
SELECT location_id, plan, run_date, previous_run_date, old_price, price AS new_price
FROM lagged WHERE previous_run_date IS NOT NULL AND old_price IS DISTINCT FROM price
"""

CLUB_SCD2_HISTORY_SQL = f"""{_HISTORY},
tracked AS (
  SELECT *, struct_pack(club_name, city_state, opened, franchise, sales_available, price_smart,
    price_black, price_fit, price_black_no_commitment, promotion_id) AS t FROM s),
starts AS (
  SELECT *, lag(t) OVER (PARTITION BY location_id ORDER BY run_date) AS prev FROM tracked)
SELECT location_id, run_date AS valid_from,
  lead(run_date) OVER (PARTITION BY location_id ORDER BY run_date) AS valid_to,
  lead(run_date) OVER (PARTITION BY location_id ORDER BY run_date) IS NULL AS is_current,
  club_name, city_state, opened, franchise, sales_available, price_smart, price_black, price_fit,
  price_black_no_commitment, promotion_id
FROM starts WHERE prev IS NULL OR prev IS DISTINCT FROM t
"""

CLUB_OPENINGS_CLOSURES_SQL = f"""{_HISTORY},
linked AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM run_dates)
SELECT l.run_date, s.location_id, 'appeared' AS change FROM linked l JOIN s ON s.run_date = l.run_date
WHERE l.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM s p WHERE p.run_date = l.prev AND p.location_id = s.location_id)
UNION ALL
SELECT l.run_date, s.location_id, 'disappeared' FROM linked l JOIN s ON s.run_date = l.prev
WHERE NOT EXISTS (SELECT 1 FROM s c WHERE c.run_date = l.run_date AND c.location_id = s.location_id)
"""

SERVICE_CHANGES_SQL = f"""{_HISTORY},
services AS (
  SELECT DISTINCT run_date, location_id, 'facility' AS kind, facility_id AS service_id
    FROM ({silver.SILVER_FACILITIES_SQL}) WHERE facility_id IS NOT NULL AND location_id IS NOT NULL
  UNION SELECT DISTINCT run_date, location_id, 'feature', feature_id
    FROM ({silver.SILVER_FEATURES_SQL}) WHERE feature_id IS NOT NULL AND location_id IS NOT NULL
  UNION SELECT DISTINCT run_date, location_id, 'activity', activity_id
    FROM ({silver.SILVER_ACTIVITIES_SQL}) WHERE activity_id IS NOT NULL AND location_id IS NOT NULL),
appearances AS (
  SELECT location_id, run_date, lag(run_date) OVER (PARTITION BY location_id ORDER BY run_date) AS prev
  FROM s)
SELECT a.location_id, a.run_date, a.prev AS previous_run_date, x.kind, x.service_id, 'added' AS change
FROM appearances a JOIN services x ON x.location_id = a.location_id AND x.run_date = a.run_date
WHERE a.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM services y WHERE y.location_id = a.location_id AND y.run_date = a.prev
    AND y.kind = x.kind AND y.service_id = x.service_id)
UNION ALL
SELECT a.location_id, a.run_date, a.prev, x.kind, x.service_id, 'removed'
FROM appearances a JOIN services x ON x.location_id = a.location_id AND x.run_date = a.prev
WHERE NOT EXISTS (
  SELECT 1 FROM services y WHERE y.location_id = a.location_id AND y.run_date = a.run_date
    AND y.kind = x.kind AND y.service_id = x.service_id)
"""

PROMOTION_PERIODS_SQL = f"""{_HISTORY},
p AS (
  SELECT location_id, promotion_id, run_date, promotion_name,
    run_date - CAST(row_number() OVER (PARTITION BY location_id, promotion_id ORDER BY run_date) AS INTEGER) AS island
  FROM s WHERE promotion_id IS NOT NULL)
SELECT location_id, promotion_id, min(run_date) AS start_date, max(run_date) AS end_date,
  CAST(count(*) AS INTEGER) AS n_days, min(promotion_name) AS promotion_name
FROM p GROUP BY location_id, promotion_id, island
"""

HISTORY_DAILY_RUN_SQL = f"""{_HISTORY},
tracked AS (
  SELECT location_id, run_date, scraped_at, struct_pack(club_name, city_state, opened, franchise, sales_available,
    price_smart, price_black, price_fit, price_black_no_commitment, promotion_id) AS t FROM s),
seen AS (
  SELECT *, lag(t) OVER w AS prev, row_number() OVER w = 1 AS is_new,
    max(scraped_at) OVER (PARTITION BY location_id ORDER BY run_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
  FROM tracked WINDOW w AS (PARTITION BY location_id ORDER BY run_date)),
counts AS (
  SELECT d.run_date, count(location_id) AS n_clubs, count(*) FILTER (WHERE is_new) AS n_new,
    count(*) FILTER (WHERE NOT is_new AND prev IS DISTINCT FROM t) AS n_changed,
    count(*) FILTER (WHERE NOT is_new AND prev IS NOT DISTINCT FROM t) AS n_unchanged,
    count(*) FILTER (WHERE stored IS NOT NULL AND (scraped_at IS NULL OR stored > scraped_at)) AS n_stale
  FROM run_dates d LEFT JOIN seen ON seen.run_date = d.run_date GROUP BY d.run_date)
SELECT *, CAST(sum(n_new) OVER (ORDER BY run_date) AS BIGINT) AS n_current FROM counts
"""

CLUB_CURRENT_STATE_SQL = f"""{_HISTORY}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id
    ORDER BY scraped_at DESC NULLS LAST, run_date DESC) AS rn FROM s)
WHERE rn = 1
"""
