"""Measures of the network of clubs: neighbours, opening hours and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake.operators.dedupe import latest_per_key
from venuelake.operators.nearest import EARTH_KM, nearest_points
from venuelake.plans import dashboard, gold, history, silver

WHOLE_DAY = 24 * 60


def nearest_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's nearest other club and its distance, to show isolated clubs and overlapping ones.

    Places are those of the clubs' current state. Clubs without a place on the globe are left out.
    """
    rows = silver.silver_clubs(spark, data_dir).where("location_id is not null")
    order = [F.col("scraped_at").isNotNull(), F.col("scraped_at"), F.col("run_date")]
    rows = rows.select("location_id", "latitude", "longitude", "scraped_at", "run_date")
    current = latest_per_key(rows, ["location_id"], order)
    return nearest_points(current, "location_id", "latitude", "longitude").withColumnRenamed("nearest", "nearest_location_id")


def opening_minutes(text: Column) -> Column:
    """``struct(start, end)`` in minutes from opening hours like ``05:30-22`` or ``24 horas``, else null."""
    plain = F.lower(F.replace(text, F.lit(" "), F.lit("")))
    pattern = "^([0-9]{1,2})(:([0-5][0-9]))?-([0-9]{1,2})(:([0-5][0-9]))?$"

    def minutes(hour: int) -> Column:
        past = F.coalesce(F.regexp_extract(plain, pattern, hour + 2).try_cast("int"), F.lit(0))
        return F.regexp_extract(plain, pattern, hour).try_cast("int") * 60 + past

    start, end = minutes(1), minutes(4)
    slot = F.struct(start.alias("start"), end.alias("end"))
    whole = F.struct(F.lit(0).alias("start"), F.lit(WHOLE_DAY).alias("end"))
    return F.when(plain == "24horas", whole).when((start < end) & (end <= WHOLE_DAY), slot)


def weekly_hours_from(fact_schedule: DataFrame) -> DataFrame:
    """Hours open per club and week from rows of opening hours; see :func:`club_weekly_hours`.

    In order of their start, each slot adds the time after the latest end so far, so
    overlapping, nested and touching slots count once.
    """
    day = ["run_date", "location_id", "day_name"]
    slots = fact_schedule.select(*day, opening_minutes(F.col("opening_hours")).alias("slot"))
    earlier = Window.partitionBy(*day).orderBy("slot.start", "slot.end").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.greatest("slot.start", F.max("slot.end").over(earlier))
    slots = slots.withColumn("minutes", F.greatest(F.lit(0), F.col("slot.end") - begins))
    weekend = F.col("day_name").isin("Saturday", "Sunday")
    return slots.groupBy("run_date", "location_id").agg(
        (F.coalesce(F.sum("minutes"), F.lit(0)) / 60).alias("weekly_hours"),
        (F.coalesce(F.sum(F.when(weekend, F.col("minutes"))), F.lit(0)) / 60).alias("weekend_hours"),
        F.count_distinct(F.when(F.col("slot").isNotNull(), F.col("day_name"))).alias("n_open_days"),
        F.count_if(F.col("slot").isNull()).alias("n_unreadable"),
    )


def club_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and weekend opening hours per club and run date, to compare availability.

    Hours that can't be read count as closed and are reported in ``n_unreadable``.
    """
    return weekly_hours_from(gold.fact_schedule(spark, data_dir))


def trends_from(measures: DataFrame) -> DataFrame:
    """Each measure per run date beside earlier values; see :func:`kpi_trends`.

    Windows hold one row per run date, so they stay as small as the calendar.
    """
    names = [c for c in measures.columns if c != "run_date"]
    long = measures.select("run_date", *[F.col(c).cast("double").alias(c) for c in names])
    long = long.unpivot(["run_date"], names, "measure", "value").withColumn("_day", F.unix_date("run_date"))
    in_time = Window.partitionBy("measure").orderBy("_day")
    return long.select(
        "run_date",
        "measure",
        "value",
        F.lag("value").over(in_time).alias("previous_value"),
        F.max("value").over(in_time.rangeBetween(-7, -7)).alias("week_ago_value"),
        F.avg("value").over(in_time.rangeBetween(-6, 0)).alias("avg_7_days"),
    )


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard measure beside the previous run date's, last week's and the seven-day average.

    Days without a run date are missing, never zero.
    """
    return trends_from(dashboard.dashboard_measures(spark, data_dir))


# Reference SQL (DuckDB) for the queries above; used by the tests as an independent check.

_PLACES = f"""
places AS (
  SELECT location_id, CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END AS lon,
    latitude AS lat
  FROM ({history.CLUB_CURRENT_STATE_SQL}) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.location_id, b.location_id AS other, round(2 * {EARTH_KM} * asin(least(1, sqrt(
    sin(radians(a.lat - b.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat))
      * sin(radians(least(abs(a.lon - b.lon), 360 - abs(a.lon - b.lon))) / 2) ** 2))), 9) AS km
  FROM places a JOIN places b ON a.location_id <> b.location_id)
"""

NEAREST_CLUB_SQL = f"""
WITH {_PLACES},
best AS (SELECT location_id, min(km) AS km, arg_min(other, (km, other)) AS other FROM pairs GROUP BY location_id)
SELECT location_id, other AS nearest_location_id, km AS distance_km FROM places LEFT JOIN best USING (location_id)
"""

# Minute by minute: a minute counts once however many slots cover it.
CLUB_WEEKLY_HOURS_SQL = f"""
WITH texts AS (SELECT *, lower(replace(opening_hours, ' ', '')) AS t FROM ({gold.FACT_SCHEDULE_SQL})),
parts AS (SELECT *, regexp_extract(t, '^([0-9]{{1,2}})(?::([0-5][0-9]))?-([0-9]{{1,2}})(?::([0-5][0-9]))?$',
    ['h1', 'm1', 'h2', 'm2']) AS p FROM texts),
slots AS (SELECT run_date, location_id, day_name,
    CASE WHEN t = '24horas' THEN 0 ELSE try_cast(p.h1 AS INT) * 60 + coalesce(try_cast(p.m1 AS INT), 0) END AS a,
    CASE WHEN t = '24horas' THEN 1440 ELSE try_cast(p.h2 AS INT) * 60 + coalesce(try_cast(p.m2 AS INT), 0) END AS b
  FROM parts),
judged AS (SELECT *, coalesce(a < b AND b <= 1440, false) AS readable FROM slots),
minutes AS (SELECT DISTINCT run_date, location_id, day_name, unnest(range(a, b)) AS minute FROM judged WHERE readable),
per_club AS (SELECT run_date, location_id, count(*) / 60 AS weekly,
    count(*) FILTER (WHERE day_name IN ('Saturday', 'Sunday')) / 60 AS weekend FROM minutes GROUP BY ALL),
clubs AS (SELECT run_date, location_id, count(DISTINCT day_name) FILTER (WHERE readable) AS n_open_days,
    count(*) FILTER (WHERE NOT readable) AS n_unreadable FROM judged GROUP BY ALL)
SELECT c.run_date, c.location_id, coalesce(weekly, 0) AS weekly_hours, coalesce(weekend, 0) AS weekend_hours,
  n_open_days, n_unreadable
FROM clubs c LEFT JOIN per_club p ON p.run_date = c.run_date AND p.location_id IS NOT DISTINCT FROM c.location_id
"""

KPI_TRENDS_SQL = f"""
WITH measures AS MATERIALIZED (
  SELECT run_date, CAST(COLUMNS(* EXCLUDE (run_date)) AS DOUBLE) FROM ({dashboard.DASHBOARD_MEASURES_SQL})),
long AS (FROM measures UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (run_date)))))
SELECT run_date, measure, value,
  lag(value) OVER (PARTITION BY measure ORDER BY run_date) AS previous_value,
  (SELECT max(p.value) FROM long p WHERE p.measure = l.measure AND p.run_date = l.run_date - 7) AS week_ago_value,
  (SELECT avg(p.value) FROM long p WHERE p.measure = l.measure AND p.run_date BETWEEN l.run_date - 6 AND l.run_date)
    AS avg_7_days
FROM long l
"""
