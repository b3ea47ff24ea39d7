"""Bronze to silver: keep each club's latest listing per run date and split it
into six flat tables (clubs, facilities, features, activities, club_plans,
schedules).

Plan shape: one scan of bronze, one shuffle on ``(run_date, location_id)``
with a map-side partial ``max_by`` aggregate (which carries only the fields
the caller needs), then every silver table is derived from the latest rows
without another exchange, because each child grouping includes
``(run_date, location_id)``. The whole record is read once to fingerprint it
for tie-breaks, so the winner is the same for every table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake import clubs
from venuelake.functions.parse import (
    run_date,
    to_bigint,
    to_boolean,
    to_double,
    to_instant,
)
from venuelake.operators.clean import cast_columns, flatten_map_values, flatten_struct, trim_strings
from venuelake.operators.dedupe import latest_per_key, row_fingerprint
from venuelake.operators.unnest import explode_children, explode_values, unpivot_keyed_slots
from venuelake.session import ensure_checkpoint_dir, use_utc
from venuelake.sources.tables import read_bronze_records

KEYS = ["run_date", "location_id"]


def keyed_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``run_date``, the parsed club key and scraped time.

    The key and time are parsed before versioning, so ``"07"`` and ``"7"`` are
    one club and a bad value elsewhere in an old record cannot fail the run.
    """
    listing = [c for c in clubs.LISTING_FIELDS if c in bronze.columns]
    return bronze.select(
        run_date().alias("run_date"),
        to_bigint(clubs.KEY_TEXT).alias("location_id"),
        to_instant(clubs.TIME_TEXT).alias("_scraped_ts"),
        row_fingerprint(bronze.select(*listing)).alias("_fingerprint"),
        *[F.col(c).alias(f"raw_{c}") if c in ("location_id", "scraped_at") else F.col(c) for c in listing],
    )


def _only_parts(bronze: DataFrame, name: str, parts: set[str]) -> Column:
    """An array of structs whose fields other than ``parts`` are null."""
    fields = bronze.schema[name].dataType.elementType.fields
    return F.transform(
        name,
        lambda item: F.struct(*[(item[f.name] if f.name in parts else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields]),
    )


def latest_listings(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(run_date, location_id)``: the newest record of the group.

    A record without a time loses to any with one; among different records
    tied on time the fingerprint of the whole record decides, the same way
    for every table. ``n_observations`` counts the group's rows, repeats
    included. ``columns`` limits the listing fields that are sorted and
    shuffled to those a caller needs; the winner does not depend on it. Of an
    array of structs, ``"facilities.id"`` keeps one part and leaves the others null.
    """
    keyed = keyed_bronze(bronze)
    if columns is not None:
        parts: dict[str, set[str]] = {}
        for name, _, part in (c.partition(".") for c in columns):
            parts.setdefault(name, set()).add(part)
        kept = [F.col(c) if "" in p else _only_parts(bronze, c, p).alias(c) for c, p in parts.items()]
        keyed = keyed.select(*KEYS, "_scraped_ts", "_fingerprint", *kept)
    order = [F.col("_scraped_ts").isNotNull(), F.col("_scraped_ts"), F.col("_fingerprint")]
    latest = latest_per_key(keyed, KEYS, order, count_as="n_observations")
    return latest.withColumnRenamed("_scraped_ts", "scraped_at").drop("_fingerprint")


def latest_listing_summary(latest: DataFrame) -> DataFrame:
    """Key, time, group size and raw name of each latest listing."""
    return latest.select(
        "run_date", "location_id", "scraped_at", "n_observations", F.col("club_name")
    )


def silver_clubs_from(latest: DataFrame) -> DataFrame:
    """The 24 cleaned club columns, one row per latest listing."""
    df = trim_strings(latest, clubs.TRIMMED_COLUMNS)
    df = cast_columns(
        df,
        {
            **{c: to_double for c in clubs.COORDINATE_COLUMNS},
            **{c: to_boolean for c in clubs.FLAG_COLUMNS},
        },
    )
    df = flatten_map_values(
        df,
        "prices",
        [(key, column) for _, key, column in clubs.PRICE_PLANS],
        "value",
        to_double,
    )
    df = flatten_struct(df, "promotion", "promotion", {"id": to_bigint})
    return df.select(*clubs.SILVER_CLUB_COLUMNS)


def silver_services_from(latest: DataFrame, array_column: str, prefix: str) -> DataFrame:
    """One row per club and service id of one service collection."""
    fields = {
        "id": f"{prefix}_id",
        "name": f"{prefix}_name",
        "description": f"{prefix}_description",
        "icon_svg_slug": f"{prefix}_icon_slug",
    }
    return explode_children(latest, KEYS, array_column, fields, f"{prefix}_id")


def silver_club_plans_from(latest: DataFrame) -> DataFrame:
    """Distinct plan names per club, kept as sent (null kept)."""
    return explode_values(latest, KEYS, "plan_names", "plan_name")


def silver_schedules_from(latest: DataFrame) -> DataFrame:
    """One row per club, mapped day and opening-hours slot.

    ``weekday_original`` is the smallest of its group, with null first.
    """
    slots = unpivot_keyed_slots(
        latest,
        KEYS,
        "schedules",
        clubs.DAY_NAMES,
        "day_name",
        {"table.weekday": "weekday_original", "table.time": "opening_hours"},
    )
    group = [*KEYS, "day_name", "opening_hours"]
    return slots.groupBy(*group).agg(
        F.when(F.count_if(F.col("weekday_original").isNull()) > 0, F.lit(None))
        .otherwise(F.min("weekday_original"))
        .alias("weekday_original")
    ).select(*KEYS, "day_name", "weekday_original", "opening_hours")


def silver_tables_from(latest: DataFrame) -> dict[str, DataFrame]:
    """All six silver tables, keyed by table name."""
    tables = {"clubs": silver_clubs_from(latest)}
    for _, array_column, prefix in clubs.SERVICE_KINDS:
        tables[array_column] = silver_services_from(latest, array_column, prefix)
    tables["club_plans"] = silver_club_plans_from(latest)
    tables["schedules"] = silver_schedules_from(latest)
    return tables


# Listing fields each silver table needs from the latest record.
CLUB_FIELDS = [
    c for c in clubs.LISTING_FIELDS
    if c not in ("location_id", "scraped_at", "plan_names", "schedules", "facilities", "features", "activities")
]

# The service collections, whole and with nothing but the ids.
SERVICES = [table for _, table, _ in clubs.SERVICE_KINDS]
SERVICE_IDS = [f"{table}.id" for table in SERVICES]


def load_latest(
    spark: SparkSession,
    data_dir: str,
    columns: list[str] | None = None,
    shared: bool = False,
) -> DataFrame:
    """Latest listings from the bronze table under ``data_dir``.

    With ``shared`` the result is checkpointed to the reliable checkpoint
    folder, so a plan with several branches (models, checks, measures) reads
    one materialised copy instead of re-aggregating bronze in every branch,
    and its lineage starts at that copy.
    """
    use_utc(spark)
    latest = latest_listings(read_bronze_records(spark, data_dir), columns)
    if shared:
        ensure_checkpoint_dir(spark)
        latest = latest.checkpoint()
    return latest


def with_all_fields(latest: DataFrame) -> DataFrame:
    """Latest listings with the fields that weren't carried along added as nulls."""
    missing = [f for f in clubs.LISTING_SCHEMA.fields if f.name not in latest.columns]
    return latest.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})


# Query entry points: each reads the landed tables under ``data_dir``.


def latest_listing_per_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest bronze record per club and run date, with its group size."""
    return latest_listing_summary(load_latest(spark, data_dir, ["club_name"]))


def silver_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned, typed row per club and run date from its latest listing."""
    return silver_clubs_from(load_latest(spark, data_dir, CLUB_FIELDS))


def silver_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per club and facility of the latest listings, per run date."""
    return silver_services_from(load_latest(spark, data_dir, ["facilities"]), "facilities", "facility")


def silver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per club and feature of the latest listings, per run date."""
    return silver_services_from(load_latest(spark, data_dir, ["features"]), "features", "feature")


def silver_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per club and activity of the latest listings, per run date."""
    return silver_services_from(load_latest(spark, data_dir, ["activities"]), "activities", "activity")


def silver_club_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per club and distinct plan name of the latest listings, per run date."""
    return silver_club_plans_from(load_latest(spark, data_dir, ["plan_names"]))


def silver_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per club, mapped day and opening-hours slot of the latest listings, per run date."""
    return silver_schedules_from(load_latest(spark, data_dir, ["schedules"]))


# Reference SQL (DuckDB) stating what the queries above return, used by the
# tests as an independent check. Tied rows with different content are not
# expected in the compared data, so the SQL breaks ties by raw text only.

KEYED_BRONZE_SQL = r"""
SELECT *,
  make_date(year, month, day) AS run_date,
  CASE WHEN regexp_full_match(trim(location_id, ' '), '[+-]?[0-9]+')
       THEN try_cast(trim(location_id, ' ') AS BIGINT) END AS club_key,
  CASE WHEN regexp_full_match(scraped_at,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
       THEN timezone('UTC', try_cast(
         CASE WHEN regexp_full_match(scraped_at, '.*(Z|[+-][0-9]{2}:[0-9]{2})') THEN scraped_at
              ELSE scraped_at || '+00:00' END AS TIMESTAMPTZ)) END AS scraped_ts
FROM bronze_records
"""

LATEST_LISTINGS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *,
    count(*) OVER (PARTITION BY run_date, club_key) AS n_observations,
    row_number() OVER (PARTITION BY run_date, club_key
                       ORDER BY scraped_ts DESC NULLS LAST, scraped_at, club_name) AS rn
  FROM ({KEYED_BRONZE_SQL})
) WHERE rn = 1
"""

LATEST_LISTING_PER_CLUB_SQL = f"""
SELECT run_date, club_key AS location_id, scraped_ts AS scraped_at, n_observations, club_name
FROM ({LATEST_LISTINGS_SQL})
"""

DECIMAL_TEXT = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"

SILVER_CLUBS_SQL = f"""
SELECT run_date, club_key AS location_id,
  trim(club_name, ' ') AS club_name,
  trim(address_first_line, ' ') AS address_first_line,
  trim(address_second_line, ' ') AS address_second_line,
  trim(city_state, ' ') AS city_state,
  CASE WHEN regexp_full_match(latitude, {DECIMAL_TEXT}) THEN try_cast(trim(latitude) AS DOUBLE) END AS latitude,
  CASE WHEN regexp_full_match(longitude, {DECIMAL_TEXT}) THEN try_cast(trim(longitude) AS DOUBLE) END AS longitude,
  trim(distance, ' ') AS distance,
  CASE lower(trim(opened)) WHEN 'true' THEN true WHEN 't' THEN true WHEN 'yes' THEN true WHEN 'y' THEN true WHEN '1' THEN true
       WHEN 'false' THEN false WHEN 'f' THEN false WHEN 'no' THEN false WHEN 'n' THEN false WHEN '0' THEN false END AS opened,
  CASE lower(trim(franchise)) WHEN 'true' THEN true WHEN 't' THEN true WHEN 'yes' THEN true WHEN 'y' THEN true WHEN '1' THEN true
       WHEN 'false' THEN false WHEN 'f' THEN false WHEN 'no' THEN false WHEN 'n' THEN false WHEN '0' THEN false END AS franchise,
  CASE lower(trim(sales_available)) WHEN 'true' THEN true WHEN 't' THEN true WHEN 'yes' THEN true WHEN 'y' THEN true WHEN '1' THEN true
       WHEN 'false' THEN false WHEN 'f' THEN false WHEN 'no' THEN false WHEN 'n' THEN false WHEN '0' THEN false END AS sales_available,
  trim(permalink, ' ') AS permalink,
  trim(picture_url, ' ') AS picture_url,
  CASE WHEN regexp_full_match(prices['smart'].value, {DECIMAL_TEXT}) THEN try_cast(trim(prices['smart'].value) AS DOUBLE) END AS price_smart,
  CASE WHEN regexp_full_match(prices['black'].value, {DECIMAL_TEXT}) THEN try_cast(trim(prices['black'].value) AS DOUBLE) END AS price_black,
  CASE WHEN regexp_full_match(prices['fit'].value, {DECIMAL_TEXT}) THEN try_cast(trim(prices['fit'].value) AS DOUBLE) END AS price_fit,
  CASE WHEN regexp_full_match(prices['black_sin_permanencia'].value, {DECIMAL_TEXT})
       THEN try_cast(trim(prices['black_sin_permanencia'].value) AS DOUBLE) END AS price_black_no_commitment,
  CASE WHEN regexp_full_match(trim(promotion.id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(promotion.id, ' ') AS BIGINT) END AS promotion_id,
  promotion.name AS promotion_name, promotion.title AS promotion_title, promotion.kind AS promotion_kind,
  scraped_ts AS scraped_at,
  trim(source_url, ' ') AS source_url
FROM ({LATEST_LISTINGS_SQL})
"""


def _services_sql(array_column: str, prefix: str) -> str:
    return f"""
SELECT run_date, location_id, {prefix}_id,
  survivor.n AS {prefix}_name, survivor.d AS {prefix}_description, survivor.i AS {prefix}_icon_slug
FROM (
  SELECT run_date, location_id, {prefix}_id,
    min_by(struct_pack(n := e_name, d := e_description, i := e_icon), rank_key) AS survivor
  FROM (
    SELECT run_date, club_key AS location_id, e.id AS {prefix}_id, e.name AS e_name,
      e.description AS e_description, e.icon_svg_slug AS e_icon,
      [coalesce('1' || e.name, '0'), coalesce('1' || e.description, '0'),
       coalesce('1' || e.icon_svg_slug, '0')] AS rank_key
    FROM (SELECT run_date, club_key, unnest({array_column}) AS e FROM ({LATEST_LISTINGS_SQL}))
  )
  GROUP BY ALL
)
"""


SILVER_FACILITIES_SQL = _services_sql("facilities", "facility")
SILVER_FEATURES_SQL = _services_sql("features", "feature")
SILVER_ACTIVITIES_SQL = _services_sql("activities", "activity")

SILVER_CLUB_PLANS_SQL = f"""
SELECT DISTINCT run_date, club_key AS location_id, unnest(plan_names) AS plan_name
FROM ({LATEST_LISTINGS_SQL})
"""

SILVER_SCHEDULES_SQL = f"""
SELECT run_date, location_id, day_name,
  CASE WHEN bool_or(weekday_original IS NULL) THEN NULL ELSE min(weekday_original) END AS weekday_original,
  opening_hours
FROM (
  SELECT run_date, location_id,
    CASE day_key WHEN 'Lun' THEN 'Monday' WHEN 'Mar' THEN 'Tuesday' WHEN 'Mie' THEN 'Wednesday'
      WHEN 'Jue' THEN 'Thursday' WHEN 'Vie' THEN 'Friday' WHEN 'Sáb' THEN 'Saturday' WHEN 'Dom' THEN 'Sunday' END AS day_name,
    slot."table".weekday AS weekday_original, slot."table"."time" AS opening_hours
  FROM (
    SELECT run_date, location_id, day_key, unnest(slots) AS slot FROM (
      SELECT run_date, club_key AS location_id,
        unnest(map_keys(schedules)) AS day_key, unnest(map_values(schedules)) AS slots
      FROM ({LATEST_LISTINGS_SQL}))
  )
  WHERE day_key IN ('Lun', 'Mar', 'Mie', 'Jue', 'Vie', 'Sáb', 'Dom')
)
GROUP BY run_date, location_id, day_name, opening_hours
"""

SILVER_TABLES_SQL = {
    "clubs": SILVER_CLUBS_SQL,
    "facilities": SILVER_FACILITIES_SQL,
    "features": SILVER_FEATURES_SQL,
    "activities": SILVER_ACTIVITIES_SQL,
    "club_plans": SILVER_CLUB_PLANS_SQL,
    "schedules": SILVER_SCHEDULES_SQL,
}
