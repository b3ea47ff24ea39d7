"""One star schema over all run dates, so that days can be compared.

The daily models answer questions about one day. Here every version of a
club, every service and every plan has one row and one BIGINT key for the
whole history, two bridges link a club's day to what it offered, and the fact
has one row per club and day. Keys depend on the day a row first appears, so
later run dates never renumber anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake import clubs
from venuelake.operators.dedupe import union_by_name
from venuelake.operators.history import type2_versions, with_version_start
from venuelake.operators.model import stable_keys
from venuelake.operators.quality import check_not_null, check_relationships, check_unique
from venuelake.plans import silver
from venuelake.plans.snapshot import files_per_day
from venuelake.session import ensure_checkpoint_dir, new_run_dir

KEY = "location_id"
PERIOD = "run_date"
TRACKED = list(clubs.TRACKED_ATTRIBUTES)

#: Clubs of one day whose bridge and fact rows share a file.
CLUBS_PER_FILE = 200_000

#: Each dimension and its key.
DIMENSION_KEYS = {"dim_club_version": "club_key", "dim_service": "service_key", "dim_plan": "plan_key"}

#: Each linking table and the dimensions that it refers to.
REFERENCES = {
    "bridge_club_service": ["dim_club_version", "dim_service"],
    "bridge_club_plan": ["dim_club_version", "dim_plan"],
    "fact_club_day": ["dim_club_version"],
}


def offered_services(latest: DataFrame) -> DataFrame:
    """One row per service with an id that a club's latest listing of a day names."""

    def offered(kind: str, table: str) -> Column:
        services = F.coalesce(F.col(table), F.array().cast(latest.schema[table].dataType))
        return F.transform(services, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["id"].alias("service_id"), s["name"].alias("name"),
            s["description"].alias("description"), s["icon_svg_slug"].alias("icon_slug"),
        ))

    kinds = [offered(kind, table) for kind, table, _ in clubs.SERVICE_KINDS]
    return latest.select(PERIOD, KEY, F.inline(F.concat(*kinds))).where(F.col("service_id").isNotNull())


def service_dimension(offered: DataFrame) -> DataFrame:
    """Every service by kind and id, described as on the latest day that offers it.

    Where clubs describe it differently on that day, the greatest description
    counts, compared field by field with null first.
    """
    described = F.struct(PERIOD, "name", "description", "icon_slug")
    services = offered.groupBy("kind", "service_id").agg(
        F.min(PERIOD).alias("first_seen"), F.max(described).alias("_latest")
    )
    services = stable_keys(services, "first_seen", ["kind", "service_id"], "service_key")
    return services.select(
        "service_key", "kind", "service_id", "_latest.name", "_latest.description", "_latest.icon_slug", "first_seen"
    )


def key_faults(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, check_name)`` for every row that breaks a rule on keys.

    Keys of dimensions are unique; those of bridges and fact are set and have
    their dimension row.
    """
    faults = []

    def add(rows: DataFrame, table: str, column: str, check: str) -> None:
        labels = {"table_name": table, "column_name": column, "check_name": check}
        faults.append(rows.select(*[F.lit(value).alias(name) for name, value in labels.items()]))

    for table, key in DIMENSION_KEYS.items():
        add(check_unique(tables[table], key), table, key, "unique")
    for table, dimensions in REFERENCES.items():
        for dimension in dimensions:
            key = DIMENSION_KEYS[dimension]
            add(check_not_null(tables[table], key), table, key, "not_null")
            add(check_relationships(tables[table], key, tables[dimension], key), table, key, "relationships")
    return union_by_name(faults)


def build_star(latest: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the star schema of the latest listings per club and day under ``root``.

    Listings without a club id are left out. Returns the written tables by
    name; raises ``ValueError`` when a key has no dimension row.
    """
    spark = latest.sparkSession
    ensure_checkpoint_dir(spark)
    tables: dict[str, DataFrame] = {}

    def write(name: str, rows: DataFrame, by_day: bool = False) -> None:
        bucket = F.pmod(F.xxhash64(KEY), F.lit(parts)) if by_day else None
        writer = rows.repartition(PERIOD, bucket).write.partitionBy(PERIOD) if by_day else rows.write
        writer.mode("errorifexists").parquet(f"{root}/{name}")
        tables[name] = spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    latest = latest.where(F.col(KEY).isNotNull())
    parts = files_per_day(latest, CLUBS_PER_FILE)
    observed = silver.silver_clubs_from(latest).select(KEY, PERIOD, *TRACKED)
    versions = stable_keys(type2_versions(observed, KEY, PERIOD, TRACKED), "valid_from", [KEY], "club_key")
    write("dim_club_version", versions.select("club_key", *[c for c in versions.columns if c != "club_key"]))

    offered = offered_services(latest)
    write("dim_service", service_dimension(offered))
    plans = silver.silver_club_plans_from(latest).where(F.col("plan_name").isNotNull())
    named = plans.groupBy("plan_name").agg(F.min(PERIOD).alias("first_seen"))
    write("dim_plan", stable_keys(named, "first_seen", ["plan_name"], "plan_key").select("plan_key", "plan_name", "first_seen"))

    club_keys = tables["dim_club_version"].select(KEY, "valid_from", "club_key")
    days = with_version_start(observed, KEY, PERIOD, TRACKED).select(PERIOD, KEY, "valid_from")
    days = days.join(club_keys, [KEY, "valid_from"], "left").checkpoint()

    services = offered.select(PERIOD, KEY, "kind", "service_id").distinct()
    services = services.join(tables["dim_service"].select("kind", "service_id", "service_key"), ["kind", "service_id"], "left")
    services = services.join(days, [PERIOD, KEY], "left")
    write("bridge_club_service", services.select(PERIOD, KEY, "club_key", "service_key"), by_day=True)
    plans = plans.join(tables["dim_plan"].select("plan_name", "plan_key"), "plan_name", "left").join(days, [PERIOD, KEY], "left")
    write("bridge_club_plan", plans.select(PERIOD, KEY, "club_key", "plan_key"), by_day=True)

    fact = days
    for bridge, measure in (("bridge_club_service", "n_services"), ("bridge_club_plan", "n_plans")):
        counts = tables[bridge].groupBy(PERIOD, KEY).agg(F.count(F.lit(1)).alias(measure))
        fact = fact.join(counts, [PERIOD, KEY], "left").withColumn(measure, F.coalesce(measure, F.lit(0).cast("bigint")))
    write("fact_club_day", fact.select(PERIOD, KEY, "club_key", "valid_from", "n_services", "n_plans"), by_day=True)

    faults = key_faults(tables).groupBy("table_name", "column_name", "check_name").count().collect()
    if faults:
        raise ValueError("; ".join(f"{f['count']} rows of {f[0]} fail {f[2]} on {f[1]}" for f in faults))
    return tables


def historical_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the star schema over all run dates under ``root`` and return its daily fact."""
    fields = [*silver.CLUB_FIELDS, "plan_names", *[table for _, table, _ in clubs.SERVICE_KINDS]]
    latest = silver.load_latest(spark, data_dir, fields, shared=True)
    return build_star(latest, root or new_run_dir(spark, "star-history"))["fact_club_day"]


# Reference SQL (DuckDB) for the fact without its keys, over the silver
# reference SQL; used by the tests as an independent check.

_OFFERED = " UNION ALL ".join(
    f"SELECT DISTINCT run_date, location_id, '{kind}' AS kind, {prefix}_id AS id "
    f"FROM ({silver.SILVER_TABLES_SQL[table]}) WHERE {prefix}_id IS NOT NULL"
    for kind, table, prefix in clubs.SERVICE_KINDS
)

CLUB_DAYS_SQL = f"""
WITH tracked AS (
  SELECT run_date, location_id, struct_pack({", ".join(TRACKED)}) AS t
  FROM ({silver.SILVER_CLUBS_SQL}) WHERE location_id IS NOT NULL),
compared AS (SELECT *, lag(t) OVER (PARTITION BY location_id ORDER BY run_date) AS before FROM tracked),
starts AS (SELECT run_date, location_id FROM compared WHERE before IS NULL OR before IS DISTINCT FROM t),
services AS (SELECT run_date, location_id, count(*) AS n FROM ({_OFFERED}) GROUP BY ALL),
plans AS (SELECT run_date, location_id, count(DISTINCT plan_name) AS n FROM ({silver.SILVER_CLUB_PLANS_SQL}) GROUP BY ALL)
SELECT run_date, location_id,
  (SELECT max(s.run_date) FROM starts s WHERE s.location_id = d.location_id AND s.run_date <= d.run_date) AS valid_from,
  coalesce(services.n, 0) AS n_services, coalesce(plans.n, 0) AS n_plans
FROM tracked d LEFT JOIN services USING (run_date, location_id) LEFT JOIN plans USING (run_date, location_id)
"""
