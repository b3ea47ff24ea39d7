"""Silver to gold: six staging views, a star schema of ten models around the
club dimension, and the 30 data tests that guard it.

Every model keeps ``run_date``, so one build covers every run date and each
day's models depend only on that day's silver rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake import clubs
from venuelake.operators.dedupe import union_by_name
from venuelake.operators.model import bridge, dimension, project
from venuelake.operators.quality import Rule, orphan_values, run_checks, unique_violation_values
from venuelake.plans import silver

BY = ["run_date"]

def staging_views(silver_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """``stg_<table>``: the silver tables passed through unchanged."""
    return {f"stg_{name}": df.select(*df.columns) for name, df in silver_tables.items()}


def dim_club_from(stg_clubs: DataFrame) -> DataFrame:
    """The club dimension: silver clubs without distance and source URL."""
    return project(stg_clubs, ["distance", "source_url"])


def dim_service_from(stg_services: DataFrame, prefix: str) -> DataFrame:
    """Distinct service descriptions of one kind (id, name, description, icon)."""
    columns = [f"{prefix}_id", f"{prefix}_name", f"{prefix}_description", f"{prefix}_icon_slug"]
    return dimension(stg_services, BY, columns)


def bridge_service_from(stg_services: DataFrame, prefix: str) -> DataFrame:
    """Distinct club and service id pairs of one kind."""
    return bridge(stg_services, BY, ["location_id", f"{prefix}_id"])


def dim_plan_from(stg_club_plans: DataFrame) -> DataFrame:
    """Distinct plan names."""
    return dimension(stg_club_plans, BY, ["plan_name"])


def bridge_club_plan_from(stg_club_plans: DataFrame) -> DataFrame:
    """Distinct club and plan name pairs."""
    return bridge(stg_club_plans, BY, ["location_id", "plan_name"])


def fact_schedule_from(stg_schedules: DataFrame) -> DataFrame:
    """Opening-hours fact: silver schedules without the original weekday text."""
    return project(stg_schedules, ["weekday_original"])


def gold_models_from(silver_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten models, keyed by name, from the six silver tables."""
    stg = staging_views(silver_tables)
    models = {"dim_club": dim_club_from(stg["stg_clubs"])}
    for _, table, prefix in clubs.SERVICE_KINDS:
        models[f"dim_{prefix}"] = dim_service_from(stg[f"stg_{table}"], prefix)
    models["dim_plan"] = dim_plan_from(stg["stg_club_plans"])
    for _, table, prefix in clubs.SERVICE_KINDS:
        models[f"bridge_club_{prefix}"] = bridge_service_from(stg[f"stg_{table}"], prefix)
    models["bridge_club_plan"] = bridge_club_plan_from(stg["stg_club_plans"])
    models["fact_schedule"] = fact_schedule_from(stg["stg_schedules"])
    return models


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Expose frames to SQL under their names (session-scoped views)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def data_test_rules() -> list[Rule]:
    """The 30 declared tests: 16 not-null, 5 unique, 9 relationships."""
    rules = [Rule("dim_club", "location_id", "not_null")]
    dimension_keys = [("dim_activity", "activity_id"), ("dim_feature", "feature_id"),
                      ("dim_facility", "facility_id"), ("dim_plan", "plan_name")]
    rules += [Rule(m, c, "not_null") for m, c in dimension_keys]
    bridges = [("bridge_club_activity", "dim_activity", "activity_id"),
               ("bridge_club_feature", "dim_feature", "feature_id"),
               ("bridge_club_facility", "dim_facility", "facility_id"),
               ("bridge_club_plan", "dim_plan", "plan_name")]
    for model, _, other in bridges:
        rules += [Rule(model, "location_id", "not_null"), Rule(model, other, "not_null")]
    rules += [Rule("fact_schedule", c, "not_null") for c in ("location_id", "day_name", "opening_hours")]
    rules += [Rule("dim_club", "location_id", "unique")]
    rules += [Rule(m, c, "unique") for m, c in dimension_keys]
    for model, parent, other in bridges:
        rules += [
            Rule(model, "location_id", "relationships", "dim_club", "location_id"),
            Rule(model, other, "relationships", parent, other),
        ]
    rules += [Rule("fact_schedule", "location_id", "relationships", "dim_club", "location_id")]
    return rules


def model_counts(models: Mapping[str, DataFrame], periods: DataFrame) -> DataFrame:
    """Rows per model and run date, zero for a model empty that day."""
    counts = union_by_name(
        [df.groupBy(*BY).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("model", F.lit(name))
         for name, df in models.items()]
    )
    names = F.array(*[F.lit(n) for n in models])
    expected = periods.select(*BY).distinct().select(*BY, F.explode(names).alias("model"))
    return expected.join(counts, [*BY, "model"], "left").select(
        *BY, "model", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def load_gold(
    spark: SparkSession, data_dir: str, fields: list[str] | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Gold models for every run date, plus the run dates present in bronze.

    With ``fields``, only these listing fields are read, shuffled and kept;
    what the models derive from any other field is null or empty.
    """
    latest = silver.load_latest(spark, data_dir, fields, shared=True)
    models = gold_models_from(silver.silver_tables_from(silver.with_all_fields(latest)))
    periods = latest.select(*BY).distinct()
    return models, periods


# Query entry points.


def build_gold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register staging views and models; report each model's rows per day."""
    latest = silver.load_latest(spark, data_dir, shared=True)
    silver_tables = silver.silver_tables_from(latest)
    register_views(staging_views(silver_tables))
    models = gold_models_from(silver_tables)
    register_views(models)
    return model_counts(models, latest.select(*BY))


def gold_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 data tests per run date: failures and pass flag."""
    models, periods = load_gold(spark, data_dir, [*silver.SERVICES, "plan_names", "schedules"])
    return run_checks(models, data_test_rules(), periods, BY)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated non-null values behind the five unique tests, per run date."""
    models, _ = load_gold(spark, data_dir, [*silver.SERVICES, "plan_names"])
    return unique_violation_values(models, data_test_rules(), BY)


def relationship_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values without a parent row for the nine relationship tests, per run date."""
    models, _ = load_gold(spark, data_dir, [*silver.SERVICE_IDS, "plan_names", "schedules"])
    return orphan_values(models, data_test_rules(), BY)


def service_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service ids listed under more than one name in a day's dimension.

    These are the values behind failing unique tests on the service
    dimensions: one row per run date, kind and id with more than one distinct
    non-null name, with the names (sorted) and the number of clubs offering
    the id that day.
    """
    models, _ = load_gold(spark, data_dir, [*silver.SERVICE_IDS, *[f"{table}.name" for table in silver.SERVICES]])
    parts = []
    for kind, _, prefix in clubs.SERVICE_KINDS:
        key = f"{prefix}_id"
        names = (
            models[f"dim_{prefix}"].where(F.col(key).isNotNull())
            .groupBy(*BY, key)
            .agg(F.sort_array(F.collect_set(F.col(f"{prefix}_name"))).alias("names"))
            .withColumn("n_names", F.size("names"))
            .where(F.col("n_names") > 1)
        )
        offered = models[f"bridge_club_{prefix}"].groupBy(*BY, key).agg(
            F.count_distinct("location_id").alias("n_clubs")
        )
        parts.append(
            names.join(offered, [*BY, key], "left").select(
                *BY, F.lit(kind).alias("kind"), F.col(key).alias("service_id"),
                "names", "n_names", F.coalesce("n_clubs", F.lit(0)).alias("n_clubs"),
            )
        )
    return union_by_name(parts)


def plan_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan names that differ only by case or surrounding spaces, per day.

    One row per run date and folded name (trimmed, lower-case) that has more
    than one spelling, with the spellings and the clubs using any of them.
    """
    models, _ = load_gold(spark, data_dir, ["plan_names"])
    return plan_name_variants_from(models["bridge_club_plan"])


def plan_name_variants_from(club_plans: DataFrame) -> DataFrame:
    """Differently spelt plan names of the rows that link clubs and plans."""
    plans = club_plans.where(F.col("plan_name").isNotNull()).withColumn(
        "folded_name", F.lower(F.trim(F.col("plan_name")))
    )
    return (
        plans.groupBy(*BY, "folded_name")
        .agg(F.sort_array(F.collect_set("plan_name")).alias("variants"),
             F.count_distinct("plan_name").alias("n_variants"),
             F.count_distinct("location_id").alias("n_clubs"))
        .where(F.col("n_variants") > 1)
    )


def dim_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club dimension per run date."""
    return dim_club_from(silver.silver_clubs(spark, data_dir))


def dim_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility dimension per run date."""
    return dim_service_from(silver.silver_facilities(spark, data_dir), "facility")


def dim_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature dimension per run date."""
    return dim_service_from(silver.silver_features(spark, data_dir), "feature")


def dim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity dimension per run date."""
    return dim_service_from(silver.silver_activities(spark, data_dir), "activity")


def dim_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan-name dimension per run date."""
    return dim_plan_from(silver.silver_club_plans(spark, data_dir))


def bridge_club_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club to facility bridge per run date."""
    return bridge_service_from(silver.silver_facilities(spark, data_dir), "facility")


def bridge_club_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club to feature bridge per run date."""
    return bridge_service_from(silver.silver_features(spark, data_dir), "feature")


def bridge_club_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club to activity bridge per run date."""
    return bridge_service_from(silver.silver_activities(spark, data_dir), "activity")


def bridge_club_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club to plan-name bridge per run date."""
    return bridge_club_plan_from(silver.silver_club_plans(spark, data_dir))


def fact_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening-hours fact per club, day and slot per run date."""
    return fact_schedule_from(silver.silver_schedules(spark, data_dir))


# Reference SQL (DuckDB) for the models and tests above, built on the silver
# reference SQL; used by the tests as an independent check.

DIM_CLUB_SQL = f"SELECT * EXCLUDE (distance, source_url) FROM ({silver.SILVER_CLUBS_SQL})"


def _dim_service_sql(silver_sql: str, prefix: str) -> str:
    return (
        f"SELECT DISTINCT run_date, {prefix}_id, {prefix}_name, {prefix}_description, "
        f"{prefix}_icon_slug FROM ({silver_sql})"
    )


def _bridge_service_sql(silver_sql: str, prefix: str) -> str:
    return f"SELECT DISTINCT run_date, location_id, {prefix}_id FROM ({silver_sql})"


DIM_FACILITY_SQL = _dim_service_sql(silver.SILVER_FACILITIES_SQL, "facility")
DIM_FEATURE_SQL = _dim_service_sql(silver.SILVER_FEATURES_SQL, "feature")
DIM_ACTIVITY_SQL = _dim_service_sql(silver.SILVER_ACTIVITIES_SQL, "activity")
DIM_PLAN_SQL = f"SELECT DISTINCT run_date, plan_name FROM ({silver.SILVER_CLUB_PLANS_SQL})"
BRIDGE_CLUB_FACILITY_SQL = _bridge_service_sql(silver.SILVER_FACILITIES_SQL, "facility")
BRIDGE_CLUB_FEATURE_SQL = _bridge_service_sql(silver.SILVER_FEATURES_SQL, "feature")
BRIDGE_CLUB_ACTIVITY_SQL = _bridge_service_sql(silver.SILVER_ACTIVITIES_SQL, "activity")
BRIDGE_CLUB_PLAN_SQL = f"SELECT DISTINCT run_date, location_id, plan_name FROM ({silver.SILVER_CLUB_PLANS_SQL})"
FACT_SCHEDULE_SQL = f"SELECT run_date, location_id, day_name, opening_hours FROM ({silver.SILVER_SCHEDULES_SQL})"

MODELS_SQL = {
    "dim_club": DIM_CLUB_SQL,
    "dim_facility": DIM_FACILITY_SQL,
    "dim_feature": DIM_FEATURE_SQL,
    "dim_activity": DIM_ACTIVITY_SQL,
    "dim_plan": DIM_PLAN_SQL,
    "bridge_club_facility": BRIDGE_CLUB_FACILITY_SQL,
    "bridge_club_feature": BRIDGE_CLUB_FEATURE_SQL,
    "bridge_club_activity": BRIDGE_CLUB_ACTIVITY_SQL,
    "bridge_club_plan": BRIDGE_CLUB_PLAN_SQL,
    "fact_schedule": FACT_SCHEDULE_SQL,
}

_MODEL_CTES = ",\n".join(f"{name} AS ({sql})" for name, sql in MODELS_SQL.items())
_RUN_DATES = "run_dates AS (SELECT DISTINCT make_date(year, month, day) AS run_date FROM bronze_records)"

BUILD_GOLD_MODELS_SQL = (
    f"WITH {_MODEL_CTES}, {_RUN_DATES}, counts AS ("
    + " UNION ALL ".join(
        f"SELECT run_date, '{name}' AS model, count(*) AS n FROM {name} GROUP BY run_date"
        for name in MODELS_SQL
    )
    + "), names AS (SELECT unnest(["
    + ", ".join(f"'{n}'" for n in MODELS_SQL)
    + "]) AS model)"
    + " SELECT d.run_date, names.model, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows"
    + " FROM run_dates d CROSS JOIN names LEFT JOIN counts c ON c.run_date = d.run_date AND c.model = names.model"
)


def _test_sql(rule: Rule) -> str:
    if rule.check == "not_null":
        failures = f"SELECT run_date, count(*) AS n FROM {rule.model} WHERE {rule.column} IS NULL GROUP BY run_date"
    elif rule.check == "unique":
        failures = (
            f"SELECT run_date, count(*) AS n FROM (SELECT run_date, {rule.column} FROM {rule.model} "
            f"WHERE {rule.column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY run_date"
        )
    else:
        failures = (
            f"SELECT c.run_date, count(*) AS n FROM {rule.model} c WHERE c.{rule.column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {rule.parent_model} p WHERE p.run_date = c.run_date "
            f"AND p.{rule.parent_column} = c.{rule.column}) GROUP BY c.run_date"
        )
    return (
        f"SELECT d.run_date, '{rule.model}' AS model, '{rule.column}' AS column_name, "
        f"'{rule.check}' AS check_name, CAST(coalesce(f.n, 0) AS BIGINT) AS n_failures, "
        f"coalesce(f.n, 0) = 0 AS passed FROM run_dates d LEFT JOIN ({failures}) f ON f.run_date = d.run_date"
    )


GOLD_DATA_TESTS_SQL = (
    f"WITH {_MODEL_CTES}, {_RUN_DATES} "
    + " UNION ALL ".join(_test_sql(rule) for rule in data_test_rules())
)

UNIQUE_VIOLATIONS_SQL = f"WITH {_MODEL_CTES} " + " UNION ALL ".join(
    f"SELECT run_date, '{r.model}' AS model, '{r.column}' AS column_name, CAST({r.column} AS VARCHAR) AS value, "
    f"count(*) AS n_rows FROM {r.model} WHERE {r.column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"
    for r in data_test_rules()
    if r.check == "unique"
)

RELATIONSHIP_ORPHANS_SQL = f"WITH {_MODEL_CTES} " + " UNION ALL ".join(
    f"SELECT c.run_date, '{r.model}' AS model, '{r.column}' AS column_name, CAST(c.{r.column} AS VARCHAR) AS value, "
    f"count(*) AS n_rows FROM {r.model} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS ("
    f"SELECT 1 FROM {r.parent_model} p WHERE p.run_date = c.run_date AND p.{r.parent_column} = c.{r.column}) "
    f"GROUP BY ALL"
    for r in data_test_rules()
    if r.check == "relationships"
)


def _name_conflicts_sql(kind: str, prefix: str) -> str:
    return (
        f"SELECT d.run_date, '{kind}' AS kind, d.{prefix}_id AS service_id, d.names, d.n_names, "
        f"coalesce(b.n_clubs, 0) AS n_clubs FROM ("
        f"SELECT run_date, {prefix}_id, list(DISTINCT {prefix}_name ORDER BY {prefix}_name) "
        f"FILTER (WHERE {prefix}_name IS NOT NULL) AS names, "
        f"CAST(count(DISTINCT {prefix}_name) AS INTEGER) AS n_names "
        f"FROM dim_{prefix} WHERE {prefix}_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT {prefix}_name) > 1) d "
        f"LEFT JOIN (SELECT run_date, {prefix}_id, count(DISTINCT location_id) AS n_clubs "
        f"FROM bridge_club_{prefix} GROUP BY ALL) b USING (run_date, {prefix}_id)"
    )


SERVICE_NAME_CONFLICTS_SQL = f"WITH {_MODEL_CTES} " + " UNION ALL ".join(
    _name_conflicts_sql(kind, prefix) for kind, _, prefix in clubs.SERVICE_KINDS
)

PLAN_NAME_VARIANTS_SQL = f"""WITH {_MODEL_CTES}
SELECT run_date, lower(trim(plan_name)) AS folded_name,
  list(DISTINCT plan_name ORDER BY plan_name) AS variants,
  count(DISTINCT plan_name) AS n_variants, count(DISTINCT location_id) AS n_clubs
FROM bridge_club_plan WHERE plan_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT plan_name) > 1
"""
