"""Dashboard measures over the gold models, per run date.

Conventions shared by every page: ``N`` is the number of ``dim_club`` rows of
the day; a city is a non-null ``city_state`` compared exactly; ratios are
fractions and are null when their denominator is zero.

Every measure is a grouped aggregate on ``run_date`` (or a finer key) first;
only those small per-day results are joined, so no join ever multiplies rows
of the big models.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake import clubs
from venuelake.functions.parse import safe_ratio
from venuelake.operators.dedupe import union_by_name
from venuelake.plans import gold, silver

BY = ["run_date"]
Models = Mapping[str, DataFrame]


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy(*BY).agg(F.count(F.lit(1)).alias(alias))


def _attach(base: DataFrame, *parts: DataFrame) -> DataFrame:
    """Left-join per-day measures onto ``base``; an absent count is 0."""
    out = base
    for part in parts:
        out = out.join(part, BY, "left")
    return out


def _zero(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column)


def club_totals(models: Models) -> DataFrame:
    """N, cities and club-level counts per run date, from one pass of dim_club."""
    return models["dim_club"].groupBy(*BY).agg(
        F.count(F.lit(1)).alias("total_clubs"),
        F.count_distinct("city_state").alias("cities_covered"),
        F.count_if(F.col("sales_available")).alias("n_sales_available"),
        F.count("price_smart").alias("clubs_with_smart_price"),
        F.count("price_fit").alias("clubs_with_fit_price"),
        F.count("price_black").alias("clubs_with_black_price"),
    )


def kpi_overview_from(models: Models, totals: DataFrame | None = None) -> DataFrame:
    """Clubs, cities and distinct activities, facilities and features per run date."""
    distinct_ids = [
        models[f"dim_{prefix}"].groupBy(*BY).agg(
            F.count_distinct(f"{prefix}_id").alias(f"total_{table}")
        )
        for _, table, prefix in clubs.SERVICE_KINDS
    ]
    out = _attach(totals if totals is not None else club_totals(models), *distinct_ids)
    return out.select(
        *BY,
        "total_clubs",
        "cities_covered",
        _zero("total_activities"),
        _zero("total_facilities"),
        _zero("total_features"),
    )


def kpi_geography_from(models: Models, totals: DataFrame | None = None) -> DataFrame:
    """Clubs per city, top city share and sales availability rate per run date."""
    city_counts = (
        models["dim_club"].where(F.col("city_state").isNotNull())
        .groupBy(*BY, "city_state").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*BY).agg(F.max("n").alias("top_city_clubs"))
    )
    out = _attach(totals if totals is not None else club_totals(models), city_counts)
    return out.select(
        *BY,
        "total_clubs",
        "cities_covered",
        safe_ratio(F.col("total_clubs"), F.col("cities_covered")).alias("avg_clubs_per_city"),
        safe_ratio(F.col("top_city_clubs"), F.col("total_clubs")).alias("top_city_share"),
        safe_ratio(F.col("n_sales_available"), F.col("total_clubs")).alias("sales_availability_rate"),
    )


def kpi_plans_from(models: Models, totals: DataFrame | None = None) -> DataFrame:
    """Plan count, clubs with each headline price and clubs without plans per run date."""
    plans = models["dim_plan"].groupBy(*BY).agg(F.count("plan_name").alias("total_plans"))
    planned = models["bridge_club_plan"].select(*BY, "location_id").distinct()
    without = _count(
        models["dim_club"].join(planned, [*BY, "location_id"], "left_anti"), "clubs_without_plans"
    )
    out = _attach(totals if totals is not None else club_totals(models), plans, without)
    return out.select(
        *BY,
        _zero("total_plans"),
        "clubs_with_smart_price",
        "clubs_with_fit_price",
        "clubs_with_black_price",
        _zero("clubs_without_plans"),
    )


def kpi_services_from(models: Models, totals: DataFrame | None = None) -> DataFrame:
    """Average services per club by kind and in total, and schedule coverage, per run date."""
    bridges = [
        _count(models[f"bridge_club_{prefix}"], f"n_{table}")
        for _, table, prefix in clubs.SERVICE_KINDS
    ]
    scheduled = models["fact_schedule"].select(*BY, "location_id").distinct()
    covered = _count(
        models["dim_club"].join(scheduled, [*BY, "location_id"], "left_semi"), "n_scheduled"
    )
    out = _attach(totals if totals is not None else club_totals(models), *bridges, covered)
    n = F.col("total_clubs")
    n_act, n_fac, n_feat = (F.coalesce(F.col(c), F.lit(0)) for c in ("n_activities", "n_facilities", "n_features"))
    return out.select(
        *BY,
        safe_ratio(n_act, n).alias("avg_activities_per_club"),
        safe_ratio(n_fac, n).alias("avg_facilities_per_club"),
        safe_ratio(n_feat, n).alias("avg_features_per_club"),
        safe_ratio(n_act + n_fac + n_feat, n).alias("avg_services_per_club"),
        safe_ratio(F.coalesce(F.col("n_scheduled"), F.lit(0)), n).alias("schedule_coverage"),
    )


def dashboard_measures_from(models: Models) -> DataFrame:
    """All eighteen distinct measures in one row per run date."""
    totals = club_totals(models)
    geography = kpi_geography_from(models, totals).drop("total_clubs", "cities_covered")
    out = kpi_overview_from(models, totals)
    for part in (geography, kpi_plans_from(models, totals), kpi_services_from(models, totals)):
        out = out.join(part, BY, "left")
    return out


def clubs_by_city_from(models: Models) -> DataFrame:
    """Clubs per city (null city its own row), share of N and rank per day."""
    dim = models["dim_club"]
    counts = dim.groupBy(*BY, "city_state").agg(F.count(F.lit(1)).alias("n_clubs"))
    totals = _count(dim, "total_clubs")
    order = Window.partitionBy(*BY).orderBy(F.col("n_clubs").desc(), F.col("city_state").asc_nulls_last())
    return counts.join(totals, BY).select(
        *BY,
        "city_state",
        "n_clubs",
        safe_ratio(F.col("n_clubs"), F.col("total_clubs")).alias("share"),
        F.row_number().over(order).alias("rank"),
    )


def service_coverage_from(models: Models) -> DataFrame:
    """Clubs offering each service id, paired with each of its names."""
    totals = _count(models["dim_club"], "total_clubs")
    parts = []
    for kind, _, prefix in clubs.SERVICE_KINDS:
        key = f"{prefix}_id"
        offered = (
            models[f"bridge_club_{prefix}"].where(F.col(key).isNotNull())
            .groupBy(*BY, key).agg(F.count(F.lit(1)).alias("n_clubs"))
        )
        names = models[f"dim_{prefix}"].select(*BY, key, F.col(f"{prefix}_name").alias("name")).distinct()
        parts.append(
            offered.join(names, [*BY, key]).select(
                *BY, F.lit(kind).alias("kind"), F.col(key).alias("service_id"), "name", "n_clubs"
            )
        )
    return union_by_name(parts).join(totals, BY).select(
        *BY, "kind", "service_id", "name", "n_clubs",
        safe_ratio(F.col("n_clubs"), F.col("total_clubs")).alias("share"),
    )


def plan_pricing_from(models: Models) -> DataFrame:
    """Availability and spread of each headline price; all plans every day."""
    columns = [column for _, _, column in clubs.PRICE_PLANS]
    labels = {column: plan for plan, _, column in clubs.PRICE_PLANS}
    prices = models["dim_club"].select(*BY, *[F.col(c).alias(labels[c]) for c in columns])
    long = prices.unpivot(BY, list(labels.values()), "plan", "price")
    return long.groupBy(*BY, "plan").agg(
        F.count("price").alias("n_clubs"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )


def club_detail_from(models: Models) -> DataFrame:
    """One row per club with counts of plans, services and scheduled days.

    Each bridge is counted per club first and then left-joined, so the counts
    never multiply one another.
    """
    keys = [*BY, "location_id"]
    parts = [_club_count(models["bridge_club_plan"], "n_plans")]
    parts += [
        _club_count(models[f"bridge_club_{prefix}"], f"n_{table}")
        for _, table, prefix in clubs.SERVICE_KINDS
    ]
    days = (
        models["fact_schedule"].where(F.col("location_id").isNotNull())
        .groupBy(*keys).agg(F.count_distinct("day_name").alias("n_schedule_days"))
    )
    out = models["dim_club"].select(
        *keys, "club_name", "city_state", "latitude", "longitude", *clubs.PRICE_COLUMNS
    )
    for part in [*parts, days]:
        out = out.join(part, keys, "left")
    return out.select(
        *keys, "club_name", "city_state", "latitude", "longitude", *clubs.PRICE_COLUMNS,
        *[_zero(c) for c in ("n_plans", "n_activities", "n_facilities", "n_features", "n_schedule_days")],
    )


def _club_count(df: DataFrame, alias: str) -> DataFrame:
    return (
        df.where(F.col("location_id").isNotNull())
        .groupBy(*BY, "location_id").agg(F.count(F.lit(1)).alias(alias))
    )


# Query entry points.


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview page measures per run date."""
    return kpi_overview_from(gold.load_gold(spark, data_dir, ["city_state", "facilities", "features", "activities"])[0])


def kpi_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography page measures per run date."""
    return kpi_geography_from(gold.load_gold(spark, data_dir, ["city_state", "sales_available"])[0])


def kpi_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plans page measures per run date."""
    return kpi_plans_from(gold.load_gold(spark, data_dir, ["prices", "plan_names"])[0])


def kpi_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services page measures per run date."""
    return kpi_services_from(gold.load_gold(spark, data_dir, [*silver.SERVICE_IDS, "schedules"])[0])


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard pages' eighteen measures in one row per run date."""
    return dashboard_measures_from(gold.load_gold(spark, data_dir)[0])


def club_distance_bands(spark: SparkSession, data_dir: str, width_km: int = 25) -> DataFrame:
    """Clubs per run date by distance from the search point, in bands of ``width_km``.

    Text that isn't a number of km, as well as null, falls into one band
    without ends.
    """
    listed = silver.silver_clubs_from(silver.load_latest(spark, data_dir, silver.CLUB_FIELDS))
    number = F.regexp_extract("distance", r"\A([0-9]{1,6}(\.[0-9]+)?) *[kK][mM]\z", 1)
    band = F.floor(number.try_cast("double") / width_km) * width_km
    counts = listed.select(*BY, band.alias("from_km")).groupBy(*BY, "from_km").agg(F.count("*").alias("n_clubs"))
    total = F.sum("n_clubs").over(Window.partitionBy(*BY))
    return counts.select(
        *BY, "from_km", (F.col("from_km") + width_km).alias("to_km"), "n_clubs", (F.col("n_clubs") / total).alias("share")
    )


def clubs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City distribution of clubs per run date: clubs, share of the network and rank."""
    return clubs_by_city_from(gold.load_gold(spark, data_dir, ["city_state"])[0])


def service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs offering each activity, facility and feature, and their share, per run date."""
    return service_coverage_from(gold.load_gold(spark, data_dir, ["facilities", "features", "activities"])[0])


def plan_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs with each headline price and its min, mean and max per run date."""
    return plan_pricing_from(gold.load_gold(spark, data_dir, ["prices"])[0])


def club_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per club and run date: identity, place, prices and counts of plans, services and
    days.
    """
    fields = ["club_name", "city_state", "latitude", "longitude", "prices", "plan_names", "schedules", *silver.SERVICE_IDS]
    return club_detail_from(gold.load_gold(spark, data_dir, fields)[0])


# Reference SQL (DuckDB) for the measures above, over the reference models;
# used by the tests as an independent check.

_WITH_MODELS = f"WITH {gold._MODEL_CTES}"

_CLUB_TOTALS = """
totals AS (
  SELECT run_date, count(*) AS total_clubs, count(DISTINCT city_state) AS cities_covered,
    count(*) FILTER (WHERE sales_available) AS n_sales,
    count(price_smart) AS n_smart, count(price_fit) AS n_fit, count(price_black) AS n_black
  FROM dim_club GROUP BY run_date)
"""

KPI_OVERVIEW_SQL = f"""{_WITH_MODELS}, {_CLUB_TOTALS}
SELECT t.run_date, t.total_clubs, t.cities_covered,
  (SELECT count(DISTINCT activity_id) FROM dim_activity d WHERE d.run_date = t.run_date) AS total_activities,
  (SELECT count(DISTINCT facility_id) FROM dim_facility d WHERE d.run_date = t.run_date) AS total_facilities,
  (SELECT count(DISTINCT feature_id) FROM dim_feature d WHERE d.run_date = t.run_date) AS total_features
FROM totals t
"""

KPI_GEOGRAPHY_SQL = f"""{_WITH_MODELS}, {_CLUB_TOTALS},
top AS (SELECT run_date, max(n) AS top_n FROM (
  SELECT run_date, city_state, count(*) AS n FROM dim_club WHERE city_state IS NOT NULL GROUP BY ALL)
  GROUP BY run_date)
SELECT t.run_date, t.total_clubs, t.cities_covered,
  CASE WHEN t.cities_covered > 0 THEN t.total_clubs / t.cities_covered END AS avg_clubs_per_city,
  top.top_n / t.total_clubs AS top_city_share,
  t.n_sales / t.total_clubs AS sales_availability_rate
FROM totals t LEFT JOIN top USING (run_date)
"""

KPI_PLANS_SQL = f"""{_WITH_MODELS}, {_CLUB_TOTALS}
SELECT t.run_date,
  (SELECT count(plan_name) FROM dim_plan p WHERE p.run_date = t.run_date) AS total_plans,
  t.n_smart AS clubs_with_smart_price, t.n_fit AS clubs_with_fit_price, t.n_black AS clubs_with_black_price,
  (SELECT count(*) FROM dim_club c WHERE c.run_date = t.run_date AND NOT EXISTS (
     SELECT 1 FROM bridge_club_plan b WHERE b.run_date = c.run_date AND b.location_id = c.location_id))
    AS clubs_without_plans
FROM totals t
"""

KPI_SERVICES_SQL = f"""{_WITH_MODELS}, {_CLUB_TOTALS},
n AS (SELECT t.run_date, t.total_clubs,
  (SELECT count(*) FROM bridge_club_activity b WHERE b.run_date = t.run_date) AS a,
  (SELECT count(*) FROM bridge_club_facility b WHERE b.run_date = t.run_date) AS f,
  (SELECT count(*) FROM bridge_club_feature b WHERE b.run_date = t.run_date) AS e,
  (SELECT count(*) FROM dim_club c WHERE c.run_date = t.run_date AND EXISTS (
     SELECT 1 FROM fact_schedule s WHERE s.run_date = c.run_date AND s.location_id = c.location_id)) AS s
  FROM totals t)
SELECT run_date, a / total_clubs AS avg_activities_per_club, f / total_clubs AS avg_facilities_per_club,
  e / total_clubs AS avg_features_per_club, (a + f + e) / total_clubs AS avg_services_per_club,
  s / total_clubs AS schedule_coverage
FROM n
"""

DASHBOARD_MEASURES_SQL = f"""
SELECT * FROM ({KPI_OVERVIEW_SQL}) o
JOIN (SELECT * EXCLUDE (total_clubs, cities_covered) FROM ({KPI_GEOGRAPHY_SQL})) g USING (run_date)
JOIN ({KPI_PLANS_SQL}) p USING (run_date)
JOIN ({KPI_SERVICES_SQL}) s USING (run_date)
"""

CLUBS_BY_CITY_SQL = f"""{_WITH_MODELS},
counts AS (SELECT run_date, city_state, count(*) AS n_clubs FROM dim_club GROUP BY ALL)
SELECT run_date, city_state, n_clubs,
  n_clubs / sum(n_clubs) OVER (PARTITION BY run_date) AS share,
  CAST(row_number() OVER (PARTITION BY run_date ORDER BY n_clubs DESC, city_state ASC NULLS LAST) AS INTEGER) AS rank
FROM counts
"""


def _coverage_sql(kind: str, prefix: str) -> str:
    return f"""
SELECT b.run_date, '{kind}' AS kind, b.{prefix}_id AS service_id, d.name, b.n_clubs
FROM (SELECT run_date, {prefix}_id, count(*) AS n_clubs FROM bridge_club_{prefix}
      WHERE {prefix}_id IS NOT NULL GROUP BY ALL) b
JOIN (SELECT DISTINCT run_date, {prefix}_id, {prefix}_name AS name FROM dim_{prefix}) d
  ON d.run_date = b.run_date AND d.{prefix}_id = b.{prefix}_id
"""


SERVICE_COVERAGE_SQL = f"""{_WITH_MODELS},
totals AS (SELECT run_date, count(*) AS total_clubs FROM dim_club GROUP BY run_date),
offered AS ({" UNION ALL ".join(_coverage_sql(k, p) for k, _, p in clubs.SERVICE_KINDS)})
SELECT o.*, o.n_clubs / t.total_clubs AS share FROM offered o JOIN totals t USING (run_date)
"""

PLAN_PRICING_SQL = f"""{_WITH_MODELS}
SELECT run_date, plan, count(price) AS n_clubs, min(price) AS min_price, avg(price) AS avg_price,
  max(price) AS max_price
FROM (
  SELECT run_date, 'smart' AS plan, price_smart AS price FROM dim_club
  UNION ALL SELECT run_date, 'black', price_black FROM dim_club
  UNION ALL SELECT run_date, 'fit', price_fit FROM dim_club
  UNION ALL SELECT run_date, 'black_no_commitment', price_black_no_commitment FROM dim_club)
GROUP BY ALL
"""

CLUB_DETAIL_SQL = f"""{_WITH_MODELS}
SELECT c.run_date, c.location_id, c.club_name, c.city_state, c.latitude, c.longitude,
  c.price_smart, c.price_black, c.price_fit, c.price_black_no_commitment,
  (SELECT count(*) FROM bridge_club_plan b WHERE b.run_date = c.run_date AND b.location_id = c.location_id) AS n_plans,
  (SELECT count(*) FROM bridge_club_activity b WHERE b.run_date = c.run_date AND b.location_id = c.location_id) AS n_activities,
  (SELECT count(*) FROM bridge_club_facility b WHERE b.run_date = c.run_date AND b.location_id = c.location_id) AS n_facilities,
  (SELECT count(*) FROM bridge_club_feature b WHERE b.run_date = c.run_date AND b.location_id = c.location_id) AS n_features,
  (SELECT count(DISTINCT day_name) FROM fact_schedule s WHERE s.run_date = c.run_date AND s.location_id = c.location_id)
    AS n_schedule_days
FROM dim_club c
"""
