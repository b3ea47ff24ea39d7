"""Properties of the versioning step: input order, partitioning and exact
repeats never change silver; tied records resolve the same way everywhere."""

from __future__ import annotations

from pyspark.sql import functions as F

from venuelake.plans import silver
from venuelake.sources.tables import read_bronze_records


def _tables(bronze):
    return {name: sorted(map(tuple, df.collect()), key=str)
            for name, df in silver.silver_tables_from(silver.latest_listings(bronze)).items()}


def test_order_partitioning_and_repeats_leave_silver_unchanged(spark, sf0001):
    bronze = read_bronze_records(spark, sf0001)
    shuffled = bronze.orderBy(F.rand(7)).repartition(5)
    repeated = bronze.unionByName(bronze.sample(fraction=0.3, seed=11))
    expected = _tables(bronze)
    assert _tables(shuffled) == expected
    assert _tables(repeated) == expected


def test_ties_pick_one_winner_for_every_table(spark):
    # Made-up records: two different versions of club 9 with the same time.
    rows = [
        ("9", "Alpha", "Lun", "06-22", "2026-09-05T06:00:00Z"),
        ("9", "Beta", "Mar", "07-21", "2026-09-05T06:00:00Z"),
    ]
    base = spark.createDataFrame(rows, "location_id string, club_name string, day string, hours string, scraped_at string")
    bronze = base.select(
        "location_id", "club_name",
        F.create_map(F.col("day"), F.array(F.struct(F.struct(F.col("day").alias("weekday"),
                                                             F.col("hours").alias("time")).alias("table"))))
        .alias("schedules"),
        "scraped_at", F.lit(2026).alias("year"), F.lit(9).alias("month"), F.lit(5).alias("day"),
    )
    winners = set()
    for df in (bronze, bronze.orderBy(F.desc("club_name")), bronze.repartition(2)):
        latest = silver.latest_listings(df)
        name = latest.select("club_name").first()[0]
        day = silver.silver_schedules_from(latest).select("day_name").first()[0]
        winners.add((name, day))
    assert winners in ({("Alpha", "Monday")}, {("Beta", "Tuesday")})
