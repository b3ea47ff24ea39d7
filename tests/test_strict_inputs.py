"""Strict reading of JSON and text values, chains of links, and the newer reports.

All values in this file are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from venuelake.functions.parse import to_bigint, to_boolean
from venuelake.operators.dedupe import row_fingerprint
from venuelake.operators.graph import reachable
from venuelake.plans import dashboard, gold, history


def test_values_reject_a_final_line_break_and_blanks(spark):
    rows = spark.createDataFrame([("7\n", " true"), ("07", "TRUE")], "n string, b string")
    found = rows.select(to_bigint("n", trim=False).alias("n"), to_boolean("b").alias("b")).collect()
    assert [tuple(r) for r in found] == [(None, None), (7, True)]


def test_fingerprints_differ_by_the_place_of_a_null(spark):
    rows = spark.createDataFrame([(None, "x"), ("x", None)], "a string, b string")
    assert rows.select(row_fingerprint(rows)).distinct().count() == 2


def test_long_chain_and_cycle_match_their_lengths(spark):
    edges = [(k, k + 1) for k in range(300)] + [(1000, 1001), (1001, 1002), (1002, 1000)]
    starts = spark.createDataFrame([(0,), (1001,)], "start int")
    found = reachable(starts, spark.createDataFrame(edges, "src int, dst int"))
    expected = {(0, k, k) for k in range(301)} | {(1001, 1001, 0), (1001, 1002, 1), (1001, 1000, 2)}
    assert {tuple(r) for r in found.collect()} == expected


def test_price_summary_counts_every_change_once(spark, sf0001):
    summary = history.price_change_summary(spark, sf0001)
    total = summary.select(F.sum(F.col("n_rose") + F.col("n_fell") + F.col("n_appeared") + F.col("n_vanished"))).first()[0]
    assert total == history.club_price_changes(spark, sf0001).count() > 0


def test_distance_bands_cover_every_club(spark, sf0001):
    rows = dashboard.club_distance_bands(spark, sf0001).collect()
    shares = {}
    for row in rows:
        shares[row["run_date"]] = shares.get(row["run_date"], 0) + row["share"]
        assert row["from_km"] is None or (row["from_km"] % 25 == 0 and row["to_km"] == row["from_km"] + 25)
    assert rows and all(total == pytest.approx(1) for total in shares.values())


def test_city_report_reads_no_nested_field(spark, sf0001):
    models, _ = gold.load_gold(spark, sf0001, ["city_state"])
    plan = models["dim_club"].select("city_state")._jdf.queryExecution().analyzed().toString()
    assert "Scan ExistingRDD" in plan or "LogicalRDD" in plan
    kept = [line for line in plan.splitlines() if "LogicalRDD" in line]
    assert kept and all("facilities" not in line for line in kept)
