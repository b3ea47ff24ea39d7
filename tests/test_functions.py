"""Text-to-typed conversions on made-up edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from venuelake.functions.parse import local_date, to_bigint, to_boolean, to_double, to_instant, trim_spaces


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_club_keys(spark):
    values = ["2018225", "07", " 7 ", "\t7", "7.0", "x7", "", None, "+3", "99999999999999999999"]
    assert _apply(spark, to_bigint, values) == [2018225, 7, 7, None, None, None, None, None, 3, None]


def test_decimals(spark):
    values = ["69900", "69900.0", "69900.00", "69,900", "4,65", "4.65", "-74.1", "1e3", "1d", "NaN", "", None]
    assert _apply(spark, to_double, values) == [69900.0, 69900.0, 69900.0, None, None, 4.65, -74.1, 1000.0,
                                                None, None, None, None]


def test_flags(spark):
    values = ["true", "FALSE", "t", "f", "yes", "No", "y", "n", "1", "0", "maybe", None]
    assert _apply(spark, to_boolean, values) == [True, False, True, False, True, False, True, False,
                                                 True, False, None, None]


def test_instants(spark):
    values = [
        "2026-09-05T06:00:00+00:00",
        "2026-09-05T06:00:00.5Z",
        "2026-09-05 06:00:00",
        "2026-09-05T08:00:00+02:00",
        "2026-09-05T06:00:00.123456Z",
        "2026-09-05",
        "05/09/2026 06:00",
        "2026-09-05T25:00:00Z",
        None,
    ]
    six = dt.datetime(2026, 9, 5, 6, 0)
    assert _apply(spark, to_instant, values) == [
        six, six.replace(microsecond=500000), six, six, six.replace(microsecond=123456), None, None, None, None
    ]


def test_local_day_boundaries(spark):
    rows = [(dt.datetime(2026, 9, 5, 23, 30),), (dt.datetime(2026, 3, 1, 23, 30),), (dt.datetime(2026, 9, 5, 22, 59),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    days = [r[0] for r in df.select(local_date("ts", "Africa/Casablanca")).collect()]
    assert days == [dt.date(2026, 9, 6), dt.date(2026, 3, 1), dt.date(2026, 9, 5)]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    values = ["  North  ", "South\t", "\u00a0East", "", None]
    assert _apply(spark, trim_spaces, values) == ["North", "South\t", "\u00a0East", "", None]
