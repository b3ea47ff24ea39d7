"""Landed bronze as JSON lines under ``year=/month=/day=`` folders.

``write_bronze`` appends records unchanged (one JSON object per line) under
the run date's folders; ``read_bronze_lines`` scans them back with the
explicit listing schema, never inferring it, and sets aside lines that are
not one JSON object before anything else sees them, so a broken line cannot
pose as a club without an id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelake.clubs import LISTING_FIELDS, LISTING_SCHEMA
from venuelake.sources.pages import is_json_object
from venuelake.sources.topic import expand_record


def with_run_date_parts(df: DataFrame, day: Column) -> DataFrame:
    """Adds zero-padded text ``year``, ``month``, ``day`` of a DATE column."""
    return df.withColumns({
        "year": F.date_format(day, "yyyy"),
        "month": F.date_format(day, "MM"),
        "day": F.date_format(day, "dd"),
    })


def write_bronze(records: DataFrame, root: str, run_date: Column, max_records: int = 50) -> None:
    """Append listing records as JSON lines under their run date's folders.

    Nulls are written out; an empty input writes no file. ``max_records``
    caps the lines per file (raise it at scale).
    """
    fields = [c for c in LISTING_FIELDS if c in records.columns]
    lines = records.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"),
        run_date.alias("_run_date"),
    )
    lines = with_run_date_parts(lines, F.col("_run_date")).drop("_run_date")
    (lines.write.mode("append")
     .partitionBy("year", "month", "day")
     .option("maxRecordsPerFile", max_records)
     .text(root))


def read_bronze_lines(
    spark: SparkSession,
    root: str,
    days: Iterable[dt.date] | None = None,
    schema: T.StructType = LISTING_SCHEMA,
) -> tuple[DataFrame, DataFrame]:
    """Read landed JSON lines: ``(records, rejected)``.

    ``records`` has the listing fields parsed with ``schema`` plus integer
    ``year``, ``month``, ``day``; ``rejected`` holds the lines that are not
    one JSON object with their folder's date parts. Filtering on ``days``
    prunes the day folders at listing time.
    """
    lines = spark.read.text(root)
    if days is not None:
        keep = F.lit(False)
        for d in days:
            keep = keep | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
        lines = lines.where(keep)
    tagged = lines.withColumn("_good", is_json_object(F.col("value")))
    parsed = tagged.where(F.col("_good")).select(
        F.from_json(F.col("value"), schema).alias("_record"), "year", "month", "day"
    )
    records = expand_record(parsed, "_record", keep=["year", "month", "day"])
    records = records.select(*[f.name for f in schema.fields], "year", "month", "day")
    rejected = tagged.where(~F.col("_good")).select(F.col("value").alias("line"), "year", "month", "day")
    return records, rejected
