"""Readers for the feed's landed tables, each with its explicit schema.

Every table lives at ``<data_dir>/<name>.parquet``. Reading with a declared
schema (never inference) keeps types stable from day to day and lets Parquet
prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from venuelake.clubs import BRONZE_SCHEMA

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("service_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon_svg_slug", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a named table with its declared schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listing records with the 22 listing fields and year/month/day."""
    return read_table(spark, data_dir, "bronze_records", BRONZE_SCHEMA)


def read_listing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages read from the listings topic."""
    return read_table(spark, data_dir, "listing_messages", MESSAGE_SCHEMA)


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches of listing pages."""
    return read_table(spark, data_dir, "listing_pages", PAGE_SCHEMA)


def read_service_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API's service catalogue."""
    return read_table(spark, data_dir, "service_catalog", CATALOG_SCHEMA)
