"""Batch jobs over the listings topic: decode, quarantine and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.clubs import LISTING_SCHEMA
from venuelake.sources.tables import read_listing_messages
from venuelake.sources.topic import classify_messages, decode, quarantine, redeliveries


def decoded_listing_fields(decoded: DataFrame) -> DataFrame:
    """Key listing fields of decoded messages, leaves as text."""
    r = F.col("record")
    facilities = r.getField("facilities")
    return decoded.select(
        "msg_offset",
        r.getField("location_id").alias("location_id"),
        r.getField("club_name").alias("club_name"),
        r.getField("city_state").alias("city_state"),
        r.getField("latitude").alias("latitude"),
        r.getField("sales_available").alias("sales_available"),
        r.getField("scraped_at").alias("scraped_at"),
        F.when(facilities.isNotNull(), F.size(facilities)).cast("int").alias("n_facilities"),
        r.getField("prices").getItem("smart").getField("value").alias("price_smart_text"),
    )


def decode_listing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good messages as listing records; bad ones are set aside, not fatal."""
    classified = classify_messages(read_listing_messages(spark, data_dir))
    return decoded_listing_fields(decode(classified, LISTING_SCHEMA))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not one JSON object, with their text and reason."""
    return quarantine(classify_messages(read_listing_messages(spark, data_dir)))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of messages delivered more than once with identical bytes."""
    return redeliveries(read_listing_messages(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above; used by the tests as an
# independent check. DuckDB's JSON functions reject what is not one JSON
# object exactly as the jobs do.

_TEXT = "(SELECT *, decode(value) AS value_text FROM listing_messages)"
_GOOD = "coalesce(CASE WHEN json_valid(value_text) THEN json_type(value_text) = 'OBJECT' END, false)"

DECODE_LISTING_MESSAGES_SQL = f"""
SELECT msg_offset,
  json_extract_string(value_text, '$.location_id') AS location_id,
  json_extract_string(value_text, '$.club_name') AS club_name,
  json_extract_string(value_text, '$.city_state') AS city_state,
  json_extract_string(value_text, '$.latitude') AS latitude,
  json_extract_string(value_text, '$.sales_available') AS sales_available,
  json_extract_string(value_text, '$.scraped_at') AS scraped_at,
  CAST(CASE WHEN json_type(value_text, '$.facilities') = 'ARRAY'
       THEN json_array_length(value_text, '$.facilities') END AS INTEGER) AS n_facilities,
  json_extract_string(value_text, '$.prices.smart.value') AS price_smart_text
FROM {_TEXT} WHERE {_GOOD}
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT msg_offset, msg_timestamp,
  CASE WHEN octet_length(value) = 0 THEN 'empty' ELSE 'invalid' END AS reason,
  value_text
FROM {_TEXT} WHERE NOT {_GOOD}
"""

REDELIVERED_MESSAGES_SQL = """
SELECT min(msg_offset) AS first_offset, count(*) AS n_messages,
  list(msg_offset ORDER BY msg_offset) AS offsets,
  min(msg_timestamp) AS first_at, max(msg_timestamp) AS last_at
FROM listing_messages WHERE octet_length(value) > 0
GROUP BY value HAVING count(*) > 1
"""
