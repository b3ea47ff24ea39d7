"""What became of every topic message.

A message is set aside when its landed line is not one JSON object. Of a
club's good messages of a run date the newest is kept, and the club's silver
rows come from it; the others are superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.clubs import LISTING_SCHEMA
from venuelake.functions.parse import to_bigint, to_instant
from venuelake.operators.dedupe import latest_per_key
from venuelake.plans.silver import KEYS
from venuelake.plans.streams import LANDED_SQL
from venuelake.session import ensure_checkpoint_dir, use_utc
from venuelake.sources.pages import is_json_object
from venuelake.sources.tables import read_listing_messages
from venuelake.sources.topic import expand_record
from venuelake.streaming.landing import landed_line, landing_day

#: What decides among the good messages of a club and day; the greatest is kept.
_ORDER = ["_timed", "scraped_at", "msg_offset"]


def landed_messages(messages: DataFrame) -> DataFrame:
    """``(msg_offset, run_date, line, good)``: each message as it is landed."""
    lines = messages.select("msg_offset", landing_day().alias("run_date"), landed_line().alias("line"))
    return lines.withColumn("good", is_json_object(F.col("line")))


def kept_listings(messages: DataFrame) -> DataFrame:
    """The kept message of each club and run date as its latest listing.

    The silver tables are built from these rows as from those of bronze, so
    each silver row leads back to one ``msg_offset``.
    """
    good = landed_messages(messages).where("good")
    parsed = good.select("msg_offset", "run_date", F.from_json("line", LISTING_SCHEMA).alias("record"))
    records = expand_record(parsed, keep=["msg_offset", "run_date"])
    records = records.withColumns({"location_id": to_bigint("location_id"), "scraped_at": to_instant("scraped_at")})
    order = [F.col("scraped_at").isNotNull(), F.col("scraped_at"), F.col("msg_offset")]
    return latest_per_key(records, KEYS, order)


def trace_messages(messages: DataFrame) -> DataFrame:
    """One row per message with its ``outcome``: ``bad``, ``kept`` or ``superseded``.

    The greatest scraped time of a club and run date is kept, none losing to
    any, and among equals the greatest offset; messages without a club id form
    one group per day. ``kept_offset`` names the kept message of the group.
    """
    fields = {name: F.get_json_object("line", f"$.{name}") for name in ("location_id", "scraped_at", "source_url")}
    read = landed_messages(messages).select(
        "msg_offset", "run_date", "good", *[F.when(F.col("good"), value).alias(name) for name, value in fields.items()]
    )
    read = read.withColumns({"location_id": to_bigint("location_id"), "scraped_at": to_instant("scraped_at")})
    # Stored once: the lines are parsed here and read by both sides of the join.
    read = read.withColumn("_timed", F.col("scraped_at").isNotNull()).checkpoint()
    kept = read.where("good").groupBy(*KEYS).agg(F.max(F.struct(*_ORDER))["msg_offset"].alias("kept_offset"))
    kept = kept.select(F.col("run_date").alias("_day"), F.col("location_id").alias("_club"), "kept_offset")
    same = (F.col("run_date") == F.col("_day")) & F.col("location_id").eqNullSafe(F.col("_club")) & F.col("good")
    outcome = (
        F.when(~F.col("good"), "bad").when(F.col("msg_offset") == F.col("kept_offset"), "kept").otherwise("superseded")
    )
    return read.join(kept, same, "left").select(
        "msg_offset", "run_date", "location_id", "scraped_at", "source_url", outcome.alias("outcome"), "kept_offset"
    )


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every message of the listings topic to what became of it."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    return trace_messages(read_listing_messages(spark, data_dir))


# Reference SQL (DuckDB), used by the tests as an independent check.

_CLUB_TEXT = "trim(json_extract_string(line, '$.location_id'), ' ')"
_STAMP = "json_extract_string(line, '$.scraped_at')"
_INSTANT = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?'"

MESSAGE_LINEAGE_SQL = f"""
WITH landed AS (
  SELECT msg_offset, run_date, replace(replace(value_text, chr(13), ' '), chr(10), ' ') AS text FROM {LANDED_SQL}),
lines AS (
  SELECT msg_offset, run_date,
    CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS line FROM landed),
good AS (
  SELECT msg_offset, run_date,
    CASE WHEN regexp_full_match({_CLUB_TEXT}, '[+-]?[0-9]+') THEN try_cast({_CLUB_TEXT} AS BIGINT) END AS location_id,
    CASE WHEN regexp_full_match({_STAMP}, {_INSTANT}) THEN timezone('UTC', try_cast(
      CASE WHEN regexp_full_match({_STAMP}, '.*(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN {_STAMP} ELSE {_STAMP} || '+00:00' END
      AS TIMESTAMPTZ)) END AS scraped_at,
    json_extract_string(line, '$.source_url') AS source_url
  FROM lines WHERE line IS NOT NULL),
traced AS (
  SELECT *, first_value(msg_offset) OVER (
    PARTITION BY run_date, location_id ORDER BY scraped_at DESC NULLS LAST, msg_offset DESC) AS kept_offset
  FROM good)
SELECT msg_offset, run_date, location_id, scraped_at, source_url,
  CASE WHEN msg_offset = kept_offset THEN 'kept' ELSE 'superseded' END AS outcome, kept_offset FROM traced
UNION ALL
SELECT msg_offset, run_date, NULL, NULL, NULL, 'bad', NULL FROM lines WHERE line IS NULL
"""
