"""Crawl jobs over fetched listing pages: flatten locations, build topic
messages, find missing pages, follow page chains and summarise crawl health.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelake.operators.graph import reachable
from venuelake.session import ensure_checkpoint_dir, new_run_dir, use_utc
from venuelake.sources.pages import (
    crawl_day,
    is_object,
    listing_value,
    next_page_link,
    page_number,
    parse_pages,
    unnest_pages,
    vget,
)
from venuelake.sources.tables import read_listing_pages
from venuelake.sources.topic import publish_messages


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_pages(read_listing_pages(spark, data_dir))


def _count_or_zero(array):
    return F.coalesce(F.size(array), F.lit(0)).cast("int")


def unnest_listing_pages_from(parsed: DataFrame) -> DataFrame:
    """Listing rows with provenance from parsed pages; see :func:`unnest_listing_pages`."""
    locations = unnest_pages(parsed)
    loc = F.col("loc")
    return locations.select(
        "fetch_id",
        F.col("position").cast("int").alias("position"),
        vget(loc, "$.id", "string").alias("location_id"),
        vget(loc, "$.name", "string").alias("club_name"),
        vget(loc, "$.address.third_line", "string").alias("city_state"),
        vget(loc, "$.address.position.latitude", "string").alias("latitude"),
        vget(loc, "$.address.position.longitude", "string").alias("longitude"),
        _count_or_zero(vget(loc, "$.facilities", "array<variant>")).alias("n_facilities"),
        _count_or_zero(vget(loc, "$.features", "array<variant>")).alias("n_features"),
        _count_or_zero(vget(loc, "$.activities", "array<variant>")).alias("n_activities"),
        is_object(vget(loc, "$.promotion")).alias("has_promotion"),
        F.col("url").alias("source_url"),
        F.col("fetched_at").alias("scraped_at"),
    )


def listing_messages_from(parsed: DataFrame) -> DataFrame:
    """One JSON message per location of every usable page, refetches included."""
    locations = unnest_pages(parsed)
    return locations.select(
        "fetch_id",
        F.col("position").cast("int").alias("position"),
        vget(F.col("loc"), "$.id", "string").alias("location_id"),
        listing_value(F.col("loc"), F.col("url"), F.col("fetched_at")).alias("value"),
    )


def page_links_from(parsed: DataFrame) -> DataFrame:
    """``(url, next_url)`` for every usable fetch with a truthy next_page."""
    return (
        parsed.where(F.col("usable"))
        .select("url", next_page_link(F.col("doc"), F.col("url")).alias("next_url"))
        .where(F.col("next_url").isNotNull())
    )


# Query entry points.


def unnest_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-null location of each usable fetched page, with id, place, service
    counts and provenance.
    """
    return unnest_listing_pages_from(_pages(spark, data_dir))


def crawl_listings_to_topic(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Publish one message per fetched location and return what was sent.

    ``sink`` is the topic's location: a ``kafka://<servers>/<topic>`` address
    or a folder for a file-backed topic (a fresh one under the shared folder
    by default).
    """
    messages = listing_messages_from(_pages(spark, data_dir))
    publish_messages(messages, sink or new_run_dir(spark, "listings-topic"))
    return messages


def pending_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked pages that no usable fetch covers, with the number of links."""
    parsed = _pages(spark, data_dir)
    links = page_links_from(parsed)
    fetched = parsed.where(F.col("usable")).select(F.col("url").alias("next_url")).distinct()
    return (
        links.join(fetched, "next_url", "left_anti")
        .groupBy("next_url")
        .agg(F.count(F.lit(1)).alias("n_links"))
    )


def crawl_chain_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page reachable from each search's first page, with hop count."""
    ensure_checkpoint_dir(spark)
    parsed = _pages(spark, data_dir)
    edges = page_links_from(parsed).select(F.col("url").alias("src"), F.col("next_url").alias("dst"))
    starts = parsed.where(page_number(F.col("url")) == "1").select(F.col("url").alias("start_url"))
    reached = reachable(starts, edges, start="start_url", node="url")
    fetched = parsed.where(F.col("usable")).select("url").distinct().withColumn("fetched", F.lit(True))
    return reached.join(fetched, "url", "left").select(
        "start_url", "url", F.col("hops").cast("int").alias("hops"),
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
    )


def crawl_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches, failures, unreadable bodies and locations per local crawl day."""
    parsed = _pages(spark, data_dir)
    given = vget(F.col("doc"), "$.locations")
    locations = vget(F.col("doc"), "$.locations", "array<variant>")
    present = F.filter(locations, lambda x: x.isNotNull() & ~F.is_variant_null(x))
    per_fetch = parsed.select(
        crawl_day(F.col("fetched_at")).alias("crawl_date"),
        "url",
        (F.col("http_status") != 200).alias("failed"),
        ((F.col("http_status") == 200) & ~F.col("usable")).alias("unreadable"),
        (F.col("usable") & (given.isNull() | F.is_variant_null(given))).alias("no_locations"),
        F.when(F.col("usable"), F.coalesce(F.size(present), F.lit(0))).otherwise(0).alias("n_locations"),
    )
    return per_fetch.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if("failed").alias("n_failed"),
        F.count_if("unreadable").alias("n_unreadable"),
        F.count_if("no_locations").alias("n_no_locations"),
        F.sum("n_locations").cast("bigint").alias("n_locations"),
        F.count_distinct("url").alias("n_distinct_urls"),
    )


# Reference SQL (DuckDB) for the jobs above; used by the tests as an
# independent check. The chain's zone is UTC+1 over the whole span of the
# data; DuckDB's bundled zone rules for it differ from the IANA rules Spark
# uses, so the crawl day applies the fixed offset.

_USABLE = "(http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false))"

LOCATIONS_SQL = f"""
(SELECT fetch_id, url, fetched_at, i - 1 AS position,
        json_extract(body, '$.locations[' || (i - 1) || ']') AS loc
 FROM (SELECT *, unnest(range(1, CAST(json_array_length(body, '$.locations') AS BIGINT) + 1)) AS i
       FROM listing_pages
       WHERE {_USABLE} AND json_type(CASE WHEN {_USABLE} THEN body END, '$.locations') = 'ARRAY'))
"""

UNNEST_LISTING_PAGES_SQL = f"""
SELECT fetch_id, CAST(position AS INTEGER) AS position,
  json_extract_string(loc, '$.id') AS location_id,
  json_extract_string(loc, '$.name') AS club_name,
  json_extract_string(loc, '$.address.third_line') AS city_state,
  json_extract_string(loc, '$.address.position.latitude') AS latitude,
  json_extract_string(loc, '$.address.position.longitude') AS longitude,
  CAST(CASE WHEN json_type(loc, '$.facilities') = 'ARRAY' THEN json_array_length(loc, '$.facilities') ELSE 0 END AS INTEGER) AS n_facilities,
  CAST(CASE WHEN json_type(loc, '$.features') = 'ARRAY' THEN json_array_length(loc, '$.features') ELSE 0 END AS INTEGER) AS n_features,
  CAST(CASE WHEN json_type(loc, '$.activities') = 'ARRAY' THEN json_array_length(loc, '$.activities') ELSE 0 END AS INTEGER) AS n_activities,
  coalesce(json_type(loc, '$.promotion') = 'OBJECT', false) AS has_promotion,
  url AS source_url, timezone('UTC', fetched_at) AS scraped_at
FROM {LOCATIONS_SQL} WHERE json_type(loc) <> 'NULL'
"""

_NEXT = """
(SELECT url, json_type(doc, '$.next_page') AS kind, json_extract(doc, '$.next_page') AS v,
        json_extract_string(doc, '$.next_page') AS t
 FROM (SELECT url, CASE WHEN {usable} THEN body END AS doc FROM listing_pages WHERE {usable}))
"""

_LINKS = f"""
nxt AS {_NEXT.format(usable=_USABLE)},
links AS (
  SELECT url, regexp_replace(url, '([?&]page=)[^&#]*',
           '\\1' || CASE WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                              AND CAST(v AS DOUBLE) = floor(CAST(v AS DOUBLE))
                         THEN CAST(CAST(CAST(v AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE t END) AS next_url
  FROM nxt
  WHERE regexp_matches(url, '[?&]page=') AND CASE
    WHEN kind IS NULL OR kind = 'NULL' THEN false
    WHEN kind = 'BOOLEAN' THEN t = 'true'
    WHEN kind = 'VARCHAR' THEN t <> ''
    WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(v AS DOUBLE) <> 0
    ELSE true END)
"""

PENDING_LISTING_PAGES_SQL = f"""
WITH {_LINKS}
SELECT next_url, count(*) AS n_links FROM links
WHERE next_url NOT IN (SELECT url FROM listing_pages WHERE {_USABLE})
GROUP BY next_url
"""

CRAWL_CHAIN_REACHABILITY_SQL = f"""
WITH RECURSIVE {_LINKS},
edges AS (SELECT DISTINCT url AS src, next_url AS dst FROM links),
nodes AS (SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
starts AS (SELECT DISTINCT url FROM listing_pages WHERE regexp_extract(url, '[?&]page=([^&#]*)', 1) = '1'),
walk(start_url, url, hops) AS (
  SELECT url, url, 0 FROM starts
  UNION
  SELECT w.start_url, e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.url
  WHERE w.hops < (SELECT n FROM nodes))
SELECT start_url, url, CAST(min(hops) AS INTEGER) AS hops,
  url IN (SELECT url FROM listing_pages WHERE {_USABLE}) AS fetched
FROM walk GROUP BY start_url, url
"""

CRAWL_FETCH_SUMMARY_SQL = f"""
WITH pages AS (
  SELECT *, CAST(timezone('UTC', fetched_at) + INTERVAL 1 HOUR AS DATE) AS crawl_date, {_USABLE} AS usable
  FROM listing_pages),
located AS (
  SELECT fetch_id, count(*) AS n FROM {LOCATIONS_SQL} WHERE json_type(loc) <> 'NULL' GROUP BY fetch_id)
SELECT crawl_date, count(*) AS n_fetches,
  count(*) FILTER (WHERE http_status <> 200) AS n_failed,
  count(*) FILTER (WHERE http_status = 200 AND NOT usable) AS n_unreadable,
  count(*) FILTER (WHERE usable AND coalesce(json_type(CASE WHEN usable THEN body END, '$.locations'), 'NULL') = 'NULL')
    AS n_no_locations,
  CAST(coalesce(sum(located.n), 0) AS BIGINT) AS n_locations,
  count(DISTINCT url) AS n_distinct_urls
FROM pages LEFT JOIN located USING (fetch_id)
GROUP BY crawl_date
"""
