"""Clubs that left the listing, told apart from clubs that a crawl missed.

A club that a day's pages don't list may have closed, or the crawl may have
stopped before its page. Only a complete crawl of a search that used to
deliver the club is evidence of a closure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake.functions.parse import to_bigint
from venuelake.operators.graph import reachable
from venuelake.session import ensure_checkpoint_dir, use_utc
from venuelake.sources.pages import crawl_day, next_page_link, page_number, parse_pages, unnest_pages, vget
from venuelake.sources.tables import read_listing_pages


def search_of(url: Column) -> Column:
    """The search a page URL belongs to: the URL without its page number."""
    return F.regexp_replace(url, r"^(.*?[?&]page=)[^&#]*", "$1")


def crawls_per_day(parsed: DataFrame) -> DataFrame:
    """``(search, day, complete)`` for every search and day with a fetch.

    A crawl is complete when the search's first page and every page that the
    day's links lead to from it were read that day, each with its list of
    locations. Links are followed per day, so another day's pages don't help.
    """
    node = F.struct("day", "url")
    pages = parsed.select(
        "url",
        crawl_day(F.col("fetched_at")).alias("day"),
        F.coalesce(F.col("usable") & vget(F.col("doc"), "$.locations", "array<variant>").isNotNull(), F.lit(False)).alias("read"),
        F.when(F.col("usable"), next_page_link(F.col("doc"), F.col("url"))).alias("next_url"),
    ).checkpoint()
    links = pages.where(F.col("next_url").isNotNull()).select(
        node.alias("src"), F.struct("day", F.col("next_url").alias("url")).alias("dst")
    )
    starts = pages.where(page_number(F.col("url")) == "1").select(node.alias("start"))
    read = pages.groupBy(node.alias("node")).agg(F.max("read").alias("read"))
    complete = (
        reachable(starts, links).join(read, "node", "left")
        .groupBy("start").agg(F.min(F.coalesce("read", F.lit(False))).alias("complete"))
        .select(search_of(F.col("start.url")).alias("search"), F.col("start.day").alias("day"), "complete")
    )
    fetched = pages.select(search_of(F.col("url")).alias("search"), "day").distinct()
    return fetched.join(complete, ["search", "day"], "left").withColumn("complete", F.coalesce("complete", F.lit(False)))


def closure_status(parsed: DataFrame) -> DataFrame:
    """Whether each club ever listed is still listed, closed or merely missed.

    ``last_seen`` is the latest day whose pages list the club. Of the searches
    that did so, the first complete crawl afterwards gives ``closed_on``. With
    later fetches but no complete crawl the status is ``missed``, without any
    later fetch ``listed``. Locations without an integer id are skipped.
    """
    later = Window.partitionBy("search").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    after = crawls_per_day(parsed).select(
        "search",
        F.col("day").alias("last_seen"),
        F.min(F.when(F.col("complete"), F.col("day"))).over(later).alias("closed_on"),
        (F.count("day").over(later) > 0).alias("fetched_later"),
    )
    seen = (
        unnest_pages(parsed)
        .select(
            to_bigint(vget(F.col("loc"), "$.id", "string"), trim=False).alias("location_id"),
            search_of(F.col("url")).alias("search"),
            crawl_day(F.col("fetched_at")).alias("day"),
        )
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id", "search").agg(F.max("day").alias("last_seen"))
        .checkpoint()
    )
    last = seen.groupBy("location_id").agg(F.max("last_seen").alias("last_seen"))
    status = F.when(F.col("closed_on").isNotNull(), "closed").when(F.col("fetched_later"), "missed").otherwise("listed")
    return (
        seen.join(last, ["location_id", "last_seen"]).join(after, ["search", "last_seen"])
        .groupBy("location_id", "last_seen")
        .agg(F.min("closed_on").alias("closed_on"), F.max("fetched_later").alias("fetched_later"))
        .select("location_id", "last_seen", "closed_on", status.alias("status"))
    )


def club_closure_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every club that a fetched page ever listed: listed, closed or missed."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    return closure_status(parse_pages(read_listing_pages(spark, data_dir)))

