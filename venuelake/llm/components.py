"""Connected components of a link table by alternating star contractions.

Each pass points every node at the least node among its neighbours, first
from the larger side of its links and then from the smaller, so the number of
passes grows with the logarithm of the longest path. All steps are group-bys
and joins on the links; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.llm.storage import cut


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the set of links, to see when it stops changing."""
    total = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the least node reachable, of any type that Spark orders.
    Links may repeat, run both ways or join a node to itself; links with a
    null end are ignored. No links give no rows.
    """
    a, b = F.col(left), F.col(right)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    stars = cut(stars)
    before = _state(stars)
    while before[0]:
        ways = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = ways.groupBy("node").agg(F.min("low").alias("least"))
        larger = (
            ways.join(least, "node")
            .where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = (
            larger.join(least, "node")
            .where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
        )
        stars = cut(smaller.unionByName(least.select("node", F.col("least").alias("low"))).distinct())
        after = _state(stars)
        if after == before:
            break
        before = after
    lows = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).unionByName(lows)


def name_groups(classes: DataFrame, searched: DataFrame, first: str, component: str) -> DataFrame:
    """``(node, <component>, n_links)`` for classes of equal items and the links between them.

    ``classes`` has ``node``, the smallest id ``first`` of its items and their
    number ``copies``. ``searched`` has rows ``(node, root, links)``: a node
    linked, perhaps through others, with ``root``, and a part of the number of
    items that it links with directly.
    """
    groups = connected_components(searched, "node", "root")
    links = searched.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(groups, "node", "left").join(links, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min(first).alias("_smallest"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return named.join(smallest, "component").select("node", F.col("_smallest").alias(component), n_links.alias("n_links"))
