"""Reachability over an edge list by path doubling, as distributed joins.

Round ``k`` joins the nodes reached so far with all walks of exactly ``2**k``
edges, and then joins those walks with themselves. The number of rounds grows
with the logarithm of the longest path, and cycles end because a round that
reaches no new node is the last. Each round is checkpointed to the reliable
checkpoint folder, so plans don't grow and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reachable(
    starts: DataFrame,
    edges: DataFrame,
    start: str = "start",
    node: str = "node",
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """``(start, node, hops)`` for every node reachable from each start node.

    ``starts`` has one column ``start``; each start reaches itself at hops 0.
    ``hops`` is the least number of edges. Walks suit chains and trees of
    pages, where each node has few successors.
    """
    walks = edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")).distinct().checkpoint()
    reached = starts.select(F.col(start).alias(start), F.col(start).alias(node)).distinct()
    reached = reached.withColumn("hops", F.lit(0)).checkpoint()
    known, length = reached.count(), 1
    while True:
        further = reached.join(walks, F.col(node) == F.col("_src"))
        further = further.select(start, F.col("_dst").alias(node), (F.col("hops") + length).alias("hops"))
        reached = reached.unionByName(further).groupBy(start, node).agg(F.min("hops").alias("hops")).checkpoint()
        found = reached.count()
        if found == known:
            return reached
        known, length = found, 2 * length
        onward = walks.select(F.col("_src").alias("_dst"), F.col("_dst").alias("_next"))
        walks = walks.join(onward, "_dst").select("_src", F.col("_next").alias("_dst")).distinct().checkpoint()
