"""Sharding by a tree of regions, racks and shards with weighted hash draws.

A row descends the tree. At each level every child draws a number from the row's
key and the child's name, exponential with the child's weight as its rate, and the
smallest draw wins. A child's chance is its share of the weights, and its draw doesn't
depend on its siblings: when the weights below one node change, rows move only into
or out of that node's part of the tree, and a new node takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm.storage import stored


class Shard(NamedTuple):
    """One leaf of the tree."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(n_shards: int, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """Shards of equal weight, filling racks of ``per_rack`` and regions of ``racks``."""
    places = [(s // (racks * per_rack), s // per_rack % racks) for s in range(n_shards)]
    return [Shard(s, f"region-{region}", f"rack-{rack}") for s, (region, rack) in enumerate(places)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential number from 53 bits of the key's hash with the node's name."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(uniform) / F.lit(float(weight))


def _descend(key: Column, shards: Sequence[Shard], level: int, path: str) -> Column:
    if level == 3:
        return F.lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for shard in shards:
        if shard.weight > 0:
            name = str((shard.region, shard.rack, shard.number)[level])
            children.setdefault(name, []).append(shard)
    below = {name: _descend(key, part, level + 1, f"{path}/{name}") for name, part in children.items()}
    if len(below) == 1:
        return next(iter(below.values()))
    draws = {
        name: _draw(key, f"{path}/{name}", sum(shard.weight for shard in part)) for name, part in children.items()
    }
    least = F.least(*draws.values())
    chosen = F
    for name, draw in draws.items():
        chosen = chosen.when(draw == least, below[name])
    return chosen


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """Number of the shard that takes the rows with this key; null is a key like any other.

    Shards with weight 0 take nothing. At least one weight must be positive.
    """
    if not any(shard.weight > 0 for shard in shards):
        raise ValueError("no shard has a positive weight")
    return _descend(key, shards, 0, "")


def number_rows(rows: DataFrame, group: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a new column ``name``.

    The rows are written once, which fixes their order. Each task's rows of a group
    are numbered on their own and moved up by the number of rows in earlier tasks, so
    no task ever holds a whole group.
    """
    task, place = f"_{name}_task", f"_{name}_place"
    rows = stored(rows.withColumn(place, F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn(task, F.shiftright(place, 33))
    earlier = Window.partitionBy(group).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, task).agg(F.count("*").alias("_n"))
    sizes = sizes.select(group, task, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, task).orderBy(place)) - 1
    return rows.withColumn(name, inside).join(sizes, [group, task]).withColumn(
        name, F.col(name) + F.col("_before")
    ).drop(task, place, "_before")


def shard_documents(docs: DataFrame, shards: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Deal documents to ``shards`` by ``doc_id``, and say where they would be in the ``grown`` tree.

    Returns ``doc_id``, ``size`` (bytes of the text, plus 1), ``text_crc32``, ``law`` (``key``:
    the id alone decides), ``shard``, ``slot`` (place in the shard) and ``grown_shard``. A null
    text counts as empty. Rows with one id share a shard, those without an id too.
    """
    text = F.coalesce("text", F.lit(""))
    return number_rows(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            shard_of(F.col("doc_id"), shards).alias("shard"),
            shard_of(F.col("doc_id"), grown).alias("grown_shard"),
        )
    ).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
