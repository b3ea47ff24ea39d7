"""A mixture of sources that meets target weights, from whole documents.

Each source gets a budget of words. As many complete passes over the source
as fit the budget come first; the rest is a weighted sample without
replacement (Efraimidis and Spirakis): every document draws an exponential
key divided by its quality weight, and documents are taken in the order of
their keys until the budget is used up. Running sums are formed over narrow
ranges of keys first, so no source is ever sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm.storage import stored
from venuelake.llm.words import WORD_PATTERN

#: Ranges of keys per doubling of the key; more ranges make smaller sorts.
KEY_RANGES = 1024


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """Share of a text's characters that are letters or white space, 0.01 at least: a simple quality weight."""
    plain = F.length(F.regexp_replace(text, "[^\\p{L}\\s]+", ""))
    return F.greatest(F.lit(0.01), F.coalesce(plain / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))


def key_range(key: Column) -> Column:
    """The range of an exponential key. Whatever the weights, no range has over a thousandth of the keys."""
    return F.floor(KEY_RANGES * F.log2(key)).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """``(source, source_size, target)``: words to take from each source.

    Sources in code-point order, null last, take ``weights`` in turn and
    together share the size of all sources. A target stops at ``most_epochs``
    times its source's size, and what it can't take is shared among the
    others by weight. One row per source is all that meets in one task.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_turn) - 1) % len(weights)
    table = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("share", F.element_at(table, (turn + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
    # Sources fill up in the order of most / share. If those before a source are
    # full, the rest get `level` words per unit of weight; the true level is the
    # largest of these.
    filling = Window.orderBy(F.col("most") / F.col("share"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("share").over(after))
    level = F.max("level").over(everything)
    return rows.select("source", "source_size", F.least("most", F.col("share") * level).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3, seed: int = 1
) -> DataFrame:
    """Choose how often each document enters the mixture.

    Reads ``doc_id``, ``source`` and ``text``; returns ``doc_id``, ``size``
    (words), ``source_size``, ``target``, ``copies`` (times the document is
    taken) and ``taken`` (``copies * size``), one row per row of ``docs``.
    The document at the end of a budget is taken if more than half of it
    fits. A document without words is taken once per complete pass of its
    source, and never if no document of the source has words. Rows alike in
    id and size are interchangeable. The draw depends on ``doc_id`` and
    ``seed`` only, so reruns agree.
    """
    chance = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(chance) / plain_share(F.col("text"))
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")).withColumn(
            "range", key_range(F.col("key"))
        ),
        "document-sizes",
    )
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, most_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before"))

    def same(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
        """Join on columns of which null is a value too."""
        other = right.withColumnsRenamed({c: f"_{c}" for c in columns})
        match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
        return left.join(other, match).drop(*(f"_{c}" for c in columns))

    placed = same(sized, same(ranges, targets, "source"), "source", "range")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    upto = F.col("before") + F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    once_more = (F.col("size") > 0) & (upto - F.col("size") / 2 < rest)
    placed = placed.withColumn("copies", (epochs + once_more.cast("int")).cast("int"))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
