"""Document fingerprints from closed syncmers.

A closed syncmer is a run of words whose least word, by hash, is its first or
last. Whether a run is one depends on its own words alone, so an edit changes
only the syncmers that touch it, and the others stay anchors by which copies
can be aligned. Texts of few words, and texts in scripts without blanks, have
too few such runs; they get syncmers of characters as well: k-mers whose least
inner substring lies at an edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm.storage import stored

#: Words of a syncmer.
SYNCMER_WORDS = 5

#: Characters of a syncmer of characters, and of the substrings compared within it.
SYNCMER_LETTERS, INNER_LETTERS = 5, 2

#: Texts with fewer words than this, or longer words than that on average, get syncmers of characters.
FEW_WORDS, LONG_WORDS = 40, 20

#: Documents aimed at in a range of ids, within which neighbours are found.
RANGE_DOCUMENTS = 1_000

#: Most ranges whose table is broadcast: 24 bytes each.
BROADCAST_RANGES = 100_000


def words_of(text: Column) -> Column:
    """A text's words in lower case; no words for null."""
    words = F.split(F.trim(F.translate(F.lower(text), "\t\n\x0b\x0c\r", "     ")), " +")
    return F.filter(F.coalesce(words, F.array()), lambda w: w != "")


def closed_syncmers(hashes: Column, size: int = SYNCMER_WORDS) -> Column:
    """``array<struct<position, value>>``: where each syncmer begins (from 1) and its 32-bit hash.

    Fewer words than a syncmer has make one run; no words make none.
    """
    count = F.size(hashes)
    starts = F.when(count >= size, F.sequence(F.lit(1), F.greatest(count - size + 1, F.lit(1)))).when(
        count > 0, F.array(F.lit(1))
    )

    def closed(start: Column) -> Column:
        least = F.array_min(F.slice(hashes, start, size))
        last = F.least(start + size - 1, count)
        return (count < size) | (least == F.get(hashes, start - 1)) | (least == F.get(hashes, last - 1))

    def anchor(start: Column) -> Column:
        value = F.xxhash64(F.slice(hashes, start, size)).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.struct(start.alias("position"), value.alias("value"))

    return F.transform(F.filter(F.coalesce(starts, F.array().cast("array<int>")), closed), anchor)


def with_anchors(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``, a ``struct<words, letters>``: the distinct syncmers of ``text`` in its order.

    ``letters`` is null for texts that have enough words of usual length.
    """
    # Each step is a column of its own: within a lambda, an expression would be computed for every element.
    words = F.col("_words")
    long_words = F.length(F.array_join(words, "")) > LONG_WORDS * F.size(words)
    letters = F.when((F.size(words) < FEW_WORDS) | long_words, F.split(F.array_join(words, " "), ""))
    runs = F.sequence(F.lit(1), F.greatest(F.size("_letters") - INNER_LETTERS + 1, F.lit(1)))
    inner = F.transform(runs, lambda start: F.xxhash64(F.slice("_letters", start, INNER_LETTERS)))
    rows = rows.withColumn("_words", words_of(F.col(text))).withColumn("_letters", letters)
    rows = rows.withColumn("_words", F.transform("_words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("_letters", F.when(F.col("_letters").isNotNull(), F.when(F.size("_words") > 0, inner).otherwise(F.array())))
    by_word = closed_syncmers(words, SYNCMER_WORDS)["value"]
    by_letter = closed_syncmers(F.col("_letters"), SYNCMER_LETTERS - INNER_LETTERS + 1)["value"]
    found = F.struct(
        F.array_distinct(by_word).alias("words"),
        F.when(F.col("_letters").isNotNull(), F.array_distinct(by_letter)).alias("letters"),
    )
    return rows.withColumn(name, found).drop("_words", "_letters")


def likeness(left: Column, right: Column) -> Column:
    """Share of anchors that two texts have in common; 1 for two texts without any.

    Characters are compared where both texts have their syncmers, else words.
    """

    def shared(unit: str) -> Column:
        a, b = left[unit], right[unit]
        total = F.size(a) + F.size(b)
        return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)

    return F.when(left["letters"].isNotNull() & right["letters"].isNotNull(), shared("letters")).otherwise(shared("words"))


def with_range(docs: DataFrame) -> DataFrame:
    """Adds ``bucket``: the range of ids a row lies in, ordered as the ids are.

    Ranges have equal widths. One that holds far more rows than aimed at, as
    where a few ids lie far off or ids come in clusters, is cut again between
    its least and greatest id. Null ids come first.
    """
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()

    def part(first: Column, last: Column, rows: Column) -> Column:
        # Decimals, as the span of two 64-bit ids may not fit in one.
        offset, span = (x.cast("decimal(20,0)") - first for x in (F.col("doc_id"), last))
        return F.floor(offset * F.ceil(rows / RANGE_DOCUMENTS) / (span + 1)).cast("bigint")

    low, high = (F.lit(x or 0).cast("decimal(20,0)") for x in (low, high))
    docs = docs.withColumn("_range", F.coalesce(part(low, high, F.lit(max(count, 1))), F.lit(-1)))
    edges = [F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high"), F.count("doc_id").alias("_rows")]
    full = docs.groupBy("_range").agg(*edges).where(F.col("_rows") > 2 * RANGE_DOCUMENTS)
    full = stored(full.where("_low < _high"), "full-ranges")
    found = full.count()
    within = F.lit(0).cast("bigint")
    if found:
        docs = docs.join(F.broadcast(full) if found <= BROADCAST_RANGES else full, "_range", "left")
        within = F.coalesce(part(F.col("_low").cast("decimal(20,0)"), F.col("_high").cast("decimal(20,0)"), F.col("_rows")), within)
    return docs.withColumn("bucket", F.struct(F.col("_range").alias("range"), within.alias("part"))).drop(
        "_range", "_low", "_high", "_rows"
    )


def with_next(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, bucket, visitor)``: documents by range of ids, each range with its successor.

    The rows of a range are followed by visitors: the first document of the
    next range, or of the first range after the last. Null ids come first.
    """
    placed = with_range(docs.select("doc_id", "text"))
    firsts = placed.groupBy("bucket").agg(F.min("doc_id").alias("first_id"))
    in_turn = Window.orderBy("bucket")  # one row per range
    last = F.max("bucket").over(Window.partitionBy())
    before = F.coalesce(F.lag("bucket").over(in_turn), last)
    firsts = stored(firsts.select(F.col("first_id"), before.alias("before")), "first-documents")
    if firsts.count() <= BROADCAST_RANGES:
        firsts = F.broadcast(firsts)
    visitors = placed.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")))
    return placed.withColumn("visitor", F.lit(False)).unionByName(
        visitors.select("doc_id", "text", F.col("before").alias("bucket"), F.lit(True).alias("visitor"))
    )


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy of it, and compare them.

    The edited copy has the last half of the characters replaced by the first
    as many of the next document by ``doc_id`` (an integer; the first document
    follows the last, rows with one id follow each other by text). Returns one
    row per row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``
    and ``edited_fingerprint`` (hex anchors in the order of the text; those of
    characters after a slash),
    ``near_edited`` and ``near_next`` (likeness with the edited copy and with
    the next document). A null text counts as empty and has no anchors.
    """
    in_turn = Window.partitionBy("bucket").orderBy("visitor", "doc_id", "text")

    def written(name: str) -> Column:
        words, letters = (
            F.array_join(F.transform(F.col(name)[unit], lambda v: F.lpad(F.hex(v), 8, "0")), "") for unit in ("words", "letters")
        )
        return F.concat_ws("/", words, letters)

    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = rows.withColumn("next_text", F.lead("text").over(in_turn)).withColumn("n_chars", F.length("text"))
    rows = with_anchors(rows, "text", "anchors").withColumn("next_anchors", F.lead("anchors").over(in_turn)).where("not visitor")
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars") - half)
    rows = rows.withColumn("edited", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), half)))
    rows = with_anchors(rows, "edited", "edited_anchors")
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        written("anchors").alias("fingerprint"),
        written("edited_anchors").alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
