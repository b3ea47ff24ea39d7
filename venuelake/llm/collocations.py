"""Phrases whose words occur together more often than apart, counted exactly.

Texts are cut into pieces at punctuation and line ends, and pieces into words at
spaces and tabs; A-Z count as a-z. A phrase is 2 to 4 words of one piece.

1. Words are counted per language. Only words that occur often enough get an id:
   a phrase with a rarer word can't be a candidate.
2. Texts are written once as word ids, with 0 for a rarer word or the end of a piece.
3. For 2, 3 and 4 words in turn, every task counts its n-grams in counting quotient
   filters (see ``quotient_filter``), which are merged per range of keys. An n-gram is
   counted only if both n-grams inside it that are one word shorter may be frequent.
   A bit map of fixed size answers that; its errors cost work, never a count.
4. Scores, containment and ranks are joins of the frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm.quotient_filter import Counts, Packing, count_keys, from_filter, merge, to_filter
from venuelake.llm.storage import stored
from venuelake.llm.words import mix

LONGEST = 4
BREAKS = r"[.,;:!?\n-\r]+"
UNKNOWN_LANGUAGE = "und"

#: Text tokenised at a time, and words of a vocabulary that one pass looks up: both bound a task's memory.
CHUNK_BYTES = 2 << 20
VOCABULARY_BYTES = 64 << 20

#: N-grams that a task gathers before it sorts them, and that one merging task receives.
GATHERED = 500_000
PART_NGRAMS = 1_000_000

#: Bits of the map of n-grams that may be frequent.
MAP_BITS = 1 << 25

IDS = [f"w{k + 1}" for k in range(LONGEST)]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about ``CHUNK_BYTES``; only a longer text makes a longer run."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
        yield texts.slice(first, last - first)
        first = last


def tokens(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Words of the columns ``lang`` and ``text`` by language; a line end stands between pieces."""
    languages = batch.column(0).fill_null(UNKNOWN_LANGUAGE)
    texts = batch.column(1).cast(pa.large_string()).fill_null("")
    for language in pc.unique(languages).to_pylist():
        for run in _slices(texts.filter(pc.equal(languages, language))):
            run = pc.replace_substring(pc.ascii_lower(run), "\t", " ")
            run = pc.replace_substring_regex(run, BREAKS, " \n ")
            run = pc.binary_join_element_wise(run, pa.scalar("\n", run.type), pa.scalar(" ", run.type))
            words = pc.split_pattern(run, " ").flatten()
            yield language, words.filter(pc.not_equal(words, ""))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` per ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, words in tokens(batch):
                counted = pc.value_counts(words.filter(pc.not_equal(words, "\n")))
                names = [pa.array([language] * len(counted), pa.string()), counted.field(0).cast(pa.string()), counted.field(1)]
                yield pa.RecordBatch.from_arrays(names, ["lang", "word", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _encode_pass(rows: DataFrame, block: pa.Table, first: bool, last: bool) -> DataFrame:
    """Replace the words of one block of the vocabulary by their ids.

    The first pass takes documents, later ones the words and ids that the pass before left.
    """
    shared = rows.sparkSession.sparkContext.broadcast(
        {
            language: (part.column("word").combine_chunks(), part.column("id").to_numpy())
            for language in pc.unique(block.column("lang")).to_pylist()
            for part in [block.filter(pc.equal(block.column("lang"), language))]
        }
    )

    def known(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        if first:
            for language, words in tokens(batch):
                yield language, words, np.zeros(len(words), dtype=np.int32)
            return
        for row in range(batch.num_rows):
            language, text, ids = (batch.column(k)[row] for k in range(3))
            words = pc.split_pattern(pa.array([text.as_py()], pa.large_string()), " ").flatten()
            yield language.as_py(), words, np.frombuffer(ids.as_py(), dtype=np.int32).copy()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, words, ids in known(batch):
                if language in shared.value:
                    names, numbers = shared.value[language]
                    distinct = words.dictionary_encode()
                    where = pc.index_in(distinct.dictionary.cast(names.type), value_set=names)
                    found = np.append(numbers, 0)[where.fill_null(len(names)).to_numpy()].astype(np.int32)
                    ids = np.maximum(ids, found[distinct.indices.to_numpy()])
                text = None if last else " ".join(words.to_pylist())
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([language]), "text": pa.array([text], pa.string()), "ids": pa.array([ids.tobytes()])}
                )

    return rows.mapInArrow(encode, "lang string, text string, ids binary")


def encode_words(docs: DataFrame, frequent: DataFrame, block_bytes: int = VOCABULARY_BYTES) -> tuple[DataFrame, DataFrame]:
    """Texts as word ids, and the vocabulary ``(id, lang, word, n)``.

    The vocabulary is sent to the tasks in blocks of about ``block_bytes``, one pass each,
    so its size has no limit; up to that size there is one pass.
    """
    size = frequent.agg(F.sum(F.octet_length("word") + F.octet_length("lang") + 16)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    block_of = F.pmod(F.xxhash64("lang", "word"), F.lit(blocks))
    rows, upto, vocabulary = docs.select("lang", "text"), 0, None
    for number in range(blocks):
        block = frequent.where(block_of == number).toArrow()
        ids = np.arange(upto + 1, upto + 1 + block.num_rows, dtype=np.int32)
        block, upto = block.append_column("id", pa.array(ids)), upto + block.num_rows
        words = docs.sparkSession.createDataFrame(block)
        vocabulary = words if vocabulary is None else vocabulary.unionByName(words)
        rows = stored(_encode_pass(rows, block, number == 0, number == blocks - 1), "word-ids")
    return rows.select("ids"), stored(vocabulary, "vocabulary")


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left) + right) % np.uint64(MAP_BITS)


def count_ngrams(encoded: DataFrame, size: int, bits: int, least: int, parts_bits: int, shorter: np.ndarray | None) -> DataFrame:
    """N-grams of ``size`` words that occur ``least`` times or more: ``w1`` to ``w4`` (0: none), ``a``, ``slot``.

    ``shorter`` is the bit map of n-grams one word shorter that may be frequent.
    """
    packing = Packing(size, bits)
    parts_bits = min(parts_bits, packing.left_bits - 1)
    inner_bits, right_bits = packing.left_bits - parts_bits, packing.right_bits
    shared = encoded.sparkSession.sparkContext.broadcast(shorter)

    def keys(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = [ids[k : len(ids) - size + 1 + k] for k in range(size)]
        chosen = np.logical_and.reduce([w > 0 for w in windows])
        if size > 2:
            inner = Packing(size - 1, bits)
            slots = _slots(*inner.pack([ids[k : len(ids) - size + 2 + k] for k in range(size - 1)]))
            likely = (shared.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1
            chosen &= (likely[:-1] & likely[1:]).astype(bool)
        return packing.permute(*packing.pack([w[chosen] for w in windows]))

    def filters(gathered: Counts) -> pa.RecordBatch:
        part = (gathered.left >> np.uint64(inner_bits)).astype(np.int64)
        names, starts = np.unique(part, return_index=True)
        inside = gathered.left & np.uint64((1 << inner_bits) - 1)
        data = [
            to_filter(Counts(inside[a:b], gathered.right[a:b], gathered.counts[a:b]), inner_bits, right_bits)
            for a, b in zip(starts, np.append(starts[1:], len(part)), strict=True)
        ]
        return pa.RecordBatch.from_pydict({"part": pa.array(names), "filter": pa.array(data, pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, waiting, n = [], [], 0
        for batch in batches:
            for row in batch.column(0):
                ids = np.frombuffer(row.as_buffer(), dtype=np.int32)
                if len(ids) < size:
                    continue
                waiting.append(keys(ids))
                n += len(waiting[-1][0])
                if n >= GATHERED:
                    left, right = (np.concatenate(x) for x in zip(*waiting, strict=True))
                    gathered.append(count_keys(left, right, right_bits, packing.left_bits))
                    waiting, n = [], 0
                if sum(len(g.left) for g in gathered) >= 2 * GATHERED:
                    yield filters(merge(gathered, packing.left_bits, right_bits))
                    gathered = []
        if n:
            left, right = (np.concatenate(x) for x in zip(*waiting, strict=True))
            gathered.append(count_keys(left, right, right_bits, packing.left_bits))
        if gathered:
            yield filters(merge(gathered, packing.left_bits, right_bits))

    def add_up(group: pa.Table) -> pa.Table:
        part = np.uint64(group.column("part")[0].as_py())
        total = merge([from_filter(f.as_py()) for f in group.column("filter")], inner_bits, right_bits)
        often = total.counts >= least
        left = (part << np.uint64(inner_bits)) | total.left[often]
        left, right = packing.restore(left, total.right[often])
        ids = packing.unpack(left, right) + [np.zeros(len(left))] * (LONGEST - size)
        columns = {name: pa.array(x.astype(np.int32)) for name, x in zip(IDS, ids, strict=True)}
        return pa.table({**columns, "a": total.counts[often], "slot": _slots(left, right).astype(np.int64)})

    counted = encoded.mapInArrow(count, "part long, filter binary").groupBy("part")
    return counted.applyInArrow(add_up, ", ".join(f"{name} int" for name in IDS) + ", a long, slot long")


def _bit_map(ngrams: DataFrame) -> np.ndarray:
    """Which slots of the map are taken; at most ``MAP_BITS`` / 32 rows reach the driver."""
    words = ngrams.groupBy(F.floor(F.col("slot") / 32).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 32))")).alias("bits")
    )
    taken, out = words.toArrow(), np.zeros(MAP_BITS // 32, dtype="<u4")
    out[taken.column("at").to_numpy()] = taken.column("bits").to_numpy().astype("<u4")
    return out.view(np.uint8)


def frequent_ngrams(encoded: DataFrame, n_words: int, least: int, longest: int = LONGEST) -> DataFrame:
    """All n-grams of 2 to ``longest`` word ids that occur ``least`` times or more."""
    bits = max(1, n_words.bit_length())
    total = encoded.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    parts_bits = max(0, (total // 4 // PART_NGRAMS).bit_length())
    found, shorter = None, None
    for size in range(2, longest + 1):
        ngrams = stored(count_ngrams(encoded, size, bits, least, parts_bits, shorter), f"ngrams-{size}")
        found = ngrams if found is None else found.unionByName(ngrams)
        if size < longest:
            shorter = _bit_map(ngrams)
    return found.drop("slot")


def _run(first: int, last: int) -> Column:
    """The words at places ``first`` to before ``last``, as a key of the table of counts."""
    words = [F.col(name) for name in IDS[first:last]]
    return F.struct(*[x.alias(n) for x, n in zip(words + [F.lit(0)] * (LONGEST - len(words)), IDS, strict=True)])


def _length() -> Column:
    return sum((F.col(name) > 0).cast("int") for name in IDS)


def score_phrases(ngrams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``l``, ``r`` and ``score`` of each phrase at the cut where it holds together least."""
    key = F.struct(*IDS)
    single = vocabulary.select(F.struct(F.col("id").alias("w1"), *[F.lit(0).alias(n) for n in IDS[1:]]).alias("key"), "n")
    counts = ngrams.select(key.alias("key"), F.col("a").alias("n")).unionByName(single)
    cuts = [
        F.when(_length() == size, F.struct(F.lit(k).alias("k"), _run(0, k).alias("head"), _run(k, size).alias("tail")))
        for size in range(2, LONGEST + 1)
        for k in range(1, size)
    ]
    cut = ngrams.select(key.alias("gram"), "a", F.explode(F.array_compact(F.array(*cuts))).alias("cut"))
    cut = cut.select("gram", "a", "cut.*")
    cut = cut.join(counts.select(F.col("key").alias("head"), F.col("n").alias("l")), "head")
    cut = cut.join(counts.select(F.col("key").alias("tail"), F.col("n").alias("r")), "tail")
    score = F.expr("cast((cast(a as decimal(38, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r) as long)")
    return cut.groupBy("gram").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def contained_phrases(ngrams: DataFrame, percent: int) -> DataFrame:
    """Phrases inside a longer one that occurs at least ``percent`` as often, as ``gram``."""
    inner = [
        F.when(_length() == size, _run(first, first + part))
        for size in range(3, LONGEST + 1)
        for part in range(2, size)
        for first in range(size - part + 1)
    ]
    longer = ngrams.select("a", F.explode(F.array_compact(F.array(*inner))).alias("gram"))
    longest = longer.groupBy("gram").agg(F.max("a").alias("longer"))
    own = ngrams.select(F.struct(*IDS).alias("gram"), "a").join(longest, "gram")
    exact = [F.col(name).cast("decimal(20, 0)") * F.lit(factor) for name, factor in (("longer", 100), ("a", percent))]
    return own.where(exact[0] >= exact[1]).select("gram")


def mine_phrases(docs: DataFrame, least: int = 30, contained: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language by how firmly their words belong together.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null as empty); other
    columns are ignored and repeated rows count each. A phrase of 2 to 4 words that occurs
    ``a`` >= ``least`` times scores 2,000,000 * a / (l + r), rounded down, where ``l`` and
    ``r`` are the occurrences of its two parts; the cut with the lowest score counts. Phrases
    inside a longer one that occurs at least ``contained`` percent as often are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``. Ties go to the more frequent phrase, then by the phrase's bytes. Tables
    without a frequent phrase give no rows.
    """
    words = stored(count_words(docs), "words")
    encoded, vocabulary = encode_words(docs, words.where(F.col("n") >= least))
    n_words = vocabulary.agg(F.max("id")).first()[0] or 0
    ngrams = frequent_ngrams(encoded, n_words, least)
    found = score_phrases(ngrams, vocabulary).join(contained_phrases(ngrams, contained), "gram", "left_anti")
    found = found.select("gram.*", "a", "cut.*")
    for name in IDS:
        named = vocabulary.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("lang").alias(f"{name}_lang"))
        found = found.join(named, name, "left")
    found = found.withColumns({"lang": F.col("w1_lang"), "phrase": F.concat_ws(" ", *[f"{name}_word" for name in IDS])})
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
