"""Documents whose sets of word shingles overlap: an exact Jaccard self-join.

1. Shingles are ordered rarest first, judged by their rarest word. Of two sets
   that are alike enough, the rarest shingles hold one that both have, and that
   both have with the same next shingles in order of their hashes (``marks``).
   A single shingle or passage in common seldom gives unlike texts such a mark, so
   clusters don't grow together as texts are added. Which order is used decides
   the speed, never the result.
2. Sets that share a mark form clusters: each is linked to the first with that mark,
   never to all.
3. Within a cluster a T-occurrence search finds the links: the short inverted
   lists of a set are merged, the long ones are only probed for the sets that
   the merge leaves, and sets that reach the required overlap are kept
   (DivideSkip). Large clusters are split into blocks, and every pair of
   blocks is a task of its own.

Equal sets are one class throughout, so copies cost a row each and no links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm.components import connected_components, name_groups
from venuelake.llm.storage import stored
from venuelake.llm.words import mix, shingle_hashes, word_hashes

#: Most words whose frequency every task knows; others count as rarest.
KNOWN_WORDS = 1 << 20

#: Most shingles in a mark: more make chance matches rarer, but need more marks.
MARK_SHINGLES = 3

#: Shingles in a block of a cluster: bounds the memory of a search.
BLOCK_SHINGLES = 1 << 20

#: Bytes of text hashed at a time, which the processor's cache holds.
HASHED_BYTES = 1 << 18

#: Most ids of clustered documents that are broadcast to pick out their texts.
BROADCAST_IDS = 500_000

#: Weight of probing against merging when lists are divided; changes speed only.
PROBE_WEIGHT = 0.03


def frequent_words(texts: DataFrame, most: int = KNOWN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (ascending) and frequency levels of the at most ``most`` commonest words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(hashes, return_counts=True) for _, _, hashes, _ in word_hashes(batch.column(0), HASHED_BYTES)]
            if found:
                words, at = np.unique(np.concatenate([words for words, _ in found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts for _, counts in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    level = F.least(F.lit(63), F.floor(3 * F.log2(F.col("n") + 1)))
    levels = stored(counts.where("n > 1").select("word", level.cast("int").alias("level")), "word-levels")
    known, lowest = 0, 64
    for row in levels.groupBy("level").count().orderBy(F.desc("level")).collect():
        if known + row["count"] > most:
            break
        known, lowest = known + row["count"], row["level"]
    table = levels.where(F.col("level") >= lowest).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table["level"].to_numpy().astype(np.uint64)[order]


def required_overlap(size: int, percent: int) -> int:
    """Least overlap with any set that reaches ``percent`` similarity with a set of ``size``."""
    return -(-size * percent // 100)


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _short(node: bytes) -> int:
    return int.from_bytes(node[:8], "little", signed=True)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, node, short)``: a set's size and its key.

    ``short`` is half of the key; it serves where a chance match costs only time.
    """

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in word_hashes(batch.column(1), HASHED_BYTES):
                sets = [np.unique(shingle_hashes(hashes[bounds[i] : bounds[i + 1]], size)) for i in range(last - first)]
                nodes = [_set_key(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(nodes, pa.binary()),
                        pa.array([n and _short(n) for n in nodes], pa.int64()),
                    ],
                    ["doc_id", "n_shingles", "node", "short"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, node binary, short long"
    return stored(docs.select("doc_id", "text").mapInArrow(prepare, schema), "shingle-sets")


def marks(shingles: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two different sets with ``percent`` similarity share one.

    ``shingles`` ascend; ``rarity`` is least for the rarest, and the same in all sets. A mark is a
    rare shingle with the ``k - 1`` that follow it, where the last is followed by the first.
    Each difference between two sets spoils at most ``k - 1`` marks, so the rarest shingles,
    ``k`` times as many as can differ and one more, hold a mark that both sets have.
    """
    k = min(MARK_SHINGLES, 99 // max(1, 100 - percent))
    rarest = np.argsort(rarity)[: k * len(shingles) * (100 - percent) // 100 + 1]
    found = shingles[rarest]
    for step in range(1, k):
        found = mix(found) + shingles[(rarest + step) % len(shingles)]
    return found


def _mark_sets(known: Broadcast, size: int, percent: int):
    """Marks of every set; of sets that share one within a piece, the others are only linked with the first."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, levels = known.value
        for batch in batches:
            for first, last, hashes, bounds in word_hashes(batch.column(0), HASHED_BYTES):
                level = np.zeros(len(hashes), dtype=np.uint64)
                if len(words):
                    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                    level = np.where(words[at] == hashes, levels[at], level)
                shorts, found = [], [np.zeros(0, dtype=np.uint64)]
                for i in range(last - first):
                    own = slice(bounds[i], bounds[i + 1])
                    shingles, where = np.unique(shingle_hashes(hashes[own], size), return_index=True)
                    if len(shingles):
                        width = min(size, bounds[i + 1] - bounds[i])
                        rarest = np.lib.stride_tricks.sliding_window_view(level[own], width).min(axis=1)[where]
                        shorts.append(_short(_set_key(shingles)))
                        found.append(marks(shingles, (rarest << np.uint64(58)) | (shingles >> np.uint64(6)), percent))
                owners = np.repeat(np.array(shorts, dtype=np.int64), [len(f) for f in found[1:]])
                keys, begins, at = np.unique(np.concatenate(found).view(np.int64), return_index=True, return_inverse=True)
                heads = owners[begins][at]
                met = np.unique(np.stack([heads, owners], axis=1)[heads != owners], axis=0)
                named = np.unique(met[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([keys, named, met[:, 0]])),
                        pa.array(np.concatenate([owners[begins], named, met[:, 1]])),
                    ],
                    ["mark", "short"],
                )

    return mark


def share_clusters(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(short, component)`` of the sets that share a mark with another."""
    known = docs.sparkSession.sparkContext.broadcast(frequent_words(docs))
    entries = docs.select("text").mapInArrow(_mark_sets(known, size, percent), "mark long, short long")
    links = entries.withColumn("head", F.min("short").over(Window.partitionBy("mark"))).where("short != head")
    return connected_components(links, "short", "head").withColumnRenamed("node", "short")


def _occurrences(merged: np.ndarray, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in merged lists, ascending, and how often each occurs."""
    if 8 * len(merged) < n_sets:
        return np.unique(merged, return_counts=True)
    found = np.bincount(merged)
    ids = np.flatnonzero(found)
    return ids, found[ids]


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """T-occurrence search of every set among the sets that come before it by size.

    Yields ``(i, others)``; every pair with ``100 * intersection >= percent *
    union`` appears once. Sets hold distinct ascending values and aren't empty.
    """
    sizes = np.array([len(s) for s in sets])
    rank = np.empty(len(sets), dtype=np.int64)
    rank[np.argsort(sizes, kind="stable")] = np.arange(len(sets))
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    values = values[order]
    del order  # as large as the sets themselves
    begins = np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)
    ends = np.append(begins[1:], len(values))
    tokens = values[begins]
    del values
    for i, own in enumerate(sets):
        lists = np.searchsorted(tokens, own)
        lengths = ends[lists] - begins[lists]
        if lengths.max() < 2:
            continue
        least = required_overlap(len(own), percent)
        skipped = min(least - 1, int(least / (PROBE_WEIGHT * math.log2(lengths.max()) + 1)))
        by_length = np.argsort(lengths, kind="stable")
        short, long = by_length[: len(own) - skipped], by_length[len(own) - skipped :]
        merged = np.concatenate([owners[begins[k] : ends[k]] for k in lists[short]])
        others, shared = _occurrences(merged, len(sets))
        enough = (shared >= least - skipped) & (rank[others] < rank[i]) & (100 * sizes[others] >= percent * len(own))
        others, shared, probes = others[enough], shared[enough], np.sort(own[long])
        for k, other in enumerate(others if len(probes) else ()):
            at = np.searchsorted(sets[other], probes)
            at[at == sizes[other]] = 0
            shared[k] += np.count_nonzero(sets[other][at] == probes)
        linked = others[100 * shared >= percent * (len(own) + sizes[others] - shared)]
        if len(linked):
            yield i, linked


def _search_blocks(size: int, percent: int):
    """Search each pair of blocks of a cluster; its rows come one after the other."""

    def search(part: list[tuple]) -> pa.RecordBatch:
        nodes, blocks, copies = (np.array(x) for x in zip(*((p[0], p[1], p[2]) for p in part), strict=True))
        nodes = [p[0] for p in part]
        links, roots = np.zeros(len(part), dtype=np.int64), np.arange(len(part))

        def root(k: int) -> int:
            while roots[k] != k:
                roots[k] = k = roots[roots[k]]
            return k

        apart = len(set(blocks.tolist())) > 1
        for i, others in linked_sets([p[3] for p in part], percent):
            if apart:
                others = others[blocks[others] != blocks[i]]
            links[i] += copies[others].sum()
            links[others] += copies[i]
            for other in others.tolist():
                a, b = root(i), root(other)
                roots[max(a, b)] = min(a, b)
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.binary()), pa.array([nodes[root(k)] for k in range(len(part))], pa.binary()), pa.array(links)],
            ["node", "root", "links"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, seen = None, [], set()
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(6)), strict=True))
            for first, last, hashes, bounds in word_hashes(batch.column(6), HASHED_BYTES):
                for i in range(last - first):
                    cluster, one, two, node, block, copies = keys[first + i]
                    if (cluster, one, two) != current:
                        if len(part) > 1:
                            yield search(part)
                        current, part, seen = (cluster, one, two), [], set()
                    shingles = np.unique(shingle_hashes(hashes[bounds[i] : bounds[i + 1]], size))
                    # Another text may carry the same id; its set has another key.
                    if node not in seen and _set_key(shingles) == node:
                        seen.add(node)
                        part.append((node, block, copies, shingles))
        if len(part) > 1:
            yield search(part)

    return run


def jaccard_join(docs: DataFrame, size: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles are ``percent`` % alike.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns
    are ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable by links, its own included) and ``n_links`` (other
    documents linked directly, copies counted). A text with fewer words has
    its whole sequence as one shingle; a null or empty text has none and
    links with nothing. Rows that share an id keep their own texts' links.
    An empty table gives no rows.
    """
    sets = shingle_sets(docs, size)
    clusters = share_clusters(docs, size, percent)

    classes = sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("size"),
        F.first("short").alias("short"),
    )
    members = stored(classes.join(clusters, "short"), "cluster-members")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "component").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    if members.count() <= BROADCAST_IDS:  # else texts are sorted out where they meet their clusters
        ids = F.broadcast(members.select("first_doc").distinct())
        texts = texts.join(ids, F.col("text_id").eqNullSafe(F.col("first_doc")), "left_semi")
    rows = placed.join(texts, F.col("first_doc").eqNullSafe(F.col("text_id"))).select(
        "component",
        F.least("block", "other").alias("one"),
        F.greatest("block", "other").alias("two"),
        "node",
        "block",
        "copies",
        "text",
    )
    pair = ["component", "one", "two"]
    searched = stored(
        rows.repartition(*pair)
        .sortWithinPartitions(*pair)
        .mapInArrow(_search_blocks(size, percent), "node binary, root binary, links long"),
        "searched-blocks",
    )

    named = name_groups(classes, searched, "first_doc", "component_id")
    return sets.join(named, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
