"""A three-word language model in a compact trie, for scoring every document.

The first level of the trie holds the distinct words, by hash, with their
counts; the second holds the successors seen after each word, the third those
seen after each pair of words, with quantised probabilities. Words, pointers
from contexts to their successors, and successors (numbered relative to their
context) are ascending and Elias-Fano coded. All levels are cut into shards of
bounded size, built where Spark has brought their counts together and written
to the shared folder. Scoring tasks map the files into memory, so the model is
never held by the driver or copied.

Counts are discounted per context and the discount goes to the probability
after the shorter context, so contexts that predict little cost little.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, fields, replace
from functools import cached_property
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from venuelake.llm.elias_fano import EliasFano, save_array
from venuelake.llm.words import word_hashes
from venuelake.session import new_run_dir

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(1)

#: Training tokens per shard of successors.
SHARD_TOKENS = 1 << 21

#: Bytes of text looked up at a time: longer pieces cost fewer steps, shorter ones less memory.
CHUNK_BYTES = 1 << 21

#: Tokens whose triples are counted at a time; their numbers fit 21 bits.
RUN_TOKENS = 1 << 20

#: Discount of contexts with little evidence, and how many successors outweigh it.
USUAL_DISCOUNT, DISCOUNT_CONTEXTS = 0.9, 5

#: Part of every word's count that goes to unknown words.
UNKNOWN_SHARE = 0.5

#: Log probabilities are stored as multiples of this, rounded down.
LOG_STEP = 10 / 254


def _quantise(shares: np.ndarray) -> np.ndarray:
    """Codes of shares between 0 and 1: 0 for none, else 255 for 1 down to 1 for 10**-10 and less."""
    logs = np.log10(np.maximum(shares, 1e-10))
    return np.where(shares > 0, np.clip(255 + np.floor(logs / LOG_STEP + 1e-9), 1, 255), 0).astype(np.uint8)


_SHARES = np.concatenate([[0.0], 10 ** ((np.arange(1, 256) - 255) * LOG_STEP)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ascending keys and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, begins = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[order], begins) if len(keys) else counts


def _sums(parts: Iterable[tuple[int, float]]) -> dict[int, float]:
    """Sum per key, by ascending key."""
    sums: dict[int, float] = {}
    for key, part in parts:
        sums[key] = sums.get(key, 0.0) + part
    return dict(sorted(sums.items()))


def _planes(values: np.ndarray, kind: str) -> bytes:
    """Bytes of integers, all first bytes before all second ones: ascending values then compress well."""
    return np.ascontiguousarray(values.astype(kind)[:, None].view(np.uint8).T).tobytes()


def _values(planes: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(kind)[:, 0]


_KINDS = {"keys": "<u8", "thirds": "<u8", "counts": "<u4"}


def _counted(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """A row per shard with its part of each column; rows ascend with the shard."""
    found, begins = np.unique(shards, return_index=True)
    ends = np.append(begins, len(shards))[1:]
    parts = [pa.array([_planes(a[i:j], _KINDS[k]) for i, j in zip(begins, ends)], pa.binary()) for k, a in columns.items()]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), *parts], ["shard", *columns])


def _joined(group: pa.Table, name: str) -> np.ndarray:
    """A column of all rows of a shard."""
    return np.concatenate([_values(part, _KINDS[name]) for part in group[name].to_pylist()])


def _gathered(group: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """The shard of a group, with its distinct keys and total counts."""
    return group["shard"][0].as_py(), *_summed(_joined(group, "keys"), _joined(group, "counts").astype(np.int64))


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """As ``word_hashes``, with an end after each text's words and one before the first text."""
    for first, last, hashes, bounds in word_hashes(column, CHUNK_BYTES):
        tokens = np.insert(hashes, np.append(0, bounds[1:]), END)
        yield first, last, tokens, bounds + np.arange(1, len(bounds) + 1)


def _folder(path: str, level: str, shard: int) -> str:
    return os.path.join(path, level, str(shard))


def _write_level(
    folder: str, context: np.ndarray, successor: np.ndarray, counts: np.ndarray, n_words: int, whole: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Write one shard of a level, its rows ascending by context and successor.

    ``whole`` has the tokens after contexts that other shards may share.
    Returns these contexts and what this shard's part of them spares.
    """
    first = int(context[0])
    own = context - first
    pointers = np.searchsorted(own, np.arange(int(own[-1]) + 2))
    begins = pointers[:-1][np.diff(pointers) > 0]
    met = own[begins]
    total = np.add.reduceat(counts, begins)
    once, twice = (np.add.reduceat((counts == k).astype(np.int64), begins) for k in (1, 2))
    discount = (once + USUAL_DISCOUNT * DISCOUNT_CONTEXTS) / (once + 2 * twice + DISCOUNT_CONTEXTS)
    shared = np.flatnonzero(np.isin(met + first, list(whole)))
    discount[shared] = USUAL_DISCOUNT
    total[shared] = [whole[k] for k in (met[shared] + first).tolist()]
    distinct = np.diff(np.append(begins, len(own)))
    each = np.repeat(np.arange(len(met)), distinct)
    spared = discount * distinct / total
    left = np.ones(len(pointers) - 1)
    left[met] = spared
    os.makedirs(folder, exist_ok=True)
    save_array(f"{folder}/first.npy", np.array([first]))
    EliasFano.save(folder, "pointers", pointers)
    EliasFano.save(folder, "successors", own.astype(np.uint64) * np.uint64(n_words) + successor.astype(np.uint64))
    save_array(f"{folder}/codes.npy", _quantise((counts - discount[each]) / total[each]))
    save_array(f"{folder}/spared.npy", _quantise(left))
    return met[shared] + first, spared[shared]


class _Level:
    """One shard of successors, mapped into memory."""

    def __init__(self, folder: str) -> None:
        self.first = int(np.load(f"{folder}/first.npy")[0])
        self.pointers, self.successors = (EliasFano.load(folder, name) for name in ("pointers", "successors"))
        self.codes, self.spared = (np.load(f"{folder}/{name}.npy", mmap_mode="r") for name in ("codes", "spared"))

    def find(self, context: np.ndarray, successor: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place (or -1) and share of successors after ascending contexts, and the share left to all words."""
        place, seen, spared = np.full(len(context), -1), np.zeros(len(context)), np.ones(len(context))
        begin, end = np.searchsorted(context, [self.first, self.first + len(self.spared)])
        if begin < end:
            own = context[begin:end] - self.first
            changes = np.flatnonzero(np.diff(own, prepend=-1))
            met, repeats = own[changes], np.diff(np.append(changes, len(own)))
            limits = (np.repeat(self.pointers[met + k].astype(np.int64), repeats) for k in (0, 1))
            at = self.successors.find(own * n_words + successor[begin:end], *limits)
            place[begin:end] = at
            seen[begin:end] = np.where(at >= 0, _SHARES[self.codes[at]], 0.0)
            spared[begin:end] = np.repeat(_SHARES[self.spared[met]], repeats)
        return place, seen, spared


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in the first row of a small table, and their columns there."""
    at = np.searchsorted(table[0], keys)
    rows = np.flatnonzero(table[0][np.minimum(at, table.shape[1] - 1)] == keys) if table.shape[1] else np.zeros(0, np.int64)
    return rows, at[rows]


def _no_keys(rows: int = 1) -> np.ndarray:
    return np.zeros((rows, 0), dtype=np.int64)


@dataclass
class WordTrie:
    """The model's files, opened when first used in each process."""

    path: str
    #: Words and tokens of each shard of words.
    word_shards: list[tuple[int, int]]
    #: Tokens per shard of successors.
    shard_tokens: int = SHARD_TOKENS
    #: Words whose successors may lie in several shards, and what they spare.
    split: np.ndarray = field(default_factory=_no_keys)
    split_spared: np.ndarray = field(default_factory=lambda: np.zeros(0))
    #: Pairs met more often than a shard has tokens, with their counts, and what they spare.
    crowded: np.ndarray = field(default_factory=lambda: _no_keys(2))
    crowded_spared: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __reduce__(self):
        return WordTrie, tuple(getattr(self, part.name) for part in fields(self))  # without open files

    @cached_property
    def n_words(self) -> int:
        return sum(words for words, _ in self.word_shards)

    @cached_property
    def n_tokens(self) -> int:
        return sum(tokens for _, tokens in self.word_shards)

    @property
    def pair_shards(self) -> int:
        return self.n_tokens // self.shard_tokens + 1

    @cached_property
    def _words(self) -> list[tuple[EliasFano, np.ndarray] | None]:
        folders = [_folder(self.path, "words", k) for k in range(len(self.word_shards))]
        return [
            (EliasFano.load(f, "words"), np.load(f"{f}/upto.npy", mmap_mode="r")) if n else None
            for f, (n, _) in zip(folders, self.word_shards, strict=True)
        ]

    @cached_property
    def _levels(self) -> dict[str, _Level | None]:
        return {}

    def level(self, name: str, shard: int) -> _Level | None:
        folder = _folder(self.path, name, shard)
        if folder not in self._levels:
            self._levels[folder] = _Level(folder) if os.path.isdir(folder) else None
        return self._levels[folder]

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, count and tokens before each word, for ascending hashes; number -1 and count 0 if unknown."""
        number, count, before = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        shards = word_shard(hashes, len(self.word_shards))
        edges = np.searchsorted(shards, np.arange(len(self.word_shards) + 1))
        words = tokens = 0
        for k, (n, t) in enumerate(self.word_shards):
            if n and edges[k] < edges[k + 1]:
                own = slice(edges[k], edges[k + 1])
                coded, upto = self._words[k]
                at = coded.find(hashes[own])
                known = at >= 0
                number[own] = np.where(known, at + words, -1)
                count[own] = np.where(known, upto[at + 1] - upto[at], 0)
                before[own] = np.where(known, upto[at] + tokens, 0)
            words, tokens = words + n, tokens + t
        return number, count, before

    def pair_shard(self, before: np.ndarray, count: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """Shards hold ranges of pairs with about as many tokens each; a frequent word has several."""
        return (before + count * successor // max(self.n_words, 1)) // self.shard_tokens

    def triple_shard(self, pair_shard: np.ndarray, pair: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Triples have the shard of their pair; those of a crowded pair are shared out by their last word."""
        rows, at = _lookup(self.crowded, pair)
        shards = pair_shard.copy()
        if len(rows):
            parts = self.crowded[1, at] // self.shard_tokens + 1
            shards[rows] += third[rows] * parts // self.n_words * self.pair_shards
        return shards

    def _after(self, name: str, shards: np.ndarray, context: np.ndarray, successor: np.ndarray) -> list[np.ndarray]:
        """As ``_Level.find`` over all shards of a level; rows ascend by shard and context."""
        found, begins = np.unique(shards, return_index=True)
        parts = [(np.full(0, -1), np.zeros(0), np.ones(0))]
        ends = np.append(begins, len(shards))[1:]
        for shard, begin, end in zip(found.tolist(), begins, ends, strict=True):
            level, size = self.level(name, shard), end - begin
            parts.append(
                level.find(context[begin:end], successor[begin:end], self.n_words)
                if level
                else (np.full(size, -1), np.zeros(size), np.ones(size))
            )
        return [np.concatenate(column) for column in zip(*parts, strict=True)]

    def after_word(self, context: np.ndarray, successor: np.ndarray, shards: np.ndarray) -> list[np.ndarray]:
        """Place of a pair in its shard (or -1), share of the successor after its context, share left to all words."""
        order = np.argsort(context * self.n_words + np.maximum(successor, 0))
        found = self._after("pairs", shards[order], context[order], successor[order])
        rows, at = _lookup(self.split, context[order])
        found[2][rows] = self.split_spared[at]
        return [_unordered(column, order) for column in found]

    def after_pair(self, pair: np.ndarray, place: np.ndarray, pair_shard: np.ndarray, third: np.ndarray) -> list[np.ndarray]:
        """Share of the third word after a known pair, and the share left to the shorter context."""
        shards = self.triple_shard(pair_shard, pair, np.maximum(third, 0))
        order = np.argsort(shards << 32 | place)
        found = self._after("triples", shards[order], place[order], third[order])
        rows, at = _lookup(self.crowded, pair[order])
        found[2][rows] = self.crowded_spared[at]
        return [_unordered(column, order) for column in found[1:]]

    def counts_before(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of words by ascending numbers, and the tokens of all words before each."""
        count, before, words, tokens = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64), 0, 0
        for k, (n, t) in enumerate(self.word_shards):
            begin, end = np.searchsorted(numbers, [words, words + n])
            if begin < end:
                upto, own = self._words[k][1], numbers[begin:end] - words
                count[begin:end], before[begin:end] = upto[own + 1] - upto[own], upto[own] + tokens
            words, tokens = words + n, tokens + t
        return count, before


def _unordered(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    out = np.empty_like(values)
    out[order] = values
    return out


def word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards hold ranges of hashes; ``shards`` is a power of two."""
    return (hashes >> np.uint64(65 - shards.bit_length())).astype(np.int64) if shards > 1 else np.zeros(len(hashes), np.int64)


def _write_pairs(trie: WordTrie, group: pa.Table) -> pa.Table:
    """Write one shard of pairs; returns what its first and last word spare, and the counts of crowded pairs."""
    shard, keys, counts = _gathered(group)
    context, successor = (keys // np.uint64(trie.n_words)).astype(np.int64), keys % np.uint64(trie.n_words)
    ends = np.unique(context[[0, -1]])  # these may go on in other shards
    whole = dict(zip(ends.tolist(), trie.counts_before(ends)[0].tolist(), strict=True))
    words, spared = _write_level(_folder(trie.path, "pairs", shard), context, successor, counts, trie.n_words, whole)
    crowded = np.flatnonzero(counts > trie.shard_tokens)
    return pa.table(
        {
            "key": np.concatenate([words, keys[crowded].astype(np.int64)]),
            "spared": np.concatenate([spared, np.zeros(len(crowded))]),
            "count": np.concatenate([np.zeros(len(words), np.int64), counts[crowded]]),
        }
    )


def _write_triples(trie: WordTrie, group: pa.Table) -> pa.Table:
    """Write one shard of triples, whose contexts are places in a shard of pairs; returns what crowded pairs spare."""
    shard, width = group["shard"][0].as_py(), np.uint64(trie.n_words)
    pairs, each = np.unique(_joined(group, "keys"), return_inverse=True)
    keys = each.astype(np.uint64) * width + _joined(group, "thirds")
    keys, counts = _summed(keys, _joined(group, "counts").astype(np.int64))
    level = trie.level("pairs", shard % trie.pair_shards)
    # Both are ascending, and every pair is in its shard.
    places = np.searchsorted(level.successors.all(), pairs - np.uint64(level.first) * width)
    rows, at = _lookup(trie.crowded, pairs.astype(np.int64))
    whole = dict(zip(places[rows].tolist(), trie.crowded[1, at].tolist(), strict=True))
    context = places[(keys // width).astype(np.int64)]
    spared = _write_level(_folder(trie.path, "triples", shard), context, keys % width, counts, trie.n_words, whole)[1]
    return pa.table({"key": pairs[rows].astype(np.int64), "spared": spared})


def _write_words(path: str, group: pa.Table) -> pa.Table:
    """Write one shard of words; returns its size."""
    shard, words, counts = _gathered(group)
    folder = _folder(path, "words", shard)
    os.makedirs(folder, exist_ok=True)
    EliasFano.save(folder, "words", words)
    save_array(f"{folder}/upto.npy", np.append(0, np.cumsum(counts)))
    return pa.table({"shard": [shard], "words": [len(words)], "tokens": [int(counts.sum())]})


def train(texts: DataFrame, folder: str | None = None, shard_tokens: int = SHARD_TOKENS) -> WordTrie:
    """Learn from the column ``text`` of all rows; null counts as empty.

    The model's files go to a new folder below ``folder``, by default below
    the shared folder of the session. Executors write and map them directly,
    so it must be mounted on all machines. Tasks that run twice write the
    same files. Successors are stored in shards of about ``shard_tokens``
    training tokens each.
    """
    place = urlparse(folder or new_run_dir(texts.sparkSession, "word-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"the model needs a folder that executors have mounted, not {place.scheme}://")
    path = place.path
    texts = texts.select("text")
    shards = 1 << max(0, texts.rdd.getNumPartitions() - 1).bit_length()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(t[1:], return_counts=True) for _, _, t, _ in _tokens(batch.column(0))]
            if parts:
                keys, counts = _summed(*(np.concatenate(p) for p in zip(*parts, strict=True)))
                yield _counted(word_shard(keys, shards), keys=keys, counts=counts)

    schema = "shard long, keys binary, counts binary"
    counted = texts.mapInArrow(count_words, schema).groupBy("shard")
    sizes = counted.applyInArrow(lambda g: _write_words(path, g), "shard long, words long, tokens long").collect()
    by_shard = {r["shard"]: (r["words"], r["tokens"]) for r in sizes}  # a row per shard
    trie = WordTrie(path, [by_shard.get(k, (0, 0)) for k in range(shards)], shard_tokens)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, _, tokens, _ in _tokens(batch.column(0)):
                words, where = np.unique(tokens, return_inverse=True)
                numbers = trie.words(words)[0][where]
                parts.append(np.unique(numbers[:-1] * trie.n_words + numbers[1:], return_counts=True))
            if parts:
                keys, counts = _summed(*(np.concatenate(p) for p in zip(*parts, strict=True)))
                context, successor = keys // trie.n_words, keys % trie.n_words
                words, where = np.unique(context, return_inverse=True)
                count, before = trie.counts_before(words)
                yield _counted(trie.pair_shard(before[where], count[where], successor), keys=keys, counts=counts)

    counted = texts.mapInArrow(count_pairs, schema).groupBy("shard")
    # Two rows per shard, and at most one more for as many tokens as a shard has.
    found = counted.applyInArrow(lambda g: _write_pairs(trie, g), "key long, spared double, count long").collect()
    split = _sums((r["key"], r["spared"]) for r in found if not r["count"])
    crowded = np.array(sorted((r["key"], r["count"]) for r in found if r["count"]), np.int64).reshape(-1, 2).T
    trie = replace(
        trie, split=np.array([list(split)], np.int64), split_spared=np.array(list(split.values())), crowded=crowded
    )

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, all_tokens, _ in _tokens(batch.column(0)):
                for start in range(0, len(all_tokens) - 2, RUN_TOKENS):
                    words, where = np.unique(all_tokens[start : start + RUN_TOKENS + 2], return_inverse=True)
                    number, count, before = trie.words(words)
                    inside = words[where[1:-1]] != END  # a triple belongs to one text
                    size = len(words)
                    keys = ((where[:-2] * size + where[1:-1]) * size + where[2:])[inside]
                    keys, counts = np.unique(keys, return_counts=True)
                    pairs, third = np.divmod(keys, size)
                    first, second = np.divmod(pairs, size)
                    third, pairs = number[third], number[first] * trie.n_words + number[second]
                    shards = trie.pair_shard(before[first], count[first], number[second])
                    shards = trie.triple_shard(shards, pairs, third)
                    order = np.argsort(shards, kind="stable") if trie.crowded.size else slice(None)
                    if len(keys):
                        yield _counted(shards[order], keys=pairs[order], thirds=third[order], counts=counts[order])

    counted = texts.mapInArrow(count_triples, "shard long, keys binary, thirds binary, counts binary").groupBy("shard")
    found = counted.applyInArrow(lambda g: _write_triples(trie, g), "key long, spared double").collect()  # crowded pairs only
    spared = _sums((r["key"], r["spared"]) for r in found)
    return replace(trie, crowded_spared=np.array([spared.get(pair, 1.0) for pair in crowded[0].tolist()]))


def score_texts(docs: DataFrame, trie: WordTrie) -> DataFrame:
    """Log10 probabilities of whole texts, one row per row of ``docs``.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    met in training), ``train_tokens``, ``base_score`` (each word on its own,
    with 0.1 added to every count) and ``score`` (the model's). All words not
    met in training count as one. A null text is scored as an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, distinct = trie.n_tokens, trie.n_words
        for batch in batches:
            for first, last, tokens, bounds in _tokens(batch.column(1)):
                words, where = np.unique(tokens, return_inverse=True)
                number, count, before = trie.words(words)
                base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))[where[1:]]
                alone = np.where(count > 0, count - UNKNOWN_SHARE, max(UNKNOWN_SHARE * distinct, 1)) / max(total, 1)
                chance = alone[where[1:]]
                pairs = np.flatnonzero(number[where[:-1]] >= 0)
                context, successor = where[pairs], number[where[pairs + 1]]
                shards = trie.pair_shard(before[context], count[context], np.maximum(successor, 0))
                place, seen, spared = trie.after_word(number[context], successor, shards)
                chance[pairs] = seen + spared * chance[pairs]
                # A known pair that ends on a word is the context of the word after it.
                known = np.flatnonzero((place >= 0) & (tokens[pairs + 1] != END))
                thirds, pair = pairs[known] + 1, number[context[known]] * distinct + successor[known]
                seen, spared = trie.after_pair(pair, place[known], shards[known], number[where[thirds + 1]])
                chance[thirds] = seen + spared * chance[thirds]
                starts, sizes = bounds[:-1] - 1, np.diff(bounds)
                sums = [np.add.reduceat(x, starts) for x in (count[where[1:]] > 0, base, np.log10(chance))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(sizes),
                        pa.array(sums[0].astype(np.int64)),
                        pa.array(np.full(last - first, total)),
                        pa.array(sums[1]),
                        pa.array(sums[2]),
                    ],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, {numbers}")
