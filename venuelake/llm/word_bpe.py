"""Byte-pair encoding by speculation, for tokenizers with an end-of-word suffix.

Greedy longest match proposes the tokens of a word. The proposal is the true
encoding if no merge rule would have joined characters across the border of
any two neighbouring tokens; that is tested for the borders of many words at
once. Only words that fail are merged step by step.

A token arises by merges of rising rank, so time runs with the rank: undoing
the latest merge on either side of a border again and again visits every pair
of parts that ever stood side by side there.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Stands for the end-of-word suffix; never a character of byte-level text.
WORD_END = "\0"

#: Encodings that a generation of a worker's memory holds, and characters encoded at a time.
REMEMBERED, PIECE_CHARACTERS = 250_000, 1 << 20

#: Settings for which most texts can be cut without the tokenizer's own, slower steps.
_PLAIN_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_PLAIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_CUT = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": _PLAIN_PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}
_PLAIN_WORDS = regex.compile(_PLAIN_PATTERN)

#: Any character besides ASCII and the Latin letters, which compose, case and part alike everywhere.
_UNUSUAL = re.compile("[^\t-\r -~\xa1-\u024f]")

#: Printable stand-ins for the bytes of text: themselves where printable, else from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LEVEL = {b: 0x100 + k for k, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}

_NEVER = np.iinfo(np.int64).max


class Memory:
    """Encodings by text, in two generations: what the newer one doesn't use in time is forgotten."""

    def __init__(self, size: int = REMEMBERED) -> None:
        self.size = size
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def missing(self, keys: set[str]) -> list[str]:
        """Of ``keys``, those to be added; ``new`` has all others from now on."""
        if len(self.new) > self.size:
            self.old, self.new = self.new, {}
        absent = keys - self.new.keys()
        self.new.update((key, self.old[key]) for key in absent & self.old.keys())
        return list(absent - self.old.keys())


class WordBpe:
    """Encoder and decoder of one tokenizer file; made from its JSON text."""

    def __init__(self, source: str) -> None:
        settings = json.loads(source)
        model = settings["model"]
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not suffix or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("a BPE model with an end-of-word suffix and no dropout is needed")
        if settings.get("decoder") or settings.get("post_processor"):
            raise ValueError("tokenizers with a decoder or post-processor aren't supported")

        def marked(token: str) -> str:
            return token[: -len(suffix)] + WORD_END if token.endswith(suffix) and token != suffix else token

        self.source = source
        self.ids = {marked(token): k for token, k in model["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        size = max([*model["vocab"].values(), *self.added.values()]) + 1
        self.strings = [""] * size
        for token, k in [*model["vocab"].items(), *self.added.items()]:
            self.strings[k] = token
        rules = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {}
        for rank, (left, right) in enumerate(rules):
            a, b = self.ids[marked(left)], self.ids[marked(right)]
            self.merges[a, b] = rank, self.ids[marked(left + right)]
        keys = np.array([a * size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks, self.pair_tokens = np.array([*self.merges.values()], dtype=np.int64)[order].T.copy()
        self._undo(size)
        tokenizer = Tokenizer.from_str(source)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.plain = (settings["normalizer"], settings["pre_tokenizer"]) == (_PLAIN_NORMALIZER, _PLAIN_CUT)
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.chunks, self.words = Memory(), Memory()

    def __reduce__(self):
        return WordBpe, (self.source,)

    def _undo(self, size: int) -> None:
        """For each token, its last merge; tokens that merging never yields are not proposed."""
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.made = np.full(size, -1, dtype=np.int64)
        self.usable = {}
        for token, k in self.ids.items():
            found, last = self._merge(self._symbols(token))
            if found == [k]:
                self.usable[token] = k
                if last:
                    self.left[k], self.right[k] = last
                    self.made[k] = self.merges[last][0]
        self.longest: dict[str, int] = {}  # longest usable token by its first four characters
        for token in self.usable:
            self.longest[token[:4]] = max(self.longest.get(token[:4], 0), len(token))

    def _symbols(self, word: str) -> list[int]:
        """Ids of single characters; the last carries the end of the word."""
        parts = [*word[:-2], word[-2:]] if word.endswith(WORD_END) else word
        return [self.ids[p] for p in parts if p in self.ids]

    def _merge(self, tokens: list[int]) -> tuple[list[int], tuple[int, int] | None]:
        """Apply the rule of lowest rank, leftmost first, until none applies; also the last pair joined."""
        last = None
        while len(tokens) > 1:
            rank, at = min((self.merges.get(pair, (_NEVER,))[0], k) for k, pair in enumerate(zip(tokens, tokens[1:])))
            if rank == _NEVER:
                break
            last = tokens[at], tokens[at + 1]
            tokens = [*tokens[:at], self.merges[last][1], *tokens[at + 2 :]]
        return tokens, last

    def merge_words(self, words: list[str]) -> list[list[int]]:
        """The exact encodings of words, merged in order of rank, all words side by side."""
        symbols = [self._symbols(word) for word in words]
        tokens = np.array([t for own in symbols for t in own], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), [len(own) for own in symbols])
        done: list[list[int]] = [[] for _ in words]
        while len(tokens):
            ranks = np.append(np.where(owner[1:] == owner[:-1], self._ranks(tokens[:-1], tokens[1:]), _NEVER), _NEVER)
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(begins, len(owner)))
            lowest = np.minimum.reduceat(ranks, begins)
            for start, n in zip(begins[lowest == _NEVER].tolist(), lengths[lowest == _NEVER].tolist()):
                done[owner[start]] = tokens[start : start + n].tolist()
            # All places of a word's lowest rank are joined in one pass. Where such
            # places overlap, as in a run of one letter, the left ones come first.
            places = (ranks == np.repeat(lowest, lengths)) & (ranks != _NEVER)
            at = np.arange(len(places))
            before = np.maximum.accumulate(np.where(places, -1, at))
            places &= (at - before) % 2 == 1
            joined = np.flatnonzero(places)
            tokens[joined] = self._joined(tokens[joined], tokens[joined + 1])
            on = np.repeat(lowest != _NEVER, lengths)
            on[joined + 1] = False
            tokens, owner = tokens[on], owner[on]
        return done

    def propose(self, word: str) -> list[int] | None:
        """Longest usable token at each place; None where no token fits."""
        tokens, at, end = [], 0, len(word)
        usable, longest = self.usable, self.longest
        while at < end:
            for stop in range(min(end, at + longest.get(word[at : at + 4], 3)), at, -1):
                if (token := usable.get(word[at:stop])) is not None:
                    tokens.append(token)
                    at = stop
                    break
            else:
                return None
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.strings) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_tokens[np.searchsorted(self.pair_keys, left * len(self.strings) + right)]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each border between two neighbouring tokens alone."""
        fine = np.ones(len(left), dtype=bool)
        rows = np.arange(len(left))
        x, y = left.copy(), right.copy()
        x_until, y_until = np.full((2, len(left)), _NEVER)
        while len(rows):
            rank = self._ranks(x, y)
            # Of two places with one rule, the left one is joined first.
            crossed = (rank < x_until) & (rank <= y_until) & (rank != _NEVER)
            fine[rows[crossed]] = False
            made_x, made_y = self.made[x], self.made[y]
            undo_x = made_x > made_y
            x_until, y_until = np.where(undo_x, made_x, x_until), np.where(undo_x, y_until, made_y)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            on = ~crossed & (np.maximum(made_x, made_y) >= 0)
            rows, x, y, x_until, y_until = rows[on], x[on], y[on], x_until[on], y_until[on]
        return fine

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode distinct words: propose, verify all borders together, merge what fails."""
        proposals = [self.propose(word) for word in words]
        tokens = np.array([t for p in proposals if p for t in p], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), [len(p or ()) for p in proposals])
        inner = owner[1:] == owner[:-1]
        size = len(self.strings)
        borders, where = np.unique((tokens[:-1] * size + tokens[1:])[inner], return_inverse=True)
        fine = self.compatible(borders // size, borders % size)
        wrong = {k for k, p in enumerate(proposals) if p is None}
        wrong.update(owner[1:][inner][~fine[where]].tolist())
        failed = sorted(wrong)
        for k, exact in zip(failed, self.merge_words([words[k] for k in failed]), strict=True):
            proposals[k] = exact
        return proposals

    def _chunks(self, text: str) -> list[str]:
        """Normalised runs between blanks; no word of the tokenizer spans a blank."""
        if self.plain and not _UNUSUAL.search(text):
            return text.lower().split()
        return self.normalize(text).split(" ")

    def _words(self, chunk: str) -> list[str]:
        """The words of a run, as byte-level text with the end marked."""
        if not self.plain or _UNUSUAL.search(chunk):
            return [word + WORD_END for word, _ in self.cut(chunk)]
        if not chunk.isascii():
            return [w.encode().decode("latin-1").translate(_BYTE_LEVEL) + WORD_END for w in _PLAIN_WORDS.findall(chunk)]
        return [word + WORD_END for word in _PLAIN_WORDS.findall(chunk)]

    def _learn(self, chunks: set[str]) -> dict[str, bytes]:
        """Ids of runs between blanks; those met before come from memory."""
        cut = {chunk: self._words(chunk) for chunk in self.chunks.missing(chunks)}
        words = self.words.missing({word for parts in cut.values() for word in parts})
        spelled = self.words.new
        for word, ids in zip(words, self.encode_words(words), strict=True):
            spelled[word] = struct.pack(f"<{len(ids)}I", *ids)
        self.chunks.new.update((chunk, b"".join([spelled[word] for word in parts])) for chunk, parts in cut.items())
        return self.chunks.new

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; special tokens' strings are those tokens."""
        pieces = []
        for text in texts:
            parts = self.special.split(text) if self.added else [text]
            pieces.append([p if k % 2 else self._chunks(p) for k, p in enumerate(parts)])
        known = self._learn({chunk for parts in pieces for part in parts[::2] for chunk in part})
        return [
            b"".join(
                self.added[p].to_bytes(4, "little") if k % 2 else b"".join([known[chunk] for chunk in p])
                for k, p in enumerate(parts)
            )
            for parts in pieces
        ]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with blanks between them, as tokenizers without a decoder write them."""
        strings = self.strings
        return " ".join([strings[k] for k in np.frombuffer(ids, dtype="<u4").tolist()])


def _pieces(column: pa.Array, most: int) -> Iterator[tuple[int, list]]:
    """Consecutive values whose lengths add up to ``most`` or little more, with the first one's row."""
    first, values, size = 0, [], 0
    for row, value in enumerate(column):
        values.append(value.as_py() or type(value.as_py() or "")())
        size += len(values[-1])
        if size >= most:
            yield first, values
            first, values, size = row + 1, [], 0
    if values:
        yield first, values


def encode_documents(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    With ``decoded``, the text that the ids decode to is added. A null text
    counts as empty and has no tokens. Columns of ``docs`` that bear one of
    the new names are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the tokenizer's file
    added = ["n_tokens", "ids", *["decoded"] * decoded]
    others = [c for c in docs.columns if c not in ("text", *added)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker has one object per broadcast, so its tasks share the encoder and what it remembers.
        if not hasattr(shared, "encoder"):
            shared.encoder = WordBpe(shared.value)
        bpe = shared.encoder
        for batch in batches:
            for first, texts in _pieces(batch.column(0), PIECE_CHARACTERS):
                ids = bpe.encode(texts)
                new = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
                if decoded:
                    new.append(pa.array([bpe.decode(i) for i in ids], pa.string()))
                kept = [c.slice(first, len(texts)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*kept, *new], [*others, *added])

    rows = docs.select("text", *others)
    schema = rows.drop("text").schema.add("n_tokens", "long").add("ids", "binary")
    return rows.mapInArrow(encode, schema.add("decoded", "string") if decoded else schema)
