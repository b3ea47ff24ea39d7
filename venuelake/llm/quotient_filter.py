"""Counting quotient filters over n-grams of word ids, without loss.

An n-gram is cut into two numbers of its word ids (``left``, ``right``) and
permuted by three rounds that can be undone, so its keys are spread evenly and
no two n-grams share one. A filter keeps the keys in order: the top bits of a key,
its quotient, are implied by two bit maps (which quotients occur, where the run
of each ends), and only the remainder is stored, in full. Filters of several
tasks are merged like sorted lists; the words are read back from the keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from venuelake.llm.words import mix

_ROUNDS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]
_HEADER = 5  # numbers in front of a stored filter


class Counts(NamedTuple):
    """Distinct keys in ascending order, each with how often it occurs."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


class Packing:
    """Keys of n-grams of ``size`` word ids below ``2 ** bits`` (2 to 4 words, 32 bits at most)."""

    def __init__(self, size: int, bits: int) -> None:
        self.size, self.bits = size, bits
        self.n_left = (size + 1) // 2
        self.left_bits, self.right_bits = self.n_left * bits, (size - self.n_left) * bits

    def pack(self, ids: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Two numbers that hold the word ids; ``ids[k]`` are the words at place ``k``."""
        halves = []
        for part in (ids[: self.n_left], ids[self.n_left :]):
            number = part[0].astype(np.uint64)
            for word in part[1:]:
                number = (number << np.uint64(self.bits)) | word.astype(np.uint64)
            halves.append(number)
        return halves[0], halves[1]

    def unpack(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        ids = []
        for number, words in ((left, self.n_left), (right, self.size - self.n_left)):
            ids += [(number >> np.uint64(self.bits * k)) & _mask(self.bits) for k in reversed(range(words))]
        return ids

    def permute(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = left ^ (mix(right + _ROUNDS[0]) & _mask(self.left_bits))
        right = right ^ (mix(left + _ROUNDS[1]) & _mask(self.right_bits))
        return left ^ (mix(right + _ROUNDS[2]) & _mask(self.left_bits)), right

    def restore(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Undo ``permute``."""
        left = left ^ (mix(right + _ROUNDS[2]) & _mask(self.left_bits))
        right = right ^ (mix(left + _ROUNDS[1]) & _mask(self.right_bits))
        return left ^ (mix(right + _ROUNDS[0]) & _mask(self.left_bits)), right


def count_keys(left: np.ndarray, right: np.ndarray, right_bits: int, left_bits: int, counts: np.ndarray | None = None) -> Counts:
    """Sort keys and add up equal ones; without ``counts`` every key counts once."""
    if not len(left):
        return Counts(left, right, np.zeros(0, dtype=np.int64))
    if left_bits + right_bits <= 64:
        shift = np.uint64(right_bits)
        keys = (left << shift) | right
        if counts is None:
            keys.sort()
        else:
            order = np.argsort(keys, kind="stable")  # merges the sorted runs it finds
            keys, counts = keys[order], counts[order]
        first = np.append(True, keys[1:] != keys[:-1])
        left, right = keys[first] >> shift, keys[first] & _mask(right_bits)
    else:
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        counts = None if counts is None else counts[order]
        first = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))
        left, right = left[first], right[first]
    starts = np.flatnonzero(first)
    sums = np.diff(np.append(starts, len(first))) if counts is None else np.add.reduceat(counts, starts)
    return Counts(left, right, sums.astype(np.int64))


def merge(parts: Sequence[Counts], left_bits: int, right_bits: int) -> Counts:
    """One sorted list of keys from several."""
    left, right, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    return count_keys(left, right, right_bits, left_bits, counts)


def _width(bits: int) -> int:
    return -(-bits // 8)


def _narrow(values: np.ndarray, bits: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _width(bits)].tobytes()


def _widen(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    out = np.zeros((n, 8), dtype=np.uint8)
    out[:, : _width(bits)] = data.reshape(n, _width(bits))
    return out.reshape(-1).view("<u8").astype(np.uint64)


def to_filter(keys: Counts, left_bits: int, right_bits: int) -> bytes:
    """The filter that holds ``keys``, whose left numbers have ``left_bits`` (1 or more)."""
    n = len(keys.left)
    quotient_bits = min(left_bits, max(1, n.bit_length()))
    rest = left_bits - quotient_bits
    quotient = (keys.left >> np.uint64(rest)).astype(np.int64)
    occupied = np.zeros(1 << quotient_bits, dtype=bool)
    occupied[quotient] = True
    run_ends = np.append(quotient[1:] != quotient[:-1], True)[:n]
    large = keys.counts >= 255
    sections = [
        np.array([n, left_bits, right_bits, quotient_bits, int(large.sum())], dtype="<i8").tobytes(),
        np.packbits(occupied).tobytes(),
        np.packbits(run_ends).tobytes(),
        _narrow(keys.left & _mask(rest), rest),
        _narrow(keys.right, right_bits),
        np.where(large, 255, keys.counts).astype(np.uint8).tobytes(),
        keys.counts[large].astype("<i8").tobytes(),
    ]
    return b"".join(sections)


def from_filter(data: bytes) -> Counts:
    """The keys of a stored filter, in order."""
    n, left_bits, right_bits, quotient_bits, n_large = (int(x) for x in np.frombuffer(data, "<i8", _HEADER))
    rest = left_bits - quotient_bits
    sizes = [_width(1 << quotient_bits), _width(n), n * _width(rest), n * _width(right_bits), n]
    edges = 8 * _HEADER + np.cumsum([0, *sizes])
    raw = np.frombuffer(data, dtype=np.uint8)
    occupied, run_ends, low, right, small = (raw[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True))
    quotients = np.flatnonzero(np.unpackbits(occupied))
    ends = np.unpackbits(run_ends)[:n].astype(np.int64)
    run = np.cumsum(ends) - ends
    left = (quotients[run].astype(np.uint64) << np.uint64(rest)) | _widen(low, n, rest)
    counts = small.astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", n_large, edges[-1])
    return Counts(left, _widen(right, n, right_bits), counts)
