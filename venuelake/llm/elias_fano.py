"""Elias-Fano coding of ascending integers, searched many at a time.

A value's low bits are packed; the high bits are written in unary, one 1 for
each value after as many 0s as the high part has grown. That takes about two
bits a value besides the low bits, and any value or range of equal high parts
is found by counting bits. All parts are plain arrays in files, so that the
workers of a machine share one memory-mapped copy.
"""

from __future__ import annotations

import os
import uuid

import numpy as np

_PARTS = ("high", "ones", "zeros", "low", "shape")


def save_array(path: str, array: np.ndarray) -> None:
    """Write an array under a name of its own and then give it ``path``.

    A task that runs twice replaces the file as a whole, so processes that
    have mapped the first copy keep it.
    """
    written = f"{path}.{uuid.uuid4().hex}"
    with open(written, "wb") as file:
        np.save(file, array)
    os.replace(written, path)


_BYTE_ONES = np.uint64(0x0101010101010101)
_BYTE_TOPS = np.uint64(0x8080808080808080)

#: Position of the k-th set bit of each byte, at ``256 * k + byte``.
_BIT_IN_BYTE = np.array(
    [([p for p in range(8) if byte >> p & 1] + [0] * 8)[k] for k in range(8) for byte in range(256)], dtype=np.int64
)


def _bit_in_word(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the ``k``-th set bit (from 0) of each 64-bit word, which has that many."""
    # Bits set up to and including each byte, one count in each byte of `upto`.
    by_byte = np.bitwise_count(np.ascontiguousarray(words)[:, None].view(np.uint8)).view(np.uint64)[:, 0]
    upto, k = by_byte * _BYTE_ONES, k.astype(np.uint64)
    # The top bit stays in each byte whose count is at most k: the bit lies beyond these bytes.
    passed = np.bitwise_count(((k * _BYTE_ONES) | _BYTE_TOPS) - upto & _BYTE_TOPS).astype(np.uint64)
    shift = passed << np.uint64(3)
    inside = k - ((upto << np.uint64(8)) >> shift & np.uint64(255))
    byte = words >> shift & np.uint64(255)
    return shift.astype(np.int64) + _BIT_IN_BYTE[(inside << np.uint64(8) | byte).astype(np.int64)]


class EliasFano:
    """Ascending values below 2**64, repeats allowed."""

    def __init__(self, parts: dict[str, np.ndarray]) -> None:
        self.high, self.ones, self.zeros, low, shape = (parts[name] for name in _PARTS)
        self.size, self.bits = (int(x) for x in shape)
        # One 64-bit view for each byte, to read bits that begin anywhere.
        self.low = np.ndarray((max(len(low) - 7, 0),), dtype="<u8", buffer=low, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        values, n = values.astype(np.uint64), len(values)
        largest = int(values[-1]) if n else 0
        bits = min(56, max(0, (largest // max(n, 1)).bit_length() - 1))
        while (largest >> bits) > 8 * n + 64:
            bits += 1
        rows = np.empty((n, bits), dtype=np.uint8)
        for k in range(bits):
            rows[:, k] = (values >> np.uint64(k)) & np.uint64(1)
        low = np.concatenate([np.packbits(rows.ravel(), bitorder="little"), np.zeros(8, dtype=np.uint8)])
        high = np.zeros(-(-(n + (largest >> bits) + 2) // 64) * 64, dtype=np.uint8)
        high[(values >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = 1
        words = np.packbits(high, bitorder="little").view("<u8")
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        zeros = 64 * np.arange(len(ones)) - ones
        return dict(zip(_PARTS, (words, ones, zeros, low, np.array([n, bits])), strict=True))

    @staticmethod
    def save(folder: str, name: str, values: np.ndarray) -> None:
        for part, array in EliasFano.encode(values).items():
            save_array(os.path.join(folder, f"{name}.{part}.npy"), array)

    @staticmethod
    def load(folder: str, name: str) -> EliasFano:
        return EliasFano({p: np.load(os.path.join(folder, f"{name}.{p}.npy"), mmap_mode="r") for p in _PARTS})

    def _low(self, index: np.ndarray) -> np.ndarray:
        at = index * self.bits
        return (self.low[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.bits) - 1)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, index, side="right") - 1
        place = 64 * word + _bit_in_word(self.high[word], index - self.ones[word])
        return ((place - index).astype(np.uint64) << np.uint64(self.bits)) | self._low(index)

    def all(self) -> np.ndarray:
        """Every value, in order."""
        ones = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))[: self.size]
        index = np.arange(self.size)
        return (ones - index).astype(np.uint64) << np.uint64(self.bits) | self._low(index)

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many values have a high part below ``high``."""
        k = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, k, side="right") - 1
        place = 64 * word + _bit_in_word(~self.high[word], k - self.zeros[word])
        return np.where(high > 0, place + 1 - high, 0)

    def find(self, values: np.ndarray, first: np.ndarray | int = 0, stop: np.ndarray | None = None) -> np.ndarray:
        """Index of each value from ``first`` to before ``stop``, or -1 where it isn't there."""
        wanted = values.astype(np.uint64)
        high, top = wanted >> np.uint64(self.bits), int(self.zeros[-1]) - 1
        within = high < top
        high = np.where(within, high, 0).astype(np.int64)
        low = wanted & np.uint64((1 << self.bits) - 1)
        # Values with this high part stand together, where the high bits have 1s; search their low bits.
        begin, last = self._before(high), np.zeros(len(values), dtype=np.int64)
        at = begin + high
        some = np.flatnonzero(within & ((self.high[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)) > 0))
        last[some] = self._before(high[some] + 1)
        begin = np.maximum(begin, first)
        if stop is not None:
            last = np.minimum(last, stop)
        end, rows = last.copy(), np.flatnonzero(begin < last)
        while len(rows):
            middle = (begin[rows] + end[rows]) >> 1
            less = self._low(middle) < low[rows]
            begin[rows] = np.where(less, middle + 1, begin[rows])
            end[rows] = np.where(less, end[rows], middle)
            rows = rows[begin[rows] < end[rows]]
        rows = np.flatnonzero(begin < last)
        rows = rows[self._low(begin[rows]) == low[rows]]
        found = np.full(len(values), -1)
        found[rows] = begin[rows]
        return found
