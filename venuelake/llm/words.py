"""Words of many texts at once, as 64-bit hashes computed on Arrow buffers.

A word is a longest run of bytes other than the space and the control
characters tab to carriage return; A-Z count as a-z. Because every separator
is a single ASCII byte, splitting the UTF-8 bytes gives the same words as
splitting the characters. The hash of a word depends on its bytes alone, so
it agrees between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Spark SQL's pattern for one word; the same rule as in this module.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

#: Bytes of text hashed at a time: bounds the memory of a task.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _lower(code: int) -> int:
    return code + 32 if 65 <= code <= 90 else code


_BYTE_CODES = mix(np.array([_lower(b) + 1 for b in range(256)], dtype=np.uint64) * np.uint64(_BASE))
_IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def __reduce__(self):
        return _Powers, ()  # each task grows its own

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            inverse = pow(_BASE, -1, 1 << 64)
            factors = np.full((2, size), [[_BASE], [inverse]], dtype=np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts (one more at the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return bytes_, offsets


def word_hashes(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hash the words of a string column, a bounded piece of it at a time.

    Yields ``(first, last, hashes, bounds)``: the words of row ``first + i``
    (before ``last``) are ``hashes[bounds[i]:bounds[i + 1]]``, in text order.
    Only a single longer text makes a piece larger than ``chunk_bytes``.
    """
    data, offsets = text_buffer(column)
    first, rows = 0, len(column)
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows)
        start, end = int(offsets[first]), int(offsets[last])
        piece, edges = data[start:end], offsets[first : last + 1] - start
        word = np.zeros(len(piece) + 1, dtype=bool)
        np.logical_not(_IS_SPACE[piece], out=word[:-1])
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = edges[(edges > 0) & (edges < len(piece))]
        begins[inner] = word[inner]
        starts = np.flatnonzero(begins)
        stops = word[:-1] & ~word[1:]
        stops[inner - 1] = word[inner - 1]
        ends = np.flatnonzero(stops) + 1
        up, down = _POWERS.upto(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[piece] * up[:-1], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield first, last, hashes, np.searchsorted(starts, edges)
        first = last


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; fewer words make one run, none make no run."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + words[k : len(words) - size + 1 + k])
    return out + np.uint64(size)
