"""Eigenvalues of an integer symmetric matrix from its exact characteristic polynomial.

The polynomial is found modulo many primes at once, by reduction to Hessenberg form,
and put together by Chinese remaindering. All of its roots are real, so the number of
roots above a point is exactly the number of sign changes after a shift to that point;
halving the range isolates each root to any precision, repeated roots included.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np


def _primes(product: int) -> list[int]:
    """Primes below 2**31, largest first, whose product is above ``product``."""
    found, reached = [], 1
    small = np.ones(46342, dtype=bool)
    small[:2] = False
    for k in range(2, 216):
        small[k * k :: k] = False
    divisors = np.flatnonzero(small)
    candidate = (1 << 31) - 1
    while reached <= product:
        if np.all(candidate % divisors):
            found.append(candidate)
            reached *= candidate
        candidate -= 2
    return found


def _power(base: np.ndarray, exponent: np.ndarray, modulus: np.ndarray) -> np.ndarray:
    result, exponent = np.ones_like(base), exponent.copy()
    while exponent.any():
        odd = exponent & 1 == 1
        result[odd] = result[odd] * base[odd] % modulus[odd]
        base, exponent = base * base % modulus, exponent >> 1
    return result


def _hessenberg(h: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Similar matrices without entries below the first subdiagonal, one per prime."""
    n, every = h.shape[1], np.arange(len(primes))
    p1, p2 = primes[:, None], primes[:, None, None]
    for k in range(n - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1 :, k] != 0, axis=1)
        rows = h[every, pivot].copy()
        h[every, pivot] = h[:, k + 1]
        h[:, k + 1] = rows
        columns = h[every, :, pivot].copy()
        h[every, :, pivot] = h[:, :, k + 1]
        h[:, :, k + 1] = columns
        factor = h[:, k + 2 :, k] * _power(h[:, k + 1, k], primes - 2, primes)[:, None] % p1
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, k + 1, None, :] % p2) % p2
        moved = np.zeros_like(h[:, :, k + 1])
        for j in range(n - k - 2):
            moved = (moved + h[:, :, k + 2 + j] * factor[:, j, None]) % p1
        h[:, :, k + 1] = (h[:, :, k + 1] + moved) % p1
    return h


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(t - matrix), constant first."""
    n = len(matrix)
    # Each coefficient is a sum of principal minors, bounded by the product of (1 + row length).
    bound = 2
    for row in matrix:
        bound *= 2 + sum(abs(x) for x in row)
    found = _primes(2 * bound)
    primes = np.array(found, dtype=np.int64)
    h = np.array([[[x % p for x in row] for row in matrix] for p in found], dtype=np.int64)
    h = _hessenberg(h, primes)
    p1 = primes[:, None]
    minors = np.zeros((n + 1, len(found), n + 1), dtype=np.int64)
    minors[0, :, 0] = 1
    for k in range(1, n + 1):
        minors[k, :, 1:] = minors[k - 1, :, :-1]
        minors[k] = (minors[k] - h[:, k - 1, k - 1, None] * minors[k - 1]) % p1
        product = np.ones(len(found), dtype=np.int64)
        for i in range(1, k):
            product = product * h[:, k - i, k - i - 1] % primes
            factor = product * h[:, k - i - 1, k - 1] % primes
            minors[k] = (minors[k] - factor[:, None] * minors[k - i - 1]) % p1
    whole = 1
    for p in found:
        whole *= p
    weights = [whole // p * pow(whole // p, -1, p) for p in found]
    sums = [sum(int(x) * w for x, w in zip(column, weights, strict=True)) % whole for column in minors[n].T]
    return [x - whole if 2 * x > whole else x for x in sums]


def _roots_above(coefficients: list[int], point: int, scale: int) -> int:
    """Roots above ``point / 2**scale`` of a polynomial whose roots are all real."""
    n = len(coefficients) - 1
    shifted = [c << (scale * (n - k)) for k, c in enumerate(coefficients)]
    for first in range(n):
        for k in range(n - 1, first - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], count: int, bits: int = 64) -> Iterator[Fraction]:
    """The largest positive roots in falling order, each to a relative error of ``2**-bits``.

    The polynomial's roots must be real. A root that occurs several times is given as often.
    """
    top = 1
    while _roots_above(coefficients, top, 0):
        top *= 2
    count = min(count, _roots_above(coefficients, 0, 0))
    high = (top, 0)
    for number in range(1, count + 1):
        low, scale = 0, high[1]
        upper = high[0]
        while upper - low > 1 or low >> bits == 0:
            if upper - low <= 1:
                low, upper, scale = 2 * low, 2 * upper, scale + 1
            middle = (low + upper) // 2
            if _roots_above(coefficients, middle, scale) >= number:
                low = middle
            else:
                upper = middle
        high = (upper, scale)
        yield Fraction(2 * low + 1, 2 << scale)
