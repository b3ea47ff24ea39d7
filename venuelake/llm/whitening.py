"""Whitening of embeddings from exact integer sums.

Vectors become integers; tasks add up products exactly. The driver gets one number per
pair of dimensions and finds the eigenvalues of the covariance as roots of its exact
characteristic polynomial (see ``polynomial``), then each component by inverse
iteration at its eigenvalue. Tasks project every vector on the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.llm.polynomial import characteristic_polynomial, largest_roots
from venuelake.llm.storage import stored

#: Steps per unit of an entry, and what is added to make entries positive.
STEPS = 64
OFFSET = 1_000_000

#: Entries beyond this size can't be summed exactly; their vectors are left out.
LARGEST = float(1 << 24)


class Whitening(NamedTuple):
    """A fitted transformation: ``x - mean`` times ``weights`` has the identity as covariance."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: list[float]
    identity_error: float


def usable(vector: Column) -> Column:
    """Not null or empty, and without entries that are null, not finite or beyond ``LARGEST``."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def to_steps(vector: Column) -> Column:
    """Entries as whole numbers of steps above ``-OFFSET``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("int") + OFFSET)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; the offset is taken off, which changes no covariance and keeps numbers small."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size) - OFFSET


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns, as Python integers."""
    largest = int(np.abs(rows).max(initial=0))
    if largest**2 * len(rows) < 1 << 53:
        rows = rows.astype(np.float64)
        return (rows.T @ rows).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def exact_sums(steps: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors ``x`` of ``size`` entries, their sums and the sums of products, less the offset."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            total += _products(np.column_stack([rows, np.ones(len(rows), dtype=np.int64)]))
        yield pa.RecordBatch.from_pydict(
            {"place": pa.array(range((size + 1) ** 2)), "value": pa.array([str(x) for x in total.ravel()])}
        )

    sums = steps.select("x").mapInArrow(add_up, "place long, value string")
    sums = sums.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38, 0)")).alias("value"))
    flat = [0] * (size + 1) ** 2
    for place, value in sums.collect():  # a row per pair of dimensions
        flat[place] = int(value)
    table = [flat[k * (size + 1) : (k + 1) * (size + 1)] for k in range(size + 1)]
    return table[size][size], table[size][:size], [row[:size] for row in table[:size]]


def _component(matrix: np.ndarray, value: float, earlier: list[np.ndarray]) -> np.ndarray:
    """Unit vector that ``matrix`` scales by ``value``, at right angles to the earlier ones."""
    size = len(matrix)
    vector = np.random.default_rng(len(earlier)).standard_normal(size)
    shifted = matrix - value * np.eye(size)
    for step in range(6):
        for other in earlier:
            vector -= (vector @ other) * other
        vector /= np.linalg.norm(vector)
        if step < 5:
            try:
                vector = np.linalg.solve(shifted, vector)
            except np.linalg.LinAlgError:  # exactly singular: move off the eigenvalue by a rounding error
                shifted -= np.finfo(float).eps * np.abs(matrix).max() * np.eye(size)
                vector = np.linalg.solve(shifted, vector)
    return vector if vector[np.argmax(np.abs(vector))] > 0 else -vector


def fit_whitening(steps: DataFrame, size: int, components: int) -> Whitening:
    """Fit on every row of ``x``; dimensions without spread give no component."""
    n, sums, products = exact_sums(steps, size)
    scatter = [[n * products[i][j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[k][k] for k in range(size))
    roots = list(largest_roots(characteristic_polynomial(scatter), components)) if trace else []
    scale = max((abs(x) for row in scatter for x in row), default=1) or 1
    matrix = np.array([[float(Fraction(x, scale)) for x in row] for row in scatter])
    found: list[np.ndarray] = []
    for root in roots:
        found.append(_component(matrix, float(root / scale), found))
    vectors = np.array(found).reshape(-1, size).T
    values = np.array([float(root / (n * n)) for root in roots])
    weights = vectors / np.sqrt(values)
    covariance = matrix * (scale / max(n, 1) ** 2)
    error = np.abs(weights.T @ covariance @ weights - np.eye(len(roots))).max(initial=0.0)
    return Whitening(n, [s + n * OFFSET for s in sums], weights, [float(r / trace) for r in roots], float(error))


def whiten_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project every vector on the strongest components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that are null or empty or hold a null, a
    number that isn't finite or one beyond 2**24 are left out, and so are those whose length isn't
    the commonest. An entry c counts as floor(64 * c) + 1000000. Each distinct vector is fitted once,
    however often it occurs. Repeated rows and ids each give their own rows; other columns are ignored.

    Returns ``vec_id``, ``component`` (from 1, strongest first), ``n`` (vectors fitted), ``deviation``
    (sum over dimensions of (n * x - sum)**2, null beyond 64 bits), ``whitened``, ``explained`` (share
    of the variance) and ``identity_error`` (largest entry of the whitened covariance less the
    identity). Without vectors, or if all are equal, there are no rows.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", to_steps(F.col("embedding")).alias("x"))
    rows = stored(rows, "vector-steps")
    lengths = rows.groupBy(F.size("x").alias("size")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = commonest["size"] if commonest else 1
    rows = rows.where(F.size("x") == size)
    fit = fit_whitening(rows.select("x").distinct(), size, components)
    mean = np.array([float(Fraction(s, fit.n) - OFFSET) if fit.n else 0.0 for s in fit.sums])
    centre = np.array([s - fit.n * OFFSET for s in fit.sums], dtype=object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = fit.weights.shape[1]
        for batch in batches:
            if not count or not batch.num_rows:
                continue
            x = _matrix(batch.column(1), size)
            largest = fit.n * int(np.abs(x).max()) + max(abs(s) for s in centre)
            exact = np.int64 if size * largest**2 < 1 << 63 else object
            far = ((fit.n * x.astype(exact) - centre.astype(exact)) ** 2).sum(axis=1).tolist()
            deviation = pa.array([d if d < 1 << 63 else None for d in far], pa.int64())
            whitened = (x - mean) @ fit.weights
            each = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), fit.n)),
                    deviation.take(each),
                    pa.array(whitened.ravel()),
                    pa.array(np.tile(fit.explained, len(x))),
                    pa.array(np.full(len(each), fit.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    numbers = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.select("vec_id", "x").mapInArrow(project, f"vec_id {kind}, {numbers}")
