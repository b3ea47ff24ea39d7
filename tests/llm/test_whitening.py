"""Whitening against a plain eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuelake.llm import queries
from venuelake.llm.polynomial import characteristic_polynomial, largest_roots
from venuelake.llm.whitening import whiten_vectors


def plain_whitening(vectors, components):
    """n, deviation per vector, whitened values up to their sign, and shares of the variance."""
    x = np.floor(64 * np.array(vectors, dtype=float)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:components], basis[:, ::-1][:, :components]
    far = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    return n, far, (x - sums / n) @ basis / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def check(rows, ids, vectors, components):
    n, far, whitened, explained = plain_whitening(vectors, components)
    found = {}
    for r in rows:
        assert r["n"] == n and r["identity_error"] < 1e-8
        found.setdefault(r["vec_id"], {})[r["component"]] = r
    assert sorted(found) == sorted(ids)
    got = np.array([[found[i][k + 1]["whitened"] for k in range(components)] for i in ids])
    signs = np.sign((got * whitened).sum(axis=0))
    np.testing.assert_allclose(got * signs, whitened, atol=1e-6)
    assert [found[i][1]["deviation"] for i in ids] == [d if d < 1 << 63 else None for d in far]
    np.testing.assert_allclose([found[ids[0]][k + 1]["explained"] for k in range(components)], explained, rtol=1e-9)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_given_vectors_match_a_plain_decomposition(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    given = {
        r["vec_id"]: r["embedding"]
        for r in queries.read(spark, data_dir, "embeddings").collect()
        if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])
    }
    rows = queries.whitened_vectors(spark, data_dir).collect()
    assert len(rows) == 16 * len(given)
    check(rows, list(given), list(given.values()), 16)


def test_odd_vectors(spark):
    """Rows made up for the test: repeated, too short, null, not finite, huge."""
    pick = np.random.default_rng(2)
    good = pick.normal(size=(50, 4)) * [1, 5, 0, 30]
    rows = [(k, v.tolist()) for k, v in enumerate(good)]
    bad = [None, [], [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1e300, 0.0, 0.0, 0.0], [1.0]]
    docs = spark.createDataFrame(rows + rows[:9] + [(None, v) for v in bad], "vec_id long, embedding array<double>")
    found = whiten_vectors(docs.withColumns({"x": F.lit(1), "n": F.lit(2)}).repartition(4)).collect()
    assert len(found) == 59 * 3  # the third dimension never varies
    check(found, list(range(50)), good, 3)


def test_nothing_to_fit(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten_vectors(spark.createDataFrame(rows, schema)).collect() == []


def test_large_entries_stay_exact(spark):
    big = [(1, [float(1 << 24), 0.0]), (2, [-float(1 << 24), 1.0]), (3, [0.5, 7.0])]
    found = whiten_vectors(spark.createDataFrame(big, "vec_id long, embedding array<double>")).collect()
    check(found, [1, 2, 3], [v for _, v in big], 2)


def test_equal_eigenvalues_are_found_as_often_as_they_occur():
    assert [float(x) for x in largest_roots(characteristic_polynomial([[2, 0, 0], [0, 2, 0], [0, 0, 5]]), 3)] == [5, 2, 2]
    assert characteristic_polynomial([[0, 0], [0, 0]]) == [0, 0, 1]
    pick = np.random.default_rng(5).integers(-9, 9, (8, 8))
    matrix = (pick + pick.T).tolist()
    expected = np.poly(np.array(matrix, dtype=float))[::-1]
    np.testing.assert_allclose([float(c) for c in characteristic_polynomial(matrix)], expected, rtol=1e-6, atol=1e-3)
