"""Whitened coordinates against a dense eigensolver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm import whitening

VECTORS = "vec_id bigint, embedding array<float>, component int"  # one column clashes with the result


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 2, 1], [3] * 7 + [1, 1, 0], [1e8, 5, 1, 1e-3, 1e-3], [2], [400, 130, *np.linspace(69, 50, 60)]])
def test_eigenpairs(values):
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = axes * np.array(values, float) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, 16)
    want = sorted((v for v in values if v > 0), reverse=True)[:16]
    assert np.allclose(found, want, rtol=1e-4, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-9)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)


def test_inertia_counts_eigenvalues():
    matrix = np.random.default_rng(2).standard_normal((30, 30))
    matrix += matrix.T
    inertia = whitening.Inertia(matrix)
    assert [inertia.above(s) for s in range(-9, 10)] == [int((np.linalg.eigvalsh(matrix) > s).sum()) for s in range(-9, 10)]


def test_vectors_are_whitened(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((60, 5)) * [3, 2, 1, 0.5, 0.2]).astype(np.float32)
    good = np.vstack([good, good[:10]])  # vectors that occur twice count once
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(good)] + [(100 + i, v, 0) for i, v in enumerate(odd)] + [(None, good[0].tolist(), 0)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=3).orderBy("vec_id", "component").toPandas()

    x = np.floor(64 * good.astype(float)) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = found[found.vec_id.notna()].whitened.to_numpy().reshape(-1, 3)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(got * np.sign(got[0] * want[0]), want, atol=1e-9)  # one sign for all rows
    assert np.allclose(found.explained.unique(), values[::-1][:3] / values.sum())
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    assert len(found) == 3 * 71 and set(found.n) == {len(fit)}
    exact = [sum(int(d) ** 2 for d in len(fit) * row - fit.sum(axis=0)) for row in x]
    assert found[found.vec_id.notna()].deviation.tolist()[::3] == exact


def test_nothing_to_whiten(spark):
    same = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]
    for rows in ([], [(1, None, 0)], same):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
