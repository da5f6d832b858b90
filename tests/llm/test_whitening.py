"""Whitened vectors against exact sums and the eigenvectors of the covariance matrix."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from eventide.llm.whitening import principal_directions, whiten

NAN, INF = math.nan, math.inf


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 0.5, "x") for i, v in rows], "vec_id long, embedding array<float>, whitened double, place string")


def _check(rows, got, most=32):
    """Compare with the covariance matrix of the whole numbers that the vectors become."""
    x = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(most, int((values > 1e-9 * values[0]).sum()))
    assert len(got) == n * k
    deviation = {i: int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))) for (i, _), row in zip(rows, x)}
    found = {(r.vec_id, r.component): r for r in got}
    for c in range(k):
        want = centred @ vectors[:, c] / np.sqrt(values[c])
        have = np.array([found[i, c + 1].whitened for i, _ in rows])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-6
    for r in got:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    spread = rng.standard_normal((6, 6)) * [5, 3, 2, 1, 0.5, 0.2]
    rows = [(i, v) for i, v in enumerate((rng.standard_normal((300, 6)) @ spread).astype(np.float32).tolist())]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [NAN] * 6), (903, [0.0, -INF, 0.0, 0.0, 0.0, 0.0]), (904, []), (905, [1.0] * 5), (906, [1e30] * 6)]
    _check(rows, whiten(_table(spark, rows + odd)).collect())
    _check(rows, whiten(_table(spark, rows + odd), most=2).collect(), most=2)


def test_tables_without_variance(spark):
    assert whiten(_table(spark, [])).count() == 0
    assert whiten(_table(spark, [(1, None)])).count() == 0
    assert whiten(_table(spark, [(i, [1.0, 2.0]) for i in range(5)])).count() == 0
    line = [(i, [1.0, float(i), 2.0]) for i in range(50)] + [(None, [1.0, 7.0, 2.0])]
    assert {r.component for r in whiten(_table(spark, line)).collect()} == {1}


@pytest.mark.parametrize("kind", ["random", "graded", "flat", "turned", "clustered", "few", "single"])
def test_directions(kind):
    rng = np.random.default_rng(5)
    cube = np.array(list(product([-1.0, 1.0], repeat=8)))
    turn = lambda n: np.linalg.qr(rng.standard_normal((n, n)))[0]
    x = {"random": lambda: rng.standard_normal((300, 40)), "graded": lambda: rng.standard_normal((300, 40)) * np.logspace(0, -8, 40),
         "flat": lambda: cube, "turned": lambda: cube @ turn(8), "few": lambda: rng.standard_normal((5, 40)), "single": lambda: rng.standard_normal((9, 1)),
         "clustered": lambda: np.linalg.qr(rng.standard_normal((400, 40)))[0] @ np.diag(np.repeat([3.0, 2, 1, 0.5], 10) + 1e-9 * rng.standard_normal(40)) @ turn(40)}[kind]()
    r = np.linalg.qr(x, mode="r")
    values, vectors = principal_directions(np.vstack([r, np.zeros((x.shape[1] - len(r), x.shape[1]))]), 32)
    want = np.linalg.svd(x, compute_uv=False)[: len(values)] ** 2
    assert len(values) == min(32, *x.shape)
    assert np.abs(values / want - 1).max() < 1e-7 if kind == "graded" else np.abs(values / want - 1).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(x.T @ (x @ vectors) - vectors * values).max() < 1e-13 * len(x) * values[0]
