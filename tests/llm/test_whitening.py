"""Whitened vectors, and the exact arithmetic behind them."""

import math

import numpy as np
import pytest

from starmart.llm import whitening

ROWS = [(n, [math.sin(n * k + k) * k for k in range(1, 7)]) for n in range(80)]
ODD = [(100, ROWS[3][1]), (100, ROWS[3][1]), (201, None), (202, [1.0, None]), (203, [float("nan")] * 6), (204, [float("inf")] * 6), (205, []), (206, [2.0, 1.0]), (None, [1.0])]
SCHEMA = "vec_id bigint, embedding array<double>, n string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)


def test_whitened_vectors(spark):
    got = whitening.whiten(frame(spark, ROWS + ODD), components=4).collect()
    usable = [(i, [math.floor(64 * c) for c in v] + [0] * (6 - len(v))) for i, v in ROWS + ODD
              if i is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)]
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, k) for i, _ in usable for k in range(1, 5))
    distinct = np.unique([v for _, v in usable], axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    texts = dict(usable)
    for r in got:
        row = np.array(texts[r.vec_id])
        assert (r.n, r.deviation) == (n, ((n * row - total) ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs((row - total / n) @ vectors[:, -r.component]) / math.sqrt(values[-r.component]), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9


def test_vectors_that_do_not_vary_have_no_components(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, ROWS[:1] * 3)).count() == 0
    assert whitening.whiten(frame(spark, [(1, []), (2, None)])).count() == 0
    assert {r.component for r in whitening.whiten(frame(spark, ROWS[:3])).collect()} == {1, 2}


@pytest.mark.parametrize("size", [1, 1 << 20, 1 << 40])
def test_moments_are_exact(spark, size):
    rows = [[(k * n * 7919 + n) % size - size // 2 for k in range(3)] for n in range(50)]
    got = whitening.exact_moments(spark.createDataFrame([(r,) for r in rows], "vector array<bigint>"), 3)
    assert got.tolist() == [[sum(r[i] * r[j] for r in ([*x, 1] for x in rows)) for j in range(4)] for i in range(4)]


@pytest.mark.parametrize("eigenvalues", [[9, 4, 4, 1, 0], [7, 7, 7], [5], [10 ** 15, 10 ** 15 - 1, 1]])
def test_polynomial_roots_and_vectors(spark, eigenvalues):
    matrix = np.diag(np.array(eigenvalues, object))
    if len(eigenvalues) == 5:  # the same eigenvalues in a full matrix, times 25 to stay whole
        turn = 5 * np.eye(5, dtype=int) - 2 * np.ones((5, 5), int)
        matrix, eigenvalues = turn.astype(object) @ matrix @ turn.astype(object), [25 * e for e in eigenvalues]
    polynomial = [1]
    for e in eigenvalues:
        polynomial = [a - e * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    assert whitening.characteristic_polynomial(spark, matrix) == polynomial
    roots = whitening.largest_roots(polynomial, 4)
    assert [r / (1 << whitening.ROOT_BITS) for r in roots] == [e for e in eigenvalues if e][:4]
    found = whitening.eigenvectors(matrix, roots)
    assert np.allclose(found.T @ found, np.eye(len(roots)), atol=1e-14)
    assert np.allclose(matrix.astype(float) @ found, found * np.array(eigenvalues[:len(roots)], float), rtol=1e-12, atol=1e-9)
