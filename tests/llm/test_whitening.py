"""Whitening against dense eigenvalue solvers."""

from __future__ import annotations

import numpy as np
import pytest

from churnscope.llm import whitening


def spectrum(values: list[float]) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


CASES = {
    "separate": spectrum([2.0**-k for k in range(40)]), "equal": spectrum([9.0] * 5 + [4.0] * 3 + [1.0] * 22), "close": spectrum([1 + k * 1e-13 for k in range(12)]),
    "few directions": spectrum([3.0, 2.0, 1.0] + [0.0] * 17), "diagonal": np.diag([1.0, 5.0, 5.0, 0.0]), "single": np.array([[3.0]]), "none": np.zeros((4, 4)),
    "large": spectrum([1e12 / (k + 1) for k in range(20)]), "small": spectrum([1e-12 / (k + 1) for k in range(20)]),
}


@pytest.mark.parametrize("name", CASES)
def test_components_match_a_dense_solver(name):
    matrix, scale = CASES[name], np.abs(CASES[name]).max() or 1
    values, vectors = whitening.leading_components(matrix, 16)
    want = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(16, (want > 1e-13 * scale * len(matrix)).sum())
    assert np.allclose(values, want[: len(values)], rtol=0, atol=1e-13 * scale * len(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-12 * scale * len(matrix)


def test_counts_are_those_of_the_eigenvalues():
    matrix = CASES["separate"]
    diagonal, squares = whitening.tridiagonal(matrix)
    for shift in np.random.default_rng(4).uniform(0, 1.2, 50):
        assert whitening.eigenvalues_above(shift, diagonal, squares, 1e-300) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_copies_weigh_nothing_and_odd_vectors_go(spark):
    made = np.random.default_rng(1).normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1]
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(made)]
    rows += [(1000 + i, rows[7][1], "x") for i in range(500)]
    rows += [(i, [float(k), 1.0], "x") for i, k in ((2000, 1), (2001, 3))] + [(2002, [7.0] * 3, "x")]
    odd = [(2999, [], "x"), (3000, None, "x"), (3001, [float("nan")] + [1.0] * 5, "x"), (3002, [None] * 6, "x"), (3003, [float("inf")] * 6, "x"), (3004, [1e300] * 6, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, n string")
    got = {r.vec_id: r.white for r in whitening.whiten(table).select("vec_id", "white").collect()}
    assert got.keys() == {r[0] for r in rows}
    grid = np.floor(made * 64).astype(int) + 1_000_000
    white = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(6), atol=1e-9) and np.allclose(white.mean(0), 0, atol=1e-9)
    assert {got[i].n for i in range(300)} == {300} and got[1003] == got[7]
    assert [got[i].deviation for i in range(300)] == ((300 * grid - grid.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(got[0].explained, np.linalg.eigvalsh(np.cov(grid.T, bias=True))[::-1] / np.trace(np.cov(grid.T, bias=True)))
    assert [abs(got[i].whitened[0]) for i in (2000, 2001)] == [pytest.approx(1)] * 2 and len(got[2000].whitened) == 1
    assert not got[2002].whitened
    assert whitening.whiten(table.where("false")).count() == 0


def test_report_has_a_row_per_component(spark, sf0001):
    rows = whitening.whitening_report(spark, sf0001).collect()
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    assert len({r.vec_id for r in rows}) == vectors and {r.component for r in rows} == set(range(1, 17))
    assert max(r.identity_error for r in rows) < 1e-4 and 0 < sum(r.explained for r in rows) <= vectors
