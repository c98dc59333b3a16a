"""Whitened vectors against the eigenvectors of an exactly summed covariance matrix."""

from __future__ import annotations


import numpy as np
import pytest

from graphsets.llm import queries, whitening

VECTORS = "vec_id long, embedding array<float>, key string"


def table(spark, folder, rows):
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{folder}/embeddings.parquet")
    return queries.whitened_embeddings(spark, str(folder)).collect()


def test_query_equals_eigenvectors_of_the_covariance(spark, tmp_path):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) * 0.1).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(7, good[7].tolist(), None)]
    bad = [None, [], [None] + [0.5] * 11, [float("nan")] * 12, [float("inf")] * 12, [0.5] * 3]
    got = table(spark, tmp_path, rows + [(1000 + i, v, "x") for i, v in enumerate(bad)])
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in r[1]] for r in rows])
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    by_row = {}
    for r in got:
        by_row.setdefault((r.vec_id, r.component), []).append(r)
    for (vec, k), same in by_row.items():
        assert len(same) == 1 + (vec == 7)
        assert same[0].deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[vec], total))
        expected = float((x[vec] - total / n) @ vectors[:, -k]) / values[-k] ** 0.5
        assert abs(abs(same[0].whitened) - abs(expected)) < 1e-7
        assert abs(same[0].explained - values[-k] / values.sum()) < 1e-9
    assert got[0].identity_error < 1e-9


def test_few_vectors_have_few_directions(spark, tmp_path):
    got = table(spark, tmp_path / "line", [(i, [0.1 * i, 0.2 * i, 0.0], "") for i in range(4)])
    assert {r.component for r in got} <= {1, 2} and len(got) >= 4
    assert table(spark, tmp_path / "equal", [(i, [0.3, 0.1], "") for i in range(5)]) == []
    assert table(spark, tmp_path / "none", []) == []


MATRICES = {
    "plain": lambda d: d.normal(size=(90, 30)),
    "graded": lambda d: np.diag(10.0 ** -np.arange(0, 7)),
    "equal values": lambda d: np.kron(np.eye(4), d.normal(size=(9, 5))),
    "identity": lambda d: np.eye(9),
    "few rows": lambda d: d.normal(size=(3, 12)),
    "repeated columns": lambda d: np.repeat(d.normal(size=(50, 6)), 2, axis=1),
}


@pytest.mark.parametrize("name", MATRICES)
def test_solver_finds_singular_values_and_vectors(name):
    m = MATRICES[name](np.random.default_rng(5))
    r = np.linalg.qr(np.vstack([m, np.zeros((m.shape[1],) * 2)]), "r")
    squares, v = whitening._components(r, 20)
    exact = np.linalg.svd(m, compute_uv=False) ** 2
    assert np.allclose(squares, exact[:len(squares)], rtol=1e-12, atol=1e-14 * exact[0]) and len(squares) == min(20, np.linalg.matrix_rank(m))
    assert np.allclose(v.T @ v, np.eye(len(squares)), atol=1e-11)
    assert np.allclose(m.T @ (m @ v), v * squares, atol=1e-12 * exact[0])


def test_small_values_keep_their_digits():
    # B is graded: its product is known exactly, and so is the small value.
    a, b = np.array([1.0, 1e-6]), np.array([1.0])
    product = float(a[0] * a[1]) ** 2
    large, small = whitening.singular_squares(a, b)
    assert abs(large * small / product - 1) < 1e-14
