"""Whitened embeddings against a dense eigendecomposition."""

import math

import numpy as np
import pytest

from tickwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def dense(x):
    def products(z, earlier):
        u = x @ z
        return x.T @ u, (x @ earlier).T @ u, float(u @ u)

    return products


@pytest.mark.parametrize("values", [[9, 5, 3, 2, 1, 0.5, 0.1, 0], [4, 4, 4, 4, 4, 1, 1, 1], [7, 7, 1, 1, 0, 0, 0, 0], [3, 0, 0, 0, 0, 0, 0, 0]])
def test_components_of_equal_and_missing_values(values):
    random = np.random.default_rng(2)
    rows, _ = np.linalg.qr(random.normal(size=(40, 8)))
    turned, _ = np.linalg.qr(random.normal(size=(8, 8)))
    x = rows * values @ turned.T
    squares, vectors = whitening.leading_components(dense(x), 8, float((x**2).sum()), 4)
    assert np.allclose(squares, np.sort(np.square(values))[::-1][:4], atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert np.allclose(x.T @ (x @ vectors), vectors * squares, atol=1e-10)


def test_whitening_equals_dense_algebra(spark):
    random = np.random.default_rng(3)
    plain = (random.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype("float32")
    table = [[float(c) for c in v] for v in plain]
    odd = [None, [], [1.0] * 5, [None, *table[0][1:]], [math.nan, *table[0][1:]], [math.inf, *table[0][1:]]]
    rows = [*table, *table[:50], [-0.0] * 6, *odd]
    found = whitening.whiten(spark.createDataFrame([(i, v, None, 1) for i, v in enumerate(rows)], SCHEMA)).toPandas()
    assert sorted(set(found.vec_id)) == list(range(351)) and len(found) == 4 * 351

    x = np.floor(256 * np.array(rows[:351])).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert set(found.n) == {n} and found.identity_error.max() < 1e-10
    for component, own in found.groupby("component"):
        own = own.sort_values("vec_id")
        assert own.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        white = (x - sums / n) @ vectors[:, -component] / math.sqrt(values[-component])
        assert np.allclose(own.whitened * np.sign(own.whitened.iloc[0] * white[0]), white, atol=1e-9)
        assert np.allclose(own.explained, values[-component] / values.sum())


def test_too_few_vectors(spark):
    for rows in [], [(1, None, None, 1)], [(1, [1.0, 2.0], None, 1), (2, [1.0, 2.0], None, 1)]:
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    two = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], None, 1), (2, [3.0, 2.0], None, 1)], SCHEMA)).collect()
    assert [(r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in two] == [(1, 1.0, 1.0)] * 2
