import math
import random

import numpy as np
import pytest

from touchline.llm.whitening import characteristic_polynomial, components, fit, identity_error, isolated_root, roots_above, whiten


def grid(vector):
    return np.floor(64 * np.array(vector, np.float64)).astype(np.int64)


def determinant(matrix):
    """By Leibniz' expansion along the first row."""
    if not matrix:
        return 1
    return sum((-1) ** k * x * determinant([row[:k] + row[k + 1 :] for row in matrix[1:]]) for k, x in enumerate(matrix[0]) if x)


@pytest.mark.parametrize("size", [1, 2, 5])
def test_polynomial_is_the_determinant(spark, size):
    rng = np.random.default_rng(size)
    half = rng.integers(-(10**6), 10**6, (size, size)).astype(object)
    matrix = (half @ half.T).tolist()
    found = characteristic_polynomial(spark, matrix)
    for x in (-3, 0, 1, 10**7):
        shifted = [[(x if i == j else 0) - matrix[i][j] for j in range(size)] for i in range(size)]
        assert sum(a * x**k for k, a in enumerate(found)) == determinant(shifted)


def test_roots_are_counted_with_multiplicity():
    polynomial = [1]
    for root in (0, 3, 3, 3, 8, 20):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0], strict=True)]
    assert [roots_above(polynomial, x) for x in (0, 2, 3, 7, 8, 19, 20)] == [5, 5, 2, 2, 1, 1, 0]
    assert [isolated_root(polynomial, k) for k in (1, 2, 4, 6)] == [(20, 0, 1), (8, 1, 1), (3, 2, 3), (0, 5, 1)]


def test_components_of_equal_and_close_variances(spark):
    matrix = np.diag([7, 7, 7, 0]).tolist()
    own, values = components(spark, matrix, 4)
    assert np.allclose(own.T @ own, np.eye(4)) and [int(v) for v in values] == [7, 7, 7, 0]
    close = [[10**15 + 1, 1, 0], [1, 10**15 + 1, 0], [0, 0, 10**15]]  # variances 10**15 + 2 and twice 10**15
    own, values = components(spark, close, 3)
    assert [int(v) - 10**15 for v in values] == [2, 0, 0]
    assert np.allclose(np.abs(own[:, 0]), [math.sqrt(0.5), math.sqrt(0.5), 0], atol=1e-14)


def test_whitening_matches_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    made = rng.normal(size=(300, 12)) @ np.diag(np.linspace(0.05, 2, 12)) @ rng.normal(size=(12, 12))
    rows = [(k, v.tolist(), "a", 1.0) for k, v in enumerate(made)]
    rows += [rows[0], (900, None, "b", 2.0), (901, [None] * 12, "b", 2.0), (902, [math.nan] + [1.0] * 11, None, None), (903, [math.inf] * 12, None, None), (None, made[5].tolist(), "c", 0.0)]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, `a.b` string, whitened double")
    model = fit(table, 5)
    white = whiten(table, model)
    found = white.collect()
    x = np.array([grid(np.float32(r[1])) for r in rows if r[0] not in (900, 901, 902, 903)])
    assert model.count == len(x) == len(found) == 302
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs(model.components.T @ vectors[:, ::-1][:, :5]), np.eye(5), atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())
    for row in found:
        own = grid(row.embedding)
        assert row.deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(0), strict=True))
        assert np.allclose(row.whitened, (own - x.mean(0)) @ model.components / np.sqrt(model.variances))
    assert identity_error(white) < 1e-9


def test_flat_single_and_missing_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0]), (3, [1.0, 2.0])], kind)
    model = fit(flat)
    assert [r.whitened[1] for r in whiten(flat, model).collect()] == [None] * 3
    assert identity_error(whiten(flat, model)) < 1e-9
    one = spark.createDataFrame([(1, [1.0, 2.0])], kind)
    assert [(r.whitened, r.deviation) for r in whiten(one, fit(one)).collect()] == [([None, None], 0)]
    assert fit(one).explained == [None, None] and identity_error(whiten(one, fit(one))) is None
    none = spark.createDataFrame([(1, None)], kind)
    assert fit(none) is None and whiten(none, None).count() == 0
    with pytest.raises(ValueError, match="one length"):
        fit(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], kind))
