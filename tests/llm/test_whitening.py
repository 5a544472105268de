"""Whitened vectors against NumPy's eigenvectors, and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from astrolake.llm import whitening

SCHEMA = "id long, v array<double>, component string"


def rows_of(matrix):
    return [(i, [float(c) for c in row], "other") for i, row in enumerate(matrix)]


def test_factor_and_components_match_the_eigenvectors():
    rng = np.random.default_rng(5)
    data = rng.normal(size=(200, 9)) * np.array([9, 5, 3, 2, 1, 1e-3, 1e-6, 0, 1])
    data[:, 7] = data[:, 0] - data[:, 1]
    scatter = np.cov(data.T, bias=True)
    factor = whitening.pivoted_cholesky(scatter)
    assert factor.shape[1] <= 9 and np.allclose(factor @ factor.T, scatter, rtol=0, atol=1e-13)
    values, directions = whitening.jacobi_components(factor)
    expected, vectors = np.linalg.eigh(scatter)
    assert np.allclose(values[:5], expected[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs((directions[:, :5] * vectors[:, ::-1][:, :5]).sum(axis=0)), 1)
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitened_vectors(spark):
    data = np.random.default_rng(1).normal(size=(60, 5)).round(3) * [4, 3, 2, 1, .5]
    rows = rows_of(data)
    odd = [(100, None, None), (101, [1.0, None, 0.0, 0.0, 0.0], "a"), (102, [float("nan")] * 5, "a"),
           (103, [float("inf")] * 5, "a"), (104, [], "a"), (105, [1.0, 2.0], "a"), rows[0], (106, rows[1][1], "a")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    assert len(got) == 62 * 4 and set(got.n) == {60}

    x = np.floor(256 * data).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    first = got[got.id < 60].drop_duplicates(["id", "component"]).sort_values(["id", "component"])
    whitened = first.whitened.to_numpy().reshape(60, 4)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected)
    deviation = ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert first.deviation.tolist() == np.repeat(deviation, 4).tolist()
    assert np.allclose(first.explained[:4], values[::-1][:4] / values.sum()) and got.identity_error.max() < 1e-9
    assert got[got.id == 106].whitened.tolist() == got[got.id == 1].whitened.tolist()


def test_deviation_beyond_a_long_is_null():
    x = np.array([[2**40, 0], [1, 1]])
    assert whitening._deviations(x, 2, [2**40 + 1, 1]) == [None, None]
    assert whitening._deviations(np.array([[2**32, 0], [3, 1]]), 1, [2**32 - 3, 0])[0] == 9


@pytest.mark.parametrize("rows", [[], [(1, None, "a")], rows_of([[1, 2]] * 3)], ids=["no rows", "no vector", "equal"])
def test_without_variance_there_is_no_component(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
