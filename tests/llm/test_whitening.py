"""Spectral divide-and-conquer against a dense eigensolver, and whitening against plain arrays."""

import numpy as np
import pytest

from landfall.llm import whitening

SPECTRA = {
    "random": np.random.default_rng(1).exponential(size=40),
    "falling": 2.0 ** -np.arange(40),
    "low rank": np.r_[np.ones(3), np.zeros(20)],
    "ties": np.r_[3.0, 3, 2, 2, np.ones(9)],
    "at the mean": np.array([3.0, 2, 1, 1, 1, 1, 0, -1]),
    "none": np.zeros(6),
    "single": np.ones(1),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_components_are_eigenvectors(name):
    values = SPECTRA[name]
    turned = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.principal_components(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(whitening.principal_components(matrix, 2)[0], found[:2], atol=1e-13)


def test_whitened_rows_equal_plain_arrays(spark):
    drawn = np.random.default_rng(3)
    good = (drawn.normal(size=(300, 8)) * [9, 7, 5, 3, 1, 1, 1, 1]).astype(np.float32)
    good[200:] = good[0]  # a third of all rows are copies
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows = [(number, vector.tolist(), "kept") for number, vector in enumerate(good)] + [(900, vector, "odd") for vector in odd]
    frame = spark.createDataFrame(rows, "whole long, vector array<float>, white string").repartition(6)
    found = sorted(whitening.whiten(frame, "vector").collect(), key=lambda row: row.whole)
    assert [row.whole for row in found] == list(range(300)) and {row.white for row in found} == {"kept"}

    whole = np.floor(256 * good.astype(float)).astype(int)
    fitted = np.unique(whole, axis=0)
    total = fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (whole - total / len(fitted)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert [row.white_.deviation for row in found] == ((len(fitted) * whole - total) ** 2).sum(axis=1).tolist()
    assert {row.white_.n for row in found} == {len(fitted)}
    assert np.allclose(np.abs([[part.whitened for part in row.white_.components] for row in found]), np.abs(expected))
    assert np.allclose([part.explained for part in found[0].white_.components], values[:-5:-1] / values.sum())
    assert found[0].white_.identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    flat = spark.createDataFrame([(number, [1.0, float(number), 2.0]) for number in range(5)], "id long, vector array<double>")
    parts = whitening.whiten(flat, "vector").first().white.components
    assert [part.component for part in parts] == [1, 2, 3]
    assert parts[0].explained == 1 and parts[0].whitened is not None and parts[1].whitened is None and parts[2].explained == 0
    assert whitening.whiten(flat.where("id = 0"), "vector").first().white.components[0].whitened is None
    assert whitening.whiten(flat.where("id < 0"), "vector").count() == 0


def test_a_deviation_beyond_a_long_is_null():
    fitted = whitening.Whitening(10**6, [0, 0], np.eye(2), np.ones(2), np.ones(2), 0.0)
    assert fitted.deviations(np.array([[3, 4], [2**40, 0]])) == [25 * 10**12, None]
