"""Whitening against numpy in double precision, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm import whitening


def matrix_with(values: list[float], seed: int = 4) -> tuple[np.ndarray, np.ndarray]:
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        q = q @ (3 * np.eye(len(values)) - q.T @ q) / 2
    return (q * np.array(values, np.longdouble)) @ q.T, q


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 3.0, 1.0], [7.0, 7.0 - 1e-9, 7.0 - 2e-9, 2.0, 1e-6], [5.0, 5.0, 5.0, 1.0], [4.0, 1.0, 0.0, 0.0], list(np.linspace(1, 1.0001, 40)), [0.0, 0.0], [3.0],
])
def test_eigenvectors_are_right_to_double_precision(values):
    a, _ = matrix_with(values)
    found, x = whitening.eigenvectors(a)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * max(values[0], 1)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-14
    assert np.abs(a @ x - x * found).max() < 1e-14 * max(values[0], 1)


def test_vectors_of_close_eigenvalues_are_parted():
    values = [7.0, 7.0 - 1e-9, 2.0, 1.0]
    a, q = matrix_with(values)
    x = whitening.eigenvectors(a)[1]
    assert np.abs(np.abs(q.T @ x) - np.eye(4)).max() < 1e-8  # the parted pair is as sure as the gap allows
    assert np.abs(np.abs(q.T @ x) - np.eye(4))[2:].max() < 1e-15


def test_result_has_unit_covariance(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) * 64).astype(np.int64) + 1_000_000
    x[:, 5] = 3  # no variance
    rows = [(k, v.tolist(), "extra") for k, v in enumerate(x)] + [(900, [1, 2], "short"), (901, [], "empty"), (902, None, "null")]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>, n string").repartition(7)
    got = {r.id: r for r in whitening.whitened(vectors, 8).collect()}
    assert set(got) == set(range(500))
    out = np.array([got[k].whitened for k in range(500)])
    assert out.shape == (500, 5)
    assert np.abs(np.cov(out.T, bias=True) - np.eye(5)).max() < 1e-12 and got[0].identity_error < 1e-12
    values = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1][:5]
    assert got[0].explained == pytest.approx(list(values / x.var(0).sum()))
    total = x.sum(0)
    assert all(int(got[k].deviation) == int(((500 * x[k] - total) ** 2).sum()) for k in range(500))


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [3, 4]), (1, [3, 4])], "id long, vector array<long>")
    assert [(r.deviation, r.whitened) for r in whitening.whitened(table).collect()] == [(0, []), (0, [])]
    assert whitening.whitened(table.where("false")).count() == 0


def test_large_numbers_stay_exact(spark):
    table = spark.createDataFrame([(1, [2**40, 0]), (2, [0, 5]), (3, [1, 2**35])], "id long, vector array<long>")
    got = {r.id: int(r.deviation) for r in whitening.whitened(table).collect()}
    assert got[1] == (3 * 2**40 - 2**40 - 1) ** 2 + (0 - 5 - 2**35) ** 2
