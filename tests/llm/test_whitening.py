"""Whitening, compared with plain exact arithmetic on vectors made up for the tests."""

import math

import numpy as np
import pytest

from patrolstat.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n string"


@pytest.mark.parametrize("size", [1, 3, 40])
def test_eigenvectors_of_close_eigenvalues(size):
    turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    for values in ([1.0] * size, [1 + 1e-9 * k for k in range(size)], [10.0**-k for k in range(size)], [3.0 + (k % 2) for k in range(size)], [0.0] * size):
        matrix = (turn * np.array(values)) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, x = whitening.eigenvectors(matrix)
        assert np.abs(matrix @ x - x * found).max() < 1e-17 + 1e-17 * max(values)
        assert np.abs(x.T @ x - np.eye(size)).max() < 1e-11
        assert (np.diff(found) <= 1e-16).all()


def test_components_are_uncorrelated_and_exact(spark):
    draw = np.random.default_rng(3)
    rows = np.floor(draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) * 20).astype(int) + 10**9
    rows[200:260] = rows[7]
    table = [(k, [int(c) for c in row], "x") for k, row in enumerate(rows)]
    odd = [(901, None, None), (902, [1, 2], None), (903, [], None), (904, [1, None, 3, 4, 5, 6], None)]
    got = whitening.whiten(spark.createDataFrame(table + odd, SCHEMA).repartition(5), components=4).toPandas()
    assert sorted(got.columns) == ["component", "deviation", "explained", "identity_error", "n", "vec_id", "whitened"]
    assert len(got) == 4 * len(rows) and set(got.n) == {len(rows)}

    total, n = rows.sum(0), len(rows)
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, total, strict=True)) for row in rows]
    centred = rows - 10**9 - (rows - 10**9).mean(0)
    covariance = centred.T @ centred / n
    values, x = np.linalg.eigh(covariance)
    for k in range(4):
        part = got[got.component == k + 1].sort_values("vec_id")
        assert part.deviation.tolist() == exact
        want = centred @ x[:, -1 - k] / math.sqrt(values[-1 - k])
        sign = np.sign(want @ part.whitened)
        assert np.abs(part.whitened - sign * want).max() < 1e-9
        assert part.explained.iloc[0] == pytest.approx(values[-1 - k] / np.trace(covariance))
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    error = np.abs(white.T @ white / n - np.outer(white.mean(0), white.mean(0)) - np.eye(4)).max()
    assert got.identity_error.iloc[0] == pytest.approx(error, abs=1e-14) and error < 1e-12


def test_nothing_varies(spark):
    for rows in ([], [(1, None, None)], [(1, [5, 6], None), (2, [5, 6], None)], [(1, [], None)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    # One of two directions varies.
    assert whitening.whiten(spark.createDataFrame([(1, [5, 6], None), (None, [7, 6], None)], SCHEMA)).count() == 2


def test_fixed_point_leaves_out_what_is_no_number(spark):
    rows = [([0.5, -0.26],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), ([None, 1.0],), (None,)]
    got = spark.createDataFrame(rows, "c array<float>").select(whitening.fixed_point("c", 4).alias("x"))
    assert [r.x for r in got.collect()] == [[2, -2], None, None, None, None]
