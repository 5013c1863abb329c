"""Whitened embeddings against a full eigenvalue decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from keyedflow.llm import whitening

SHAPE = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("size", [1, 2, 7, 40])
@pytest.mark.parametrize("case", ["spread", "equal", "close", "flat"])
def test_leading_eigenpairs_and_their_numbers(size, case):
    chance = np.random.default_rng(size)
    turn = np.linalg.qr(chance.normal(size=(size, size)))[0]
    values = np.sort(chance.uniform(1, 100, size))[::-1]
    if case == "equal":
        values[:3] = values[0]
    if case == "close":
        values[1:2] = values[0] * (1 - 1e-10)
    if case == "flat":
        values[1:] = 0
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for shift in (0.5, 20.0, 70.0):
        assert whitening.count_below(matrix, shift) == (np.linalg.eigvalsh(matrix) < shift).sum()
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert len(found) == min(4, 1 if case == "flat" else size)
    assert np.allclose(found, np.sort(values)[::-1][:len(found)], rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-10)


def test_rows_equal_a_full_decomposition(spark):
    chance = np.random.default_rng(1)
    entries = chance.normal(size=(400, 6)) * [3, 2.5, 2, 1, 0.5, 0.1]
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(entries.astype(np.float32))]
    rows += [(1000 + i, rows[0][1], "x") for i in range(300)]  # repeated vectors count once
    rows += [(2000, rows[1][1][:4], None), (2001, [], None), (2002, [-0.0] * 6, None)]
    broken = [(3000, None, "x"), (3001, [1.0, None], "x"), (3002, [math.nan], "x"), (3003, [math.inf], "x")]
    found = whitening.whitened(spark.createDataFrame(rows + broken, SHAPE).repartition(5)).toPandas()
    x = {i: np.floor(256 * np.array(v + [0.0] * (6 - len(v)))).astype(int) for i, v, _ in rows}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(rows) and set(found["vec_id"]) == set(x)
    assert (found["n"] == n).all() and found["identity_error"].nunique() == 1
    assert found["identity_error"].max() < 1e-9
    for number, part in found.groupby("component"):
        value, vector = values[-number], vectors[:, -number]
        want = np.array([(x[i] - sums / n) @ vector for i in part["vec_id"]]) / math.sqrt(value)
        sign = np.sign(want @ part["whitened"])
        assert np.allclose(part["whitened"] * sign, want, atol=1e-9)
        assert np.allclose(part["explained"], value / np.trace(covariance), rtol=1e-9)
        assert [int(d) for d in part["deviation"]] == [
            sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True)) for i in part["vec_id"]]


def test_tables_without_spread_have_no_components(spark):
    for rows in ([], [(1, None, "x")], [(1, [0.5, 1.0], "x")] * 9, [(1, [], "x")]):
        assert whitening.whitened(spark.createDataFrame(rows, SHAPE)).count() == 0


def test_a_deviation_too_large_for_a_long_is_null(spark):
    rows = [(1, [1e7], "x"), (2, [-1e7], "x"), (3, [0.0], "x")]
    found = {r.vec_id: r.deviation for r in whitening.whitened(spark.createDataFrame(rows, SHAPE)).collect()}
    assert found == {1: None, 2: None, 3: 0}
