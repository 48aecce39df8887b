"""Whitening against numpy on small vectors, odd rows included."""

import math

import numpy as np
import pytest

from ledgerlens.llm.eigen import leading_eigenpairs
from ledgerlens.llm.whitening import whiten

SCHEMA = "id long, v array<float>, key string, n int"


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("spread", ["apart", "equal", "low rank"])
def test_eigenpairs_are_exact_and_orthogonal(size, spread):
    rng = np.random.default_rng(size)
    basis, _ = np.linalg.qr(rng.normal(size=(size, size)))
    values = {"apart": np.arange(size) + 1.0, "equal": np.repeat([2.0, 1.0], size)[:size], "low rank": np.arange(size) % 3.0}[spread]
    matrix = basis @ np.diag(values) @ basis.T
    found, vectors = leading_eigenpairs(matrix, size)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(size), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def brute_force(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Eigenvalues, projections, shares of the variance and exact deviations."""
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array(x, float) - np.array([s / n for s in sums])
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    return values, centred @ basis, values / values.sum(), deviations


def test_vectors_are_whitened_on_their_components(spark):
    rng = np.random.default_rng(1)
    good = [[float(np.float32(c)) for c in v] for v in rng.normal(size=(60, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]]
    good += [good[0]] * 25  # a vector that many rows share
    bad = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    rows = [(i, v, "k", 1) for i, v in enumerate(good + bad)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), "id", "v", 4).toPandas()
    values, projected, shares, deviations = brute_force(good)
    assert len(got) == 4 * len(good) and set(got["n"]) == {len(good)}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-12
    table = got.pivot(index="id", columns="component", values="whitened").sort_index().to_numpy()
    for i in range(4):
        want = projected[:, i] / np.sqrt(values[i])
        assert np.allclose(table[:, i], want, atol=1e-9) or np.allclose(table[:, i], -want, atol=1e-9)
    assert np.allclose(got.drop_duplicates("component").sort_values("component")["explained"], shares[:4], rtol=1e-12)
    assert got.drop_duplicates("id").sort_values("id")["deviation"].tolist() == deviations


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0)] * 3, SCHEMA)
    assert whiten(same, "id", "v").count() == 0
    assert whiten(same.limit(0), "id", "v").schema.simpleString() == whiten(same, "id", "v").schema.simpleString()
    flat = spark.createDataFrame([(i, [float(i), 2.0, -float(i)], "", 0) for i in range(5)], SCHEMA)
    assert {r["component"] for r in whiten(flat, "id", "v").collect()} == {1}


def test_very_large_entries_stay_exact(spark):
    good = [[1e12, 0.0], [-1e12, 1.0], [0.5, 2.0], [3.0, 1e9]]
    rows = [(i, v, "", 0) for i, v in enumerate(good)]
    got = whiten(spark.createDataFrame(rows, "id long, v array<double>, key string, n int"), "id", "v").toPandas()
    values, _, shares, deviations = brute_force(good)
    assert [None if d != d else int(d) for d in got.drop_duplicates("id").sort_values("id")["deviation"]] == [
        d if d < 2**63 else None for d in deviations
    ]
    assert np.allclose(got.drop_duplicates("component").sort_values("component")["explained"], shares, rtol=1e-9)
