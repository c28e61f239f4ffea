"""Whitening against dense linear algebra."""

import numpy as np
import pytest

from zoneflow.llm import whitening


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, n string")


def test_whitened_vectors_equal_those_of_a_full_eigendecomposition(spark):
    draw = np.random.default_rng(5)
    spread = np.linspace(400, 4, 24)
    vectors = (draw.normal(size=(500, 24)) * spread).astype(np.int64) + 1_000_000
    rows = [(i, v.tolist(), "other") for i, v in enumerate(vectors)]
    # Repeated vectors, however many, count once in the fit.
    repeated = [(1000 + i, vectors[7].tolist(), None) for i in range(300)]
    found = whitening.whiten(table(spark, [*rows, *repeated, (2000, None, None)]).repartition(5)).toPandas()
    n, sums = len(vectors), vectors.sum(axis=0)
    centred = vectors - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    found = found.sort_values(["vec_id", "component"])
    assert len(found) == 800 * 16 and set(found.n) == {n}
    got = found.whitened.to_numpy().reshape(-1, 16)
    expected = centred @ axes / np.sqrt(values)
    signs = np.sign((got[:n] * expected).sum(axis=0))
    np.testing.assert_allclose(got[:n] * signs, expected, atol=1e-9)
    np.testing.assert_allclose(got[n:] * signs, np.repeat(expected[7:8], 300, axis=0), atol=1e-9)
    np.testing.assert_allclose(found.explained[:16], values / (centred**2).sum() * n, rtol=1e-10)
    assert found.deviation[:1].item() == int(((n * vectors[0] - sums) ** 2).sum())
    assert found.identity_error.max() < 1e-10


@pytest.mark.parametrize("width, distinct", [(200, 200), (60, 9), (3, 3)])
def test_leading_eigenpairs_are_exact_with_equal_values_and_low_rank(width, distinct):
    basis, _ = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))
    values = np.repeat([90.0, 70.0, 69.999, 1.0, 0.0], width)[:: 5][:width]
    values[distinct:] = 0
    matrix = basis * values @ basis.T
    found, vectors = whitening.leading_eigenpairs(lambda columns: matrix @ columns, width, min(width, 12))
    np.testing.assert_allclose(found, np.sort(values)[::-1][: len(found)], atol=1e-11)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-10)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [5, 6], None), (2, [5, 6], None)], [(1, [], None)]])
def test_vectors_without_variance_give_no_components(spark, rows):
    found = whitening.whiten(table(spark, rows))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.collect() == []


def test_shorter_vectors_are_padded_and_huge_deviations_are_null(spark):
    found = whitening.whiten(table(spark, [(1, [4, 0], None), (2, [2], None), (None, [0, 1 << 40], None)])).collect()
    assert {(r["vec_id"], r["deviation"] is None) for r in found} == {(1, True), (2, True), (None, True)}
    assert {r["component"] for r in found} == {1}
