"""Whitening against the eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from yieldcast.llm.whitening import fit_whitening, is_finite, of_one_length, whiten, whitened_error


def vectors(spark, x):
    return spark.createDataFrame([(i, [int(v) for v in row]) for i, row in enumerate(x)], "vec_id long, x array<long>").repartition(3).cache()


@pytest.mark.parametrize("case", ["spread", "equal", "flat"])
def test_components_equal_eigenvectors(spark, case):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 12)) * np.linspace(300, 20, 12)
    if case == "flat":  # only three directions with any spread
        x = x[:, :3] @ rng.standard_normal((3, 12))
        x[:, 5] = 0
    x = np.floor(x) + 100_000
    if case == "equal":  # every direction has the same deviation
        x = np.vstack([np.eye(12), -np.eye(12)]) * 500 + 100_000
    rows = vectors(spark, x)
    model = fit_whitening(rows, "x", 8)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    # small eigenvalues come out exactly only from the vectors, not from their covariance
    exact = np.linalg.svd(centred, compute_uv=False) ** 2 / len(x)
    assert model.deviations**2 == pytest.approx(exact[:8], rel=1e-9)
    assert model.variance == pytest.approx(np.trace(centred.T @ centred) / len(x))
    assert whitened_error(rows, "x", model) < 1e-8
    got = {r.vec_id: r.whitened for r in whiten(rows, "vec_id", "x", model).collect()}
    found = np.array([got[i] for i in range(len(x))])
    assert found == pytest.approx(model.apply(x))
    if case == "spread":
        assert np.abs(found) == pytest.approx(np.abs(centred @ directions[:, :8] / np.sqrt(values[:8])), abs=1e-8)


def test_directions_without_spread_have_no_component(spark):
    x = np.full((20, 5), 7)
    x[:, 2] = np.arange(20)
    rows = vectors(spark, x)
    model = fit_whitening(rows, "x", 8)
    assert np.abs(model.components) == pytest.approx(np.array([[0], [0], [1], [0], [0]]))
    assert len(whiten(rows, "vec_id", "x", model).first().whitened) == 1
    same = vectors(spark, np.full((4, 3), 9))
    assert len(fit_whitening(same, "x", 8).deviations) == 0


def test_odd_vectors_and_no_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, []), (6, [1.0]), (7, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, x array<double>")
    assert sorted(r.vec_id for r in of_one_length(table.where(is_finite("x")), "x").collect()) == [0, 7]
    assert fit_whitening(vectors(spark, np.zeros((0, 3))), "x", 8).count == 0
