"""Whitening against a plain eigenvalue decomposition of the covariance."""

import numpy as np
import pytest

from sirenscope.llm import queries
from sirenscope.llm.whitening import covariance_error, fit, whiten


def _frame(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in row], "other") for i, row in enumerate(rows)], "vec_id long, embedding array<double>, value string")


def _check(spark, rows, most=8):
    rows = np.asarray(rows, float)
    frame = _frame(spark, rows)
    model = fit(frame, most)
    found = {r.vec_id: r.whitened for r in whiten(frame, model).collect()}
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    values, vectors = values[::-1], vectors.T[::-1]
    number = min(most, int((values > 1e-9 * values[0]).sum()))
    assert len(model.deviations) == number
    assert np.allclose(model.deviations**2, values[:number], rtol=1e-9)
    assert np.allclose(model.explained, values[:number] / values.sum(), rtol=1e-9)
    white = np.array([found[i] for i in range(len(rows))])
    assert np.abs(white.T @ white / len(rows) - np.eye(number)).max() < 1e-9
    assert covariance_error(whiten(frame, model), model) < 1e-9
    return model, white, values, vectors, centred


def test_distinct_deviations_give_the_eigenvectors(spark):
    random = np.random.default_rng(5)
    rows = 100_000 + np.floor(random.standard_normal((400, 12)) * np.linspace(5, 60, 12)) @ np.linalg.qr(random.standard_normal((12, 12)))[0]
    model, white, values, vectors, centred = _check(spark, rows)
    for i in range(8):
        expected = centred @ vectors[i] / np.sqrt(values[i])
        assert min(np.abs(white[:, i] - expected).max(), np.abs(white[:, i] + expected).max()) < 1e-6


@pytest.mark.parametrize("shape", ["equal deviations", "pairs of equal deviations", "few directions", "fewer rows than dimensions"])
def test_other_shapes(spark, shape):
    random = np.random.default_rng(6)
    corners = np.vstack([np.eye(10), -np.eye(10)])
    rows = {
        "equal deviations": corners,
        "pairs of equal deviations": corners * np.repeat([5, 4, 3, 2, 1], 2),
        "few directions": random.standard_normal((50, 3)) @ random.standard_normal((3, 10)),
        "fewer rows than dimensions": random.standard_normal((5, 10)),
    }[shape]
    _check(spark, rows)


def test_odd_rows(spark):
    bad = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0])]
    good = [(6, [1.0, 2.0]), (6, [1.0, 2.0]), (None, [3.0, 1.0]), (7, [2.0])]
    frame = spark.createDataFrame([(*r, 1) for r in bad + good], "vec_id long, embedding array<double>, whitened int")
    model = fit(frame, 8)
    assert model.number == 4 and model.sums.tolist() == [7.0, 5.0]
    assert sorted(str(r.vec_id) for r in whiten(frame, model).collect()) == ["6", "6", "7", "None"]
    for equal in (frame.limit(0), frame.where("vec_id = 6")):
        model = fit(equal, 8)
        assert len(model.deviations) == 0 and covariance_error(whiten(equal, model), model) == 0
        assert all(r.whitened == [] for r in whiten(equal, model).collect())


def test_whole_table(spark, small_dir):
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 1024) + 100_000 for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect() if r.embedding}
    rows = np.array(list(vectors.values()))
    total = rows.sum(axis=0)
    found = queries.whitened_vectors(spark, small_dir).collect()
    assert len(found) == 8 * len(vectors)
    variances = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1]
    for r in found:
        assert r.n == len(rows) and r.identity_error < 1e-9
        assert r.deviation == int(((len(rows) * vectors[r.vec_id] - total) ** 2).sum())
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-9)
