"""Whitened vectors against NumPy on small rows."""

from __future__ import annotations

import numpy as np
import pytest

from vitrina.llm import jobs, whitening

ROW = "vec_id long, embedding array<double>, vector string, index string"  # with names that the operator uses itself


def whitened(spark, vectors, components=3):
    rows = [(i, v, "x", None) for i, v in enumerate(vectors)]
    found = whitening.whiten(spark.createDataFrame(rows, ROW).repartition(5), components)
    return found, {r["vec_id"]: r["whitened"] for r in found.rows.collect()}


def test_components_are_uncorrelated_and_follow_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 16)
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 2)
    draw = np.random.default_rng(5)
    plain = draw.standard_normal((150, 20)) @ draw.standard_normal((20, 20)) + 7  # two blocks wide
    odd = [None, [], [1.0] * 19 + [None], [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0]]
    found, values = whitened(spark, [*plain.tolist(), *plain[:40].tolist(), *odd])
    assert sorted(values) == list(range(190)) and found.count == 150  # copies count once
    covariance = np.cov(plain.T, bias=True)
    variances, directions = np.linalg.eigh(covariance)
    wanted = (plain - plain.mean(0)) @ directions[:, :-4:-1] / np.sqrt(variances[:-4:-1])
    got = np.array([values[i] for i in range(150)])
    assert np.abs(np.abs(got) - np.abs(wanted)).max() < 1e-9 and np.abs(np.cov(got.T, bias=True) - np.eye(3)).max() < 1e-9
    assert all(values[150 + i] == values[i] for i in range(40))
    assert np.allclose(found.explained, variances[:-4:-1] / variances.sum()) and found.identity_error < 1e-9


@pytest.mark.parametrize("vectors, wanted", [
    ([], {}),
    ([None, []], {}),
    ([[2.0, 1.0]] * 3, {0: [None, None], 1: [None, None], 2: [None, None]}),
    ([[1.0, 5.0], [3.0, 5.0]], {0: [-1.0, None], 1: [1.0, None]}),
])
def test_components_without_variance_are_null(spark, vectors, wanted):
    assert whitened(spark, vectors)[1] == wanted


def test_job_reports_exact_deviations(spark, tmp_path):
    vectors = np.random.default_rng(6).uniform(-1, 1, (30, 6)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*vectors, vectors[3]])] + [(99, None, 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whiten_vectors(spark, str(tmp_path)).toPandas()
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    wanted = ((30 * whole - whole.sum(0)) ** 2).sum(1)
    assert len(found) == 31 * 4 and set(found["n"]) == {30} and found["identity_error"].max() < 1e-9
    assert all(wanted[3 if i == 30 else i] == d for i, d in zip(found["vec_id"], found["deviation"]))
