"""Whitening against NumPy's eigendecomposition of the whole covariance matrix."""

import numpy as np
import pytest

from claimlens.llm.whitening import Spectrum, whiten

SCHEMA = "id long, vector array<float>, n long"


@pytest.mark.parametrize("kind", ["varied", "whole numbers", "equal rows", "few dimensions", "zeros"])
def test_rank_one_updates(kind):
    rng = np.random.default_rng(4)
    rows = {
        "varied": rng.normal(size=(60, 12)) * np.linspace(1e-3, 30, 12),
        "whole numbers": rng.integers(-1, 2, (60, 12)).astype(float),
        "equal rows": np.ones((60, 12)),
        "few dimensions": rng.normal(size=(60, 2)) @ rng.normal(size=(2, 12)),
        "zeros": np.zeros((3, 12)),
    }[kind]
    spectrum, scatter = Spectrum.empty(12), rows.T @ rows
    for v in rows:
        spectrum.add(v)
    scale = max(1, np.trace(scatter))
    assert np.allclose(spectrum.values, np.linalg.eigvalsh(scatter), atol=1e-12 * scale)
    assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, scatter, atol=1e-12 * scale)
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(12), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10))).astype(np.float32)
    odd = [None, [], [float("nan")] * 10, [float("inf")] + [1.0] * 9, [None] + [1.0] * 9, [1.0] * 3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), 1)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(20)).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[5]]).astype(float)).astype(np.int64) + 100_000
    n, totals = len(x), x.sum(axis=0)
    centred = (n * x - totals) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    wanted = centred @ components[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for k in range(8):
        part = found[found["component"] == k + 1].sort_values("id", kind="stable")
        order = np.argsort([*range(300), 5], kind="stable")
        sign = np.sign(part["whitened"].to_numpy() @ wanted[order, k])
        assert part["whitened"].to_numpy() * sign == pytest.approx(wanted[order, k], abs=1e-8)
        assert part["explained"].to_numpy() == pytest.approx(values[-1 - k] / values.sum())
        assert part["deviation"].tolist() == ((n * x - totals) ** 2).sum(axis=1)[order].tolist()


def test_nothing_to_whiten(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (3, None, 1)], SCHEMA)
    assert whiten(rows).count() == whiten(rows.where("id = 3")).count() == whiten(rows.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], 1) for i in range(5)], SCHEMA)
    assert {r["component"] for r in whiten(line).collect()} == {1}
