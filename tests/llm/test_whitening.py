"""Whitening against numpy on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from spendmart.llm import whitening as WH

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_components_equal_an_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(WH, "BLOCK_ROWS", 16)
    monkeypatch.setattr(WH, "BLOCKS_TOGETHER", 2)
    rng = np.random.default_rng(1)
    made = (rng.normal(size=(150, 5)) @ rng.normal(size=(5, 5)) + 3).astype("f4")
    made[40:60] = made[40]
    odd = [(None, [1.0] * 5), (900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, []), (905, [1.0])]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(i, v, None) for i, v in odd]
    got = WH.whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7), most=3).collect()

    x = np.floor(1024 * made.astype("f8")).astype("i8") + 100_000
    offset = len(x) * x - x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    found = {(r["vec_id"], r["component"]): r for r in got}
    assert len(got) == len(found) == 3 * len(made) and {r["n"] for r in got} == {len(made)}
    for k in (1, 2, 3):
        own = np.array([found[i, k]["whitened"] for i in range(len(made))])
        expected = (x - x.mean(0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(own * np.sign(own @ expected), expected, atol=1e-8)
        assert found[0, k]["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    assert all(found[i, 1]["deviation"] == int((offset[i] ** 2).sum()) for i in range(len(made)))
    assert got[0]["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0], "a")], [(1, [1.0, 2.0], "a")] * 3):
        assert WH.whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect() == []
    flat = [(i, [float(i), 2.0], "a") for i in range(4)]
    assert {r["component"] for r in WH.whiten_vectors(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}
