"""Linked embeddings against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from spendmart.llm import near_vectors as NV


def brute_force(rows, least):
    good = {}
    for i, v, label in rows:
        ok = v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)
        good[i] = (np.array(v, "f4").astype("f8") / np.linalg.norm(np.array(v, "f4").astype("f8")), label) if ok else None
    links = {i: {j for j in good if i != j and good[i] and good[j] and good[i][1] == good[j][1] and len(good[i][0]) == len(good[j][0]) and good[i][0] @ good[j][0] >= least} for i in good}
    out = []
    for i in good:
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        out.append((i, len(links[i]), min(seen), min(seen) == i))
    return sorted(out)


@pytest.mark.parametrize("block", [512, 16])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(NV, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    rows = [[i, (centres[i % 40 if i % 3 else 0] + rng.normal(size=32) * rng.choice([0, 0.1, 0.2, 0.6])).tolist(), int(i % 2)] for i in range(400)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], [1.0, 2.0]]
    rows += [[1000 + i, v, 1] for i, v in enumerate(odd)] + [[2000, rows[0][1], None]]
    got = NV.linked_vectors(spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, node int"), 0.93)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 0.93)


def test_no_vectors(spark):
    assert NV.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.93).collect() == []


def test_vectors_under_one_id(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [1.0, 0.01], 1), (3, [0.01, 1.0], 1), (3, [0.01, 1.0], 1)]
    got = NV.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, True), (1, 2, 1, True), (2, 1, 1, False), (3, 2, 1, False), (3, 2, 1, False)]


def test_codes_rule_out_no_similar_pair():
    rng = np.random.default_rng(5)
    for dim in (2, 31, 64, 300):
        vectors = rng.normal(size=(500, dim))
        vectors = np.concatenate([vectors, vectors + rng.normal(size=vectors.shape) * rng.uniform(0, 0.6, size=(500, 1))])
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        codes, signs, levels = NV.encode_units(units)
        near = units @ units.T >= 0.93
        np.fill_diagonal(near, False)
        assert not (near & ~NV.undecided(codes, dim, signs, levels, 0.93)).any()
