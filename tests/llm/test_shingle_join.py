"""The n-gram join against comparing all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from spendmart.llm import shingle_join as SJ
from spendmart.llm.components import connected_components


def brute_force(rows, n, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]))[::-1]
                component = {k: new if v == old else v for k, v in component.items()}
    return sorted((i, len(sets[i]), component[i]) for i, _ in rows)


def texts(seed, copies=120):
    rng = random.Random(seed)
    vocabulary = [f"W{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    rows = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 250))) + (" " + passage if i % 3 else "") for i in range(60)]
    base = rng.choices(vocabulary, k=150)
    for _ in range(copies):  # a chain of edits: not all of these are similar to each other
        words = list(base)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.1:
            base = words
        rows.append(" ".join(words))
    for i in range(30):
        words = rows[i].split()
        words[rng.randrange(len(words))] = "other"
        rows.append("\n".join(words).lower())
    return [*enumerate([*rows, None, "", " \t", "a", "A", "a b", "É b c", "é b c"])]


@pytest.mark.parametrize(("seed", "n", "percent", "block"), [(1, 4, 85, 512), (2, 5, 80, 16), (3, 1, 70, 8)])
def test_components_equal_all_pairs(spark, monkeypatch, seed, n, percent, block):
    monkeypatch.setattr(SJ, "BLOCK_SETS", block)
    rows = texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    assert sorted(map(tuple, SJ.similar_documents(docs, n, percent).collect())) == brute_force(rows, n, percent)


def test_signatures_meet_for_all_similar_sets():
    rng, least = np.random.default_rng(4), SJ.Threshold(85)
    for size in [*range(1, 60), 100, 333, 1000, 5000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**63, size, "u8") * np.uint64(2))
            lost = rng.integers(0, size - least.overlap(size, size) + 1)
            b = np.unique(np.r_[rng.permutation(a)[lost:], rng.integers(0, 2**63, lost, "u8")])
            if least.met(len(np.intersect1d(a, b)), len(a), len(b)):
                assert set(SJ.signatures(a, least.bands())) & set(SJ.signatures(b, least.bands()))


def test_odd_rows(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (3, "A B C D")]
    got = SJ.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert sorted(map(repr, map(tuple, got.collect()))) == ["(3, 1, 3)", "(5, 1, 3)", "(5, 1, 3)", "(None, 1, None)"]
    assert SJ.similar_documents(spark.createDataFrame([], "doc_id long, text string"), 4, 85).collect() == []


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(50, 51), (60, 60)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}
