"""Lexical search against scoring every document for every query, on small texts made up for the test."""

from __future__ import annotations

import math
import random
import re

import pytest

from spendmart.llm import lexical_search as LS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def all_scores(docs, queries, most):
    held = [(i, terms(t)) for i, t in docs if i is not None]
    held = [(i, t) for i, t in held if t]
    count, total = len(held), sum(len(t) for _, t in held)
    out = []
    for query_id, text in queries:
        scores = []
        for doc_id, own in held:
            length = 100 - 75 + 75 * len(own) * count // total
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in t for _, t in held) + 1)))
                times = own.count(term)
                score += weight * (1_000_000_000 * times // (1000 * times + 8 * length))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("columns, together", [(4096, 4096), (8, 3)])
def test_ranks_equal_scoring_all(spark, monkeypatch, columns, together):
    monkeypatch.setattr(LS, "SKETCH_COLUMNS", columns)
    monkeypatch.setattr(LS, "GROUP_QUERIES", together)
    monkeypatch.setattr(LS, "BLOCK_DOCS", 16)
    rng = random.Random(3)
    words = ["The", "cat's", "straße", "x1", "été", "日本", "a_b", "İs", *(f"w{i}" for i in range(40))]
    text = lambda n: " ".join(rng.choice(words[: rng.randrange(1, len(words))]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, "!? --"), (None, "x1 x1"), (153, docs[3][1]), (154, docs[3][1]), (7000000000, docs[3][1]), (5, "x1 again")]
    queries = [(i, text(12)) for i in range(8)] + [(8, docs[3][1]), (9, None), (10, "..."), (11, "unknown"), (None, "x1 X1 the"), (3, "cat")]
    got = LS.search_documents(
        spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, score string").repartition(5),
        spark.createDataFrame(queries, "item_id long, text string"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == all_scores(docs, queries, 10)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert LS.search_documents(none, some).collect() == [] and LS.search_documents(some.withColumnRenamed("item_id", "doc_id"), none).collect() == []
