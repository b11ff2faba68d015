"""The mix meets its targets, repeats itself exactly and returns real text."""

from __future__ import annotations

import numpy as np
import pytest

from spendmart.llm import mixing as MX


def documents(spark, rows):
    made = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    return made.withColumn("target", made["size"])


ROWS = [(i, ["a", "b", "b", "b", None][i % 5], " ".join(f"w{i}_{k}" for k in range(i % 900)) + " \n", "x") for i in range(600)]


def test_shares_stop_at_the_cap_and_the_excess_is_shared():
    assert MX.share_out([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 295 / 3, 590 / 3])
    assert MX.share_out([10, 0, 10], [3, 1, 2], 40, 2) == pytest.approx([20, 0, 20])
    assert MX.share_out([], [], 0, 2) == []


@pytest.mark.parametrize("n", [1, 2, 3, 64, 1000])
def test_permutation_meets_every_place_once(n):
    at = np.arange(n)
    assert sorted(MX.permuted(at, np.full(n, n), np.full(n, 5))) == list(at)


def test_words_taken_come_near_the_targets(spark):
    docs = documents(spark, [*ROWS, ROWS[8], (None, "a", None, None)])
    got = MX.words_taken(docs).collect()
    assert len(got) == len(ROWS) + 2
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= MX.BLOCK_WORDS
    assert sorted(map(repr, got)) == sorted(map(repr, MX.words_taken(docs.repartition(3)).collect()))


def test_mixed_documents_hold_the_words_taken(spark):
    docs = documents(spark, ROWS)
    taken = {r["doc_id"]: r["taken"] for r in MX.words_taken(docs).collect()}
    texts = {i: t for i, _, t, _ in ROWS}
    found = dict.fromkeys(taken, 0)
    mixed = MX.mix_documents(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        own = set(texts[r["doc_id"]].split())
        assert set(r["text"].split()) <= own
        found[r["doc_id"]] += len(r["text"].split())
    assert found == taken


def test_no_documents(spark):
    docs = documents(spark, [])
    assert MX.words_taken(docs).collect() == MX.mix_documents(docs).collect() == []
