"""Quality classifier and rules: held-out accuracy and plain-Python counts."""

from __future__ import annotations

import random
import re

import pytest

from spendmart.llm import jobs
from spendmart.llm import quality_classifier as QC
from spendmart.llm import quality_rules as QR


def test_held_out_texts_are_told_apart(spark, small_dir):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    rows = jobs.quality_scores(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    held = [r for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in held) >= 0.95 * len(held) > 0
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "word " * 50_000), (2, "fine text of words")], "doc_id long, text string")
    model = QC.fit_quality(docs, docs.select("doc_id"))
    scores = [r["score"] for r in QC.score_quality(docs, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert QC.fit_quality(docs, docs.select("doc_id").limit(0)) is None
    assert [r["score"] for r in QC.score_quality(docs, None).collect()] == [1.0] * 4
    assert QC.score_quality(docs.limit(0), model).collect() == []


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(inside), failed


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = [" ".join(rng.choices(["a", "bé", "c#", "d|", "日本", "\n", "\nline of words\n", "\x1c", "\xa0"], k=rng.randint(1, 120))) for _ in range(60)]
    return [*made, None, "", " \n ", "w " * 7, "w " * 8, "w " * 9, "a b c d e f g h " * 2, "a b c d e f g h x " * 2, "same\nsame \nsame\n" * 9]


def test_measures_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x")], "doc_id long, text string, kept string")
    rows = QR.apply_rules(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert tuple(r)[1:7] == brute_force("a" if r["doc_id"] is None else texts[r["doc_id"]]), r
        assert not (r["base_failed"] and r["kept"])


def test_order_of_rules_changes_no_verdict(texts):
    kept = lambda rules: [not any(rule(t) for rule in rules) for t in map(QR.Text, texts) if len(t.words) >= 20]
    assert kept(QR.RULES) == kept(QR.RULES[::-1]) == kept(QR.order_rules([t or "" for t in texts]))


def test_rules_keep_good_texts_and_drop_junk(spark, small_dir):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    rows = [r for r in jobs.rule_verdicts(spark, small_dir).collect() if r["doc_id"] in labels and not r["base_failed"]]
    assert all(r["kept"] for r in rows if labels[r["doc_id"]] == 1)
    junk = [r["kept"] for r in rows if labels[r["doc_id"]] == 0]
    assert sum(junk) <= 0.05 * len(junk)
