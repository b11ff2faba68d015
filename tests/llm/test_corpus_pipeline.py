"""The stages of the corpus pipeline, each on what the one before kept."""

from __future__ import annotations

from itertools import combinations

import corpus_pipeline as CP
from spendmart.session import new_run_dir, stage


def first_of_similar(texts: dict[int, str]) -> set[int]:
    """The first document of each group of similar ones, by comparing all pairs."""
    words = {i: t.encode().lower().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in words.items() if w}
    first = {i: i for i in texts}
    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((first[a], first[b]))
            first = {i: low if f == high else f for i, f in first.items()}
    return {i for i, f in first.items() if i == f}


def test_stages_keep_columns_and_good_documents(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{tiny_dir}/labels.parquet").collect()}
    run, columns, kept = new_run_dir(spark, "test"), docs.columns, []
    for name, apply in CP.STAGES:
        docs = stage(spark, apply(spark, docs, tiny_dir), run, "docs")
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        if len(kept) == 2:
            expected = first_of_similar({r["doc_id"]: r["text"] for r in docs.collect()})
        assert name == CP.STAGES[-1][0] or docs.columns == columns
    good = {i for i, q in labels.items() if q == 1}
    assert len(good & kept[0]) >= 0.97 * len(good)
    assert kept[1] == kept[0] and kept[2] == expected
    assert docs.where("NOT restored").isEmpty()


def test_stages_leave_other_columns_alone(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").selectExpr("*", "doc_id AS score", "-doc_id AS n_lines", "doc_id + 1 AS n_dropped")
    for _, apply in CP.STAGES[:2]:
        docs = apply(spark, docs, tiny_dir)
    assert docs.count() and docs.where("score <> doc_id OR n_lines <> -doc_id OR n_dropped <> doc_id + 1").isEmpty()


def test_stages_take_an_empty_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(0)
    run = new_run_dir(spark, "test")
    for _, apply in CP.STAGES:
        docs = stage(spark, apply(spark, docs, tiny_dir), run, "docs")
        assert docs.isEmpty()
