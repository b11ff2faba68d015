"""Line dedup against a plain-Python version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

from spendmart.llm import line_dedup as LD


def brute_force(rows):
    blank, lower = " \t\n\x0b\f\r", str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(blank).translate(lower)
    first = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                first[key(line)] = min(first.get(key(line), doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < 10 or first[key(x)] == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS pos", "'y' AS first")
    got = LD.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    hashes = [(r["doc_id"], r["n_lines"], r["n_dropped"], hashlib.sha256(r["text"].encode()).hexdigest()) for r in got.collect()]
    assert sorted(hashes, key=repr) == brute_force(rows)


def test_lines_equal_brute_force(spark):
    rng = random.Random(1)
    pool = ["A shared line of words", "a SHARED line of words \r", "\tÉtat de la ligne", "état de la ligne", "short", "", "ten chars!", "K" * 12, "K" * 12, *(f"line number {i} here" for i in range(60))]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 150)))) for i in range(60)]
    check(spark, [*rows, (60, None), (61, ""), (None, rows[3][1]), rows[5], (7, "A shared line of words\nother words here"), (7, None)])


def test_a_line_in_every_document(spark, monkeypatch):
    check(spark, [(i, f"own line number {i}\nthe licence line of all documents\n\n{'again and again' if i % 3 else 'x'}") for i in range(900)])


def test_no_documents(spark):
    check(spark, [])
