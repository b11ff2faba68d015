"""Segmentations against all paths of small lattices, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from spendmart.llm import sentence_pieces as SP


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_paths(edges, end):
    if end == 0:
        return [(0.0, ())]
    return [(s + score, (*ids, *own)) for start, score, own in edges[end - 1] for s, ids in all_paths(edges, start)]


@pytest.mark.parametrize("text", ["the cat", "a, b", "naïve 12", "日本 x.", "aaaa", " a  b", "🙂!"])
def test_n_best_equal_all_paths(model, text):
    lattice = SP.PieceLattice(model, 5)
    edges = lattice.edges(SP.SPACE + text.replace(" ", SP.SPACE))
    every = sorted(all_paths(edges, len(edges)), reverse=True)
    _, ids, score, others = lattice.encode(text)
    assert [score, *(s for s, _ in others)] == pytest.approx([s for s, _ in every[:5]])
    known = {own: s for s, own in every}
    assert known[tuple(ids)] == pytest.approx(score)
    for s, changes in others:
        changed = ids.tolist()
        for first, last, own in reversed(changes):
            changed[first:last] = own
        assert known[tuple(changed)] == pytest.approx(s)
        assert lattice.decode(np.array(changed)) == text


def test_texts_survive(spark, model):
    texts = [None, "", " ", "a", "  two  spaces\n\ttab ", "Ünïcödé ².", "\x00\x1c", "日本語🙂", "word " * 20_000, "x" * 3000, "a▁b"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a")], "doc_id long, text string")
    encoded = SP.encode_pieces(docs, model)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert len(rows) == len(texts) + 1
    assert [i for i, r in rows.items() if not r["restored"]] == [len(texts) - 1]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert [rows[i]["ids"] for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    back = {r["doc_id"]: r["text"] for r in SP.decode_pieces(encoded, model).collect()}
    assert [back[i] for i in range(len(texts))] == [(t or "").replace(SP.SPACE, " ") for t in texts]
    assert SP.encode_pieces(docs.limit(0), model).collect() == []


def test_ids_equal_the_library_on_documents(spark, small_dir, model):
    """The lookup is made so small that parts leave it and come back."""
    texts = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    library, lattice = sentencepiece.SentencePieceProcessor(model_file=model), SP.PieceLattice(model, 3)
    for text in texts:
        assert lattice.encode(text)[0].tolist() == library.encode(text or "")
        if len(lattice) > 500:
            lattice.older = dict(lattice)
            lattice.clear()


def test_new_words_are_encoded_together_and_as_one_by_one(model, monkeypatch):
    draw = random.Random(5)
    words = ["".join(draw.choices("aeinrst éß日🙂.,-\n7", k=draw.randint(1, 70))) for _ in range(800)]  # made up for the test
    alone, together = SP.PieceLattice(model, 3), SP.PieceLattice(model, 3)
    parts, numbers, _ = together.cut(words)
    assert "".join(parts[i] for i in numbers) == "".join(" " + w for w in words)
    monkeypatch.setattr(SP, "PARTS_AT_ONCE", 300)
    assert together.find(parts) == [alone[p] for p in parts]

    calls = []
    plain = [p for p in parts if together.single.issuperset(p) and len(p) <= SP.LONG_PART]
    fresh = SP.PieceLattice(model, 3)
    encode = fresh.library.encode
    monkeypatch.setattr(fresh.library, "encode", lambda *a, **b: calls.append(a) or encode(*a, **b))
    fresh.encode("".join(plain))
    assert len(fresh) > 500
    assert len(calls) < 10
