"""Token files and token counts against the tokenizers library itself, on texts made up for the test."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendmart.llm import token_counts as TC
from spendmart.llm import token_files as TF
from spendmart.llm.word_ids import WordIds
from spendmart.session import new_run_dir

ODD = [
    None, "", " ", "\n\n", "a", "Don't  STOP, it's\tfine…", "one  two   three    four\n\n\n five \n six", "x y  z   w  v",
    "a\x1cb \x1f c", "été naïve Straße ΣΑΣ İstanbul é ́x", "12345 6 7,8.9", "see <|endoftext|> and  <|endoftext|>x<|startoftext|> y", "日本語 テキスト 🙂🙂",
    "end...", "word!? (word) [x]", "a" * 500, "Ünïcödé ÇA façon! ßÿÞ*** naïve&&& x|y [z] a_b `q` ~t~ w%%%", "'s 't 're 'lling we'll 've",
]


def library(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    path, whole = library(name)
    ids = WordIds(path)
    for text in [*ODD, " ".join(t for t in ODD if t), "\n".join(t for t in ODD if t)]:
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_files_return_what_was_written(spark):
    path, whole = library("word_bpe_49k.json")
    texts = dict(enumerate([*ODD, *(f"document {i} of many words " * (i % 50) for i in range(400))]))
    rows = [(k * 3, v, "other") for k, v in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5)
    folder = new_run_dir(spark, "test")
    shards = TF.write_token_files(docs, folder, path, end_id=2)
    got = {r["doc_id"]: r for r in TF.read_token_files(shards, folder).collect()}
    start = 0
    for doc_id, text, _ in rows:
        own = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[doc_id]["start"], got[doc_id]["n_tokens"], got[doc_id]["ids_crc32"]) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert len(got) == len(rows)
    with open(glob.glob(f"{folder}/*.dict")[0], "rb") as dictionary:
        assert len(dictionary.read()) >= TF.LEAST_BYTES
    shard = TF.Shard(folder, shards.orderBy("shard").first()["file"])
    assert shard.ids(4).tolist() == [*whole.encode("a", add_special_tokens=False).ids, 2]


def test_files_of_odd_tables(spark):
    path, _ = library("word_bpe_49k.json")
    for rows in ([], [(None, "b"), (None, None), (7, "a"), (7, "a")]):
        folder = new_run_dir(spark, "test")
        shards = TF.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, path)
        assert [(r["doc_id"], r["start"]) for r in TF.read_token_files(shards, folder).orderBy("start", "n_tokens").collect()] == [(None, 0), (None, 0), (7, 1), (7, 2)][: len(rows)]


def test_counts_of_huge_texts_are_spliced_exactly(spark):
    path, whole = library("byte_bpe_50k.json")
    texts = [
        *ODD, "the cat sat on  the mat\n\n" * 90, "x" * 3000, "   " * 700 + "end", "don't <|endoftext|> stop  " * 80,
        "ab" * 90 + " " + "c d " * 300, "é ü 🙂  ß  " * 200, "word " * 52 + "a",
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[-1]), (None, texts[-2])]
    got = TC.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, chunk=256, overlap=16)
    expected = sorted(repr((i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))) for i, t in rows)
    assert sorted(repr(tuple(r)) for r in got.collect()) == expected


def test_counts_of_no_rows(spark):
    assert TC.count_tokens(spark.createDataFrame([], "doc_id long, text string"), library("byte_bpe_50k.json")[0]).collect() == []
