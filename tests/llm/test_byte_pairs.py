"""Byte-level BPE against the tiktoken library, on texts made up for the test."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from spendmart.llm import byte_pairs as BP

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [
    None, "", " ", "\n\n", "a", "Don't  STOP, it's\tfine…", "one  two   three\n\n\n five \n six", "a\x1cb \x1f c\x85d", "été naïve Straße ΣΑΣ é ́x",
    "12345 6 7,8.9 ²³½", "日本語 テキスト 🙂🙂", "<|endoftext|>", "a" * 5000, "ab" * 3000 + "aba", "=" * 777 + " " * 999, "Donaudampfschifffahrtsgesellschaft" * 80,
]


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=BP.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(spark, library):
    rng = random.Random(1)
    mixed = ["".join(rng.choice("aabcdet  hine'é日\n") for _ in range(rng.randrange(200))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, *mixed])] + [(None, "a", None), (3, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = BP.encode_texts(docs, PATH, decode=True).collect()
    later = BP.decode_ids(BP.encode_texts(docs, PATH), PATH)
    assert sorted(map(repr, later.collect())) == sorted(map(repr, got))
    expected = sorted(repr((i, library.encode_ordinary(t or ""), (t or "").encode())) for i, t, _ in rows)
    assert sorted(repr((None if r["doc_id"] is None else int(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"]))) for r in got) == expected


def test_every_character_is_split_as_the_library_does(library):
    own = BP.BytePairs(PATH)
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(chars), 4096):
        text = "".join(f"a{c}b 1{c}2" for c in chars[at : at + 4096])
        if np.frombuffer(own.encode(text), "<u4").tolist() != library.encode_ordinary(text):
            differ = [hex(ord(c)) for c in chars[at : at + 4096] if np.frombuffer(own.encode(f"a{c}b 1{c}2"), "<u4").tolist() != library.encode_ordinary(f"a{c}b 1{c}2")]
            raise AssertionError(differ)


def test_the_queue_gives_the_lowest_rank_and_leftmost_position():
    rng, queue = random.Random(2), BP.RankQueue(300_000)
    rows = [(rng.randrange(300_000) >> rng.randrange(18), rng.randrange(50)) for _ in range(3000)]
    for row in rows:
        queue.push(*row)
    assert [queue.pop() for _ in rows] == sorted(rows) and not queue.top


def test_new_parts_of_many_texts_are_merged_together(library, monkeypatch):
    """The lookup is made so small that parts leave it and come back."""
    monkeypatch.setattr(BP, "CACHED_PARTS", 500)
    monkeypatch.setattr(BP, "MERGED_BYTES", 4000)
    rng, own, calls = random.Random(3), BP.BytePairs(PATH), []
    merge = own.merge
    monkeypatch.setattr(own, "merge", lambda parts: calls.append(len(parts)) or merge(parts))
    for _ in range(5):
        texts = [" ".join("".join(rng.choices("aeinrstlé日🙂.7", k=rng.randint(1, 9))) for _ in range(20)) for _ in range(40)]
        for _ in range(2):
            assert [np.frombuffer(i, "<u4").tolist() for i in own.encode_many(texts)] == [library.encode_ordinary(t) for t in texts]
    assert sum(calls) > 2000
    assert len(calls) < 60


def test_a_part_in_the_vocabulary_is_one_id_even_if_no_merges_lead_to_it(tmp_path):
    tokens = [b"a", b"b", b"c", b"d", b"bc", b"abcd", b"\xff", b"d\xff"]
    path = tmp_path / "own.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    own = BP.BytePairs(str(path))
    assert [np.frombuffer(i, "<u4").tolist() for i in own.encode_many(["abcd", "abcda", "d"])] == [[5], [0, 4, 3, 0], [3]]


def test_no_rows(spark):
    assert BP.encode_texts(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
