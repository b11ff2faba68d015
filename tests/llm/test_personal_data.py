"""Personal data against plain-Python patterns.  All addresses, numbers and keys are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from spendmart.llm import jobs
from spendmart.llm import personal_data as PD

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    number = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 12 <= len(number) <= 19 and sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(number[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(number) <= 15


def brute_force(text):
    spans = [(m.start(), no, m.end(), kind) for no, (kind, p) in enumerate(BASE.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))


def test_base_spans_equal_brute_force(spark):
    rng = random.Random(5)
    parts = ["a@b.c", "x_d@e.f-g.h", "@", ".", "1.2.3.4", "256.1.1.1", "0001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (234) 555-0199", "+12", "+1+2 3", " ", "-", "é🙂", "7", "99", "word", "\n", "()", "%", "+", "d@e"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]
    texts += [None, "", "a" * 5_000, "1.2" * 4_000, "a.b@" + "c." * 30_000 + "d", "+1" + " 2" * 50_000, "9 " * 50_000]
    rows = PD.find_personal_data(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, traits string"))
    for r in rows.select("doc_id", PD.spelled("base").alias("base"), PD.spelled("spans").alias("spans")).collect():
        assert r["base"] == brute_force(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert set(filter(None, r["base"].split(","))) <= set(r["spans"].split(","))


def test_announced_keys_are_added_and_plain_words_are_not(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [f'words and token = "{key[i % 8 :]}" here' for i in range(60)] + [f"the longcompoundword{i:04d} of the text" for i in range(60)]
    rows = PD.find_personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert all((len(r["spans"]) == 1) == (r["doc_id"] < 60) for r in rows)
    first = next(r for r in rows if r["doc_id"] == 0)["spans"][0]
    assert texts[0][first["start"] : first["end"]] == key


def test_query_and_empty_table(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in jobs.personal_data(spark, small_dir).collect():
        base = brute_force(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] == len(base.split(",")) * bool(base)
    assert PD.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
