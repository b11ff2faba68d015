"""The page walk on made-up page sets with retries, gaps, strays and a heavy load."""

from __future__ import annotations

import datetime as dt
import json

from spendmart.plans import expense_ingest as EI


def _walk(pages):
    """Walk each load's pages as a fetcher would: offset 0, then offset + items."""
    best = {}
    for o, a, m, off, att, status, body in pages:
        if status != 200 or body is None:
            continue
        key = ((o, a, m), off)
        if key not in best or best[key][0] < att:
            best[key] = (att, json.loads(body))
    out = {}
    for load in {(o, a, m) for o, a, m, *_ in pages}:
        offset, read = 0, []
        complete, missing = False, None
        while True:
            if (load, offset) not in best:
                missing = offset
                break
            att, body = best[(load, offset)]
            read.append((offset, att, len(body["items"]), body["hasMore"]))
            if not body["hasMore"]:
                complete = True
                break
            if not body["items"]:
                missing = offset
                break
            offset += len(body["items"])
        out[load] = (read, complete, missing)
    return out


def _page(org, off, n, more, attempt=1, status=200):
    # Made-up page bodies: n placeholder items.
    body = json.dumps({"items": [{"i": off + k} for k in range(n)], "hasMore": more}) if status == 200 else None
    return (org, 2022, 1, off, attempt, status, body)


def test_walk_matches_a_fetcher(spark):
    pages = []
    # A heavy load: 300 full pages then a short last page.
    pages += [_page("big", 50 * k, 50, True) for k in range(300)] + [_page("big", 15000, 7, False)]
    # Retries: a failed first attempt, then success; the later success counts.
    pages += [_page("retry", 0, 3, True, 1, 500), _page("retry", 0, 3, True, 2), _page("retry", 3, 2, False)]
    # A gap: offset 10 never succeeded; pages after it are not read.
    pages += [_page("gap", 0, 10, True), _page("gap", 10, 5, True, 1, 503), _page("gap", 15, 5, False)]
    # Strays: pages at offsets the walk never asks for, one pointing into the walk.
    pages += [_page("stray", 0, 4, True), _page("stray", 2, 2, True), _page("stray", 4, 4, True), _page("stray", 6, 2, True),
              _page("stray", 8, 1, False), _page("stray", 9, 3, False)]
    # A stop: pages after a hasMore=false page are not read.
    pages += [_page("stop", 0, 2, False), _page("stop", 2, 2, False)]
    # An empty page that still says hasMore: the walk cannot go on.
    pages += [_page("empty", 0, 0, True), _page("empty", 0, 0, True, 2)]
    # Nothing at offset 0.
    pages += [_page("none", 0, 1, False, 1, 429), _page("none", 5, 1, False)]
    schema = "organizacao string, ano int, mes int, page_offset bigint, attempt int, status_code int, body string"
    df = spark.createDataFrame(pages, schema).withColumn("fetched_at", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(dt.datetime(2023, 1, 1)))
    read, status = EI.read_pages(df)
    expected = _walk(pages)
    got_pages = sorted((r["organizacao"], r["page_offset"], r["attempt"], r["item_count"], r["has_more"]) for r in read.collect())
    want_pages = sorted((load[0], *p) for load, (ps, _, _) in expected.items() for p in ps)
    assert got_pages == want_pages
    got_status = {r["organizacao"]: (r["pages_read"], r["items_read"], r["complete"], r["missing_offset"]) for r in status.collect()}
    want_status = {load[0]: (len(ps), sum(p[2] for p in ps), c, m) for load, (ps, c, m) in expected.items()}
    assert got_status == want_status
