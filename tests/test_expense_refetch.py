"""Expense loads that are fetched again or arrive late, and items with nested values.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

from spendmart.contracts import EXPENSE_NAMES, EXPENSE_SCHEMA
from spendmart.plans import expense_ingest as EI
from spendmart.plans import pipelines as PL
from spendmart.session import new_run_dir
from spendmart.sources import expense_pages as P
from spendmart.sources.landing import read_json_periods

PAGES = "organizacao string, ano int, mes int, page_offset bigint, attempt int, fetched_at timestamp, status_code int, body string"


def page(org: str, offset: int, attempt: int, items: str | None, more: bool = False) -> tuple:
    at = datetime.datetime(2024, 2, attempt, tzinfo=datetime.timezone.utc)
    body = None if items is None else f'{{"items": [{items}], "hasMore": {json.dumps(more)}, "links": [{{"rel": "self"}}]}}'
    return (org, 2024, 1, offset, attempt, at, 500 if items is None else 200, body)


def record(code: str, amount: str, extra: str = "") -> str:
    return f'{{"co_situacao_icc": "{code}", "co_natureza_despesa_deta": "1", "me_referencia": 1, "an_referencia": 2024, "va_custo": {amount}{extra}}}'


def amounts(df) -> dict[str, str]:
    return {r["co_situacao_icc"]: str(r["va_custo"]) for r in df.collect()}


def test_items_with_nested_values(spark):
    nested = ', "area": {"va_custo": 7, "tags": ["]}", {"x": [1]}]}'
    items = [record("10", "1.0"), record("11", "1234.50", nested), record("12", '"3"'), "null", record("13", "99999999999999.99", ', "links": []')]
    pages = spark.createDataFrame([page("x", 0, 1, ", ".join(items))], PAGES)
    rows = sorted(P.flatten(P.walk(P.successful_pages(pages))).collect(), key=lambda r: r["item_index"])
    assert [r["item"] for r in rows] == items
    assert [r["va_custo"] for r in rows] == ["1.0", "1234.50", "3", None, "99999999999999.99"]
    assert [r["_va_custo_kind"] for r in rows] == ["NUMBER", "NUMBER", "STRING", "STRING", "NUMBER"]


def test_items_are_those_of_the_page_itself(spark):
    """Deeply nested values and other keys called items change nothing, nor do numbers lose their spelling."""
    deep = ', "area": ' + "[" * 40 + '{"va_custo": 7}' + "]" * 40
    item = record("10", "1.50", deep)
    body = f'{{"links": [{{"items": [1, 2]}}], "other": {{"items": []}}, "items" : [ {item} , {record("11", "2e1")}], "hasMore": false}}'
    pages = spark.createDataFrame([(*page("x", 0, 1, "")[:7], body)], PAGES)
    typed = EI.typed_items(P.flatten(P.walk(P.successful_pages(pages)))).orderBy("item_index").collect()
    assert [r["item"] for r in typed] == [item, record("11", "2e1")]
    assert [(str(r["va_custo"]), r["_reason"]) for r in typed] == [("1.50", None), ("None", "type:va_custo")]


def test_new_requests_are_applied_on_the_next_run(spark):
    root, target = new_run_dir(spark, "test-refetch"), spark.createDataFrame([], EXPENSE_SCHEMA)
    first = [page("x", 0, 1, record("11", "1.00")), page("y", 0, 1, record("12", "5.00"), more=True), page("y", 1, 1, None)]
    run = PL.backfill_expenses(spark, spark.createDataFrame(first, PAGES), target, root, loads_per_run=1)
    assert amounts(run.table) == {"11": "1.00"}

    later = [*first, page("x", 0, 2, f'{record("11", "2.00")}, {record("13", "3.00")}'), page("y", 1, 2, record("14", "6.00"))]
    pages = spark.createDataFrame(later, PAGES)
    run = PL.backfill_expenses(spark, pages, target, root, loads_per_run=1)
    expected = {"11": "2.00", "12": "5.00", "13": "3.00", "14": "6.00"}
    assert amounts(run.table) == expected
    assert {(r["organizacao"], r["outcome"]) for r in run.loads.collect()} == {("x", "applied"), ("y", "applied")}
    assert amounts(read_json_periods(spark, f"{root}/landing/expenses").select(*EXPENSE_NAMES)) == expected

    versions = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/raw_expenses").count()
    PL.backfill_expenses(spark, pages, target, root)
    assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/raw_expenses").count() == versions
