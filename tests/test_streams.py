"""Streaming ingestion: any split into files and batches, and restarts, give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from spendmart.contracts import EXPENSE_SCHEMA
from spendmart.session import new_run_dir
from spendmart.streaming import feeds


def spark_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(","))])


def _write_parts(table: pa.Table, folder: str, groups: list[list[int]], start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(groups, start=start):
        path = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(table.take(idx), path)
        os.utime(path, (time.time() - 1000 + i,) * 2)  # files are read in the order of their times, which may else be equal


def _page(offset: int, minute: int, amount: str, more: bool, attempt: int = 1, status: int = 200) -> dict:
    item = f'{{"co_situacao_icc": "{offset}", "co_natureza_despesa_deta": "1", "me_referencia": 1, "an_referencia": 2024, "va_custo": {amount}}}'
    return {
        "organizacao": "x", "ano": 2024, "mes": 1, "page_offset": offset, "attempt": attempt, "status_code": status,
        "fetched_at": dt.datetime(2024, 2, 1, 0, minute), "body": f'{{"items": [{item}], "hasMore": {str(more).lower()}}}',
    }


def test_batches_do_not_change_what_a_load_is_made_of(spark):
    # Pages made up for the test: offset 0 is fetched again before the load is complete, and again after it.
    rows = [
        _page(0, 1, "1.00", True), _page(2, 2, "9.00", False), _page(0, 3, "2.00", True, 2),
        _page(1, 4, "0.00", False, 1, 500), _page(1, 5, "3.00", False, 2), _page(0, 6, "4.00", True, 3),
    ]
    pages = pa.Table.from_pylist(rows, schema=spark_schema(feeds.PAGES_SCHEMA))
    target = spark.createDataFrame([], EXPENSE_SCHEMA)
    for groups in ([list(range(6))], [[i] for i in range(6)], [[0, 1, 2], [3, 4, 5]]):
        root = new_run_dir(spark, "test-expense-order")
        folder = f"{root}/incoming".replace("file:", "")
        _write_parts(pages, folder, groups)
        out = feeds.expense_pages_stream(spark, folder, target, root, files_per_batch=1)
        assert sorted((r["co_situacao_icc"], str(r["va_custo"])) for r in out.collect()) == [("0", "2.00"), ("1", "3.00")]
