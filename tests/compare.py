"""Helpers that compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ["taxi_rides", "ride_feed_lines", "public_expenses", "expense_pages"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("D", v.isoformat())
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def bag(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols, (df.columns, cols)
    g, e = bag(got), bag(expected)
    if g != e:
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
