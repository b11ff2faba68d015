"""Column functions on edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spendmart.functions import hierarchy as H
from spendmart.functions.keys import null_safe_key, surrogate_key
from spendmart.functions.time import day_of_week, minutes_between, weekend_flag


def test_minutes_between(spark):
    rows = [
        (dt.datetime(2022, 8, 7, 10, 0, 59), dt.datetime(2022, 8, 7, 10, 1, 0), 1),
        (dt.datetime(2022, 8, 7, 23, 59, 0), dt.datetime(2022, 8, 8, 0, 1, 0), 2),
        (dt.datetime(2022, 8, 7, 10, 5, 0), dt.datetime(2022, 8, 7, 10, 0, 30), -5),
        (dt.datetime(2020, 2, 28, 12, 0, 0), dt.datetime(2020, 3, 1, 12, 0, 0), 2880),
        (None, dt.datetime(2022, 8, 7, 10, 0, 0), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want bigint")
    got = [(r[0], r[1]) for r in df.select(minutes_between("a", "b"), "want").collect()]
    assert all(g == w for g, w in got)


def test_day_of_week_and_weekend(spark):
    days = [dt.datetime(2022, 8, 7 + i, 12, 0) for i in range(7)]  # Sunday to Saturday
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "ts timestamp_ntz")
    rows = df.select(day_of_week("ts"), weekend_flag("ts"), weekend_flag("ts", corrected=True)).collect()
    assert [r[0] for r in rows] == [0, 1, 2, 3, 4, 5, 6, None]
    assert [r[1] for r in rows] == [False, True, False, False, False, False, False, False]
    assert [r[2] for r in rows] == [True, False, False, False, False, False, True, False]


def test_hierarchy_levels(spark):
    schema = "co_siorg_n04 string, ds_siorg_n04 string, co_siorg_n05 string, ds_siorg_n05 string, " \
             "co_siorg_n06 string, ds_siorg_n06 string, co_siorg_n07 string, ds_siorg_n07 string"
    rows = [
        ("1", "top", "-9", None, " -9", "odd code", "-9", "x"),
        ("-9", None, "-9", None, "-9", None, "-9", None),
        (None, None, "5", None, None, "n6", "-9", None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = df.select(H.leaf_code(), H.leaf_name(), H.cost_center(), *H.fill_levels()).collect()
    assert [tuple(r) for r in got] == [
        (" -9", "odd code", " -9", "1", "1", " -9", " -9"),
        ("", "", "-9", "-9", "-9", "-9", "-9"),
        ("5", "", "5", None, "5", "5", "5"),
    ]


def test_keys(spark):
    import hashlib

    df = spark.createDataFrame([("1", "23", Decimal("-47.90")), ("12", "3", None)], "a string, b string, c decimal(16,2)")
    rows = df.select(surrogate_key("a", "b"), surrogate_key("a", "c"), null_safe_key("a", "b"), null_safe_key("a", "c")).collect()
    assert rows[0][0] == rows[1][0] == hashlib.sha256(b"123").hexdigest()
    assert rows[0][1] == hashlib.sha256(b"1-47.90").hexdigest() and rows[1][1] is None
    assert rows[0][2] != rows[1][2] and rows[1][3] is not None
