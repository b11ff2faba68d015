"""Ride feed jobs against the plain-Python statement of the feed rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from spendmart.sources.ride_feed import split_csv_line
from tests import reference_feeds as ref
from tests.compare import bag

SCALES = ["sf0.01", "odd"]


def _tuples(df, cols):
    return bag([tuple(r[c] for c in cols) for r in df.collect()])


def test_split_odd_lines(spark):
    # Made-up lines covering quoting corner cases.
    lines = ["", ",", 'a,"b,c",d', '"x ""y"" z",', '"unterminated,still one', "a,,b,", ' lead , trail ']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(split_csv_line(F.col("line"))).collect()]
    assert got == [ref.split(s) for s in lines]
