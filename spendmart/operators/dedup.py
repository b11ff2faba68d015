"""Keeping one row per key, and distinct values across several columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Keep one row per key; a NULL key is one group.

    The survivor is the row whose other columns (``order``, by default every
    non-key column in frame order) are smallest, compared left to right with NULL
    first.  It is computed as ``min(struct(...))`` in a grouped aggregate, so Spark
    combines rows map-side before the shuffle and a hot key never gathers all its
    rows in one task, unlike a ``row_number`` window.
    """
    others = [c for c in df.columns if c not in keys]
    order = order or others
    tail = [c for c in others if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + tail])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + tail]).select(
        *df.columns
    )


def distinct_values(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Distinct values found in any of ``cols``, as one column; NULL appears once if present.

    One scan emits every column's value through an array explode, then one
    aggregate removes repeats (with map-side combining).
    """
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name)).distinct()


def positive(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is greater than zero; zero, negative and NULL go."""
    return df.where(F.col(col) > 0)
