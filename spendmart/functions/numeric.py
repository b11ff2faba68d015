"""Exact truncating averages and ratios over integers and decimals.

``avg`` in Spark returns a double for integers and a rounded decimal for decimals;
the published facts truncate instead, so these work on integer units and use
integral division (``div``), which truncates toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(num: Column, den: Column) -> Column:
    """``num div den`` truncated toward zero; NULL for a NULL or zero divisor."""
    return F.when(den.isNotNull() & (den != 0), F.call_function("div", num, den))


def avg_trunc_long(col: Column) -> Column:
    """Mean of an integer column truncated toward zero; NULL when no value is present."""
    return int_div(F.sum(col).cast("long"), F.count(col))


def avg_trunc_decimal(col: Column, scale: int = 2, precision: int = 16) -> Column:
    """Mean of a decimal column truncated toward zero at ``scale`` places."""
    return ratio_trunc(F.sum(col), F.count(col), scale=scale, precision=precision)


def ratio_trunc(num: Column, den: Column, scale: int = 4, precision: int = 26) -> Column:
    """``num / den`` truncated toward zero at ``scale`` places; NULL for a NULL or 0 divisor."""
    factor = 10**scale
    units = (num * factor).cast("decimal(38,0)")
    q = int_div(units, den)
    return (q.cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)")).cast(f"decimal({precision},{scale})")
