"""Calendar and duration expressions for zoneless (``timestamp_ntz``) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of minute boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the minute before subtracting, so 10:00:59 to
    10:01:00 is 1.  NULL when either time is NULL.  Computed from the date, hour
    and minute fields, so no session time zone is involved.
    """
    a, b = _c(start), _c(end)
    days = F.datediff(b.cast("date"), a.cast("date")).cast("long")
    return (
        days * 1440
        + (F.hour(b) - F.hour(a)).cast("long") * 60
        + (F.minute(b) - F.minute(a)).cast("long")
    )


def day_of_week(ts: Column | str) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def flag_in(col: Column, values: list) -> Column:
    """True when ``col`` is one of ``values``; NULL gives false."""
    return F.coalesce(col.isin(values), F.lit(False))


def weekend_flag(ts: Column | str, corrected: bool = False) -> Column:
    """The calendar dimension's weekend flag.

    The published flag tests day numbers 1 and 7 on a 0-6 scale, so it is true on
    Mondays only.  ``corrected=True`` tests Sunday (0) and Saturday (6).
    """
    days = [0, 6] if corrected else [1, 7]
    return flag_in(day_of_week(ts), days)
