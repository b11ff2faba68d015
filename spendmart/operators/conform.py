"""Typing text values by a raw table's contract, with a reason for every rejection.

A value conforms when it converts to its column's type, or is NULL.  Integers are
digits with an optional sign; decimals use a dot and at most two places; timestamps
are ``YYYY-MM-DD HH:MM:SS`` and must exist on the calendar; text must fit its byte
limit.  All checks are built-in expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def typed(text: Column, dtype: T.DataType, byte_limit: int | None) -> tuple[Column, Column, str]:
    """(typed value, conforms flag, failed-rule name) for one text value."""
    if isinstance(dtype, T.StringType):
        ok = text.isNull() | (F.octet_length(text) <= byte_limit) if byte_limit else F.lit(True)
        return text, ok, "length"
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        pattern = INTEGER_TEXT
    elif isinstance(dtype, T.DecimalType):
        pattern = DECIMAL_TEXT
    elif isinstance(dtype, T.TimestampNTZType):
        pattern = TIMESTAMP_TEXT
    else:
        raise TypeError(f"no text rule for {dtype}")
    value = F.when(text.rlike(pattern), text.try_cast(dtype))
    ok = text.isNull() | value.isNotNull()
    return value, ok, "type"


def conform_columns(
    df: DataFrame,
    columns: list[tuple[str, T.DataType, int | None]],
    extra_checks: list[tuple[Column, str]] | None = None,
    not_null: list[str] | None = None,
) -> DataFrame:
    """Add the typed columns (replacing the text ones) and a ``_reason`` column.

    ``_reason`` is NULL for a conforming row, else the first failed rule in this
    order: the ``extra_checks`` (condition that must hold, reason), then each column
    in contract order (``type:col`` or ``length:col``), then NOT NULL columns.
    """
    values, reasons = {}, []
    for check, reason in extra_checks or []:
        reasons.append(F.when(~check, F.lit(reason)))
    for name, dtype, limit in columns:
        value, ok, rule = typed(F.col(name), dtype, limit)
        values[name] = value
        reasons.append(F.when(~ok, F.lit(f"{rule}:{name}")))
    for name in not_null or []:
        reasons.append(F.when(values[name].isNull(), F.lit(f"null:{name}")))
    out = df.withColumn("_reason", F.coalesce(*reasons))
    return out.withColumns(values)
