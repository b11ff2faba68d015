"""Surrogate keys: lower-case hex SHA-256 of business columns rendered as text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(col: Column | str) -> Column:
    """Render a value as the text that goes into a hash.

    Timestamps read ``YYYY-MM-DD HH:MM:SS`` (a fraction only when it is non-zero),
    decimals keep their scale (``-47.90``) and integers are plain.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")



def surrogate_key(*parts: Column | str, sep: str | None = None) -> Column:
    """SHA-256 hex of the parts joined with ``sep`` (none by default); NULL if a part is NULL.

    Without a separator ('1', '23') and ('12', '3') collide, which is how the
    published ids are defined.  The corrected builders pass a separator.
    """
    texts = [as_text(p) for p in parts]
    if sep:
        joined = texts[0]
        for t in texts[1:]:
            joined = F.concat(joined, F.lit(sep), t)
    else:
        joined = F.concat(*texts)
    return F.sha2(joined, 256)


def null_safe_key(*parts: Column | str) -> Column:
    """A stable, non-NULL id for a tuple of values, with NULL kept distinct from ''.

    Each part is prefixed by a marker so NULL, '' and values holding the separator
    never collide; the result is hashed to a fixed-width text.
    """
    texts = [
        F.when((F.col(p) if isinstance(p, str) else p).isNull(), F.lit("\u0000N")).otherwise(
            F.concat(F.lit("\u0000V"), as_text(p))
        )
        for p in parts
    ]
    return F.sha2(F.concat_ws("\u0001", *texts), 256)


def packed_id(name: str) -> Column:
    """A hash id as bytes, half as long to shuffle; they are equal, and sort, as the ids do."""
    return F.unhex(name).alias(name)


def unpacked_id(name: str) -> Column:
    return F.lower(F.hex(name)).alias(name)


def repack(df: DataFrame, names: list[str], pack: Callable[[str], Column]) -> DataFrame:
    """``df`` with its id columns ``names`` packed or unpacked in place."""
    return df.select(*[pack(c) if c in names else c for c in df.columns])
