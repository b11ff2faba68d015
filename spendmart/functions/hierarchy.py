"""The four-level cost-centre hierarchy: codes ``co_siorg_n04`` (top) to ``n07``.

A level is present when its code is neither NULL nor the sentinel ``'-9'``; codes
compare as exact text, so ``' -9'`` is a real code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.contracts import ABSENT_LEVEL, LEVEL_CODES, LEVEL_NAMES


def present(code: Column | str, sentinel: str = ABSENT_LEVEL) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return c.isNotNull() & (c != F.lit(sentinel))


def unless_sentinel(code: Column | str, value: Column | str | None = None, sentinel: str = ABSENT_LEVEL) -> Column:
    """``value`` (the code itself by default) when the code is present, else NULL."""
    c = F.col(code) if isinstance(code, str) else code
    v = c if value is None else (F.col(value) if isinstance(value, str) else value)
    return F.when(present(c, sentinel), v)


def deepest_level(codes: list[str] = LEVEL_CODES, fallback: Column | None = None) -> Column:
    """Code of the deepest present level, else ``fallback`` (NULL when not given)."""
    parts = [unless_sentinel(c) for c in reversed(codes)]
    if fallback is not None:
        parts.append(fallback)
    return F.coalesce(*parts)


def deepest_label(codes: list[str] = LEVEL_CODES, names: list[str] = LEVEL_NAMES, fallback: Column | None = None) -> Column:
    """Name of the deepest present level whose name is not NULL, else ``fallback``."""
    parts = [unless_sentinel(c, n) for c, n in zip(reversed(codes), reversed(names))]
    if fallback is not None:
        parts.append(fallback)
    return F.coalesce(*parts)


def leaf_code() -> Column:
    """Deepest present code, or '' when no level is present."""
    return deepest_level(fallback=F.lit(""))


def leaf_name() -> Column:
    """Deepest present, non-NULL name, or '' when there is none."""
    return deepest_label(fallback=F.lit(""))


def cost_center() -> Column:
    """Deepest present code, or the top code as stored (even '-9' or NULL)."""
    return deepest_level(fallback=F.col(LEVEL_CODES[0]))


def fill_levels(codes: list[str] = LEVEL_CODES) -> list[Column]:
    """Each level's own code when present, else the nearest present ancestor's.

    The top level is kept exactly as stored, so an all-absent row reads ``-9`` at
    every level.
    """
    filled = [F.col(codes[0])]
    for code in codes[1:]:
        filled.append(F.when(present(code), F.col(code)).otherwise(filled[-1]))
    return filled


PATH_COLUMNS = [
    "first_level_cost_center",
    "second_level_cost_center",
    "third_level_cost_center",
    "fourth_level_cost_center",
]
