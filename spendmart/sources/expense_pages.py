"""Fetched expense API pages: the offset walk of each load and the records it reads.

A load is one (organizacao, ano, mes).  For each offset the latest attempt with
status 200 (and a readable JSON body) counts.  The walk reads offset 0, then each
next offset = items read so far, and stops after a page whose ``hasMore`` is false
(complete) or at an offset with no successful attempt (incomplete, with that offset
as ``missing_offset``).
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import spendmart
from spendmart.contracts import EXPENSE_NAMES, LOAD_KEY
from spendmart.functions.text import blank_as_null
from spendmart.session import ship_package


class Number(float):
    """A JSON number that keeps its text."""

    def __new__(cls, text: str) -> Number:
        made = super().__new__(cls, text)
        made.text = text
        return made


_DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, strict=False)
_SPACE = re.compile(r"[ \t\r\n]*")


def page_items(body: str) -> list[tuple[str, object]]:
    """The JSON text and the parsed value of each entry of ``items``, a key of the page itself and not of a value within it."""
    skip = lambda at: _SPACE.match(body, at).end()
    at, found = skip(body.index("{") + 1), []
    while body[at] != "}":
        key, at = _DECODER.raw_decode(body, at)
        at = skip(skip(at) + 1)
        if key == "items" and body[at] == "[":
            found, at = [], skip(at + 1)
            while body[at] != "]":
                value, end = _DECODER.raw_decode(body, at)
                found.append((body[at:end], value))
                at = skip(end)
                at = skip(at + 1) if body[at] == "," else at
            at += 1
        else:
            _, at = _DECODER.raw_decode(body, at)
        at = skip(at)
        at = skip(at + 1) if body[at] == "," else at
    return found


def value_text(value: object) -> str | None:
    """A value as text: strings as they are, numbers in their own spelling, anything else as JSON."""
    if value is None or isinstance(value, str):
        return value
    return value.text if isinstance(value, Number) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def page_records(body: str) -> list[tuple]:
    """Per item of a page: its JSON text, the 29 values as text, and the kind of its amount."""
    records = []
    for text, value in page_items(body):
        value = value if isinstance(value, dict) else {}
        kind = "NUMBER" if isinstance(value.get("va_custo"), Number) else "STRING"
        records.append((text, *(value_text(value.get(c)) for c in EXPENSE_NAMES), kind))
    return records


def readable_pages(pages: DataFrame) -> DataFrame:
    """Successful attempts with a readable body, and what their headers say: has_more and item_count."""
    parsed = pages.where(F.col("status_code") == 200).withColumn("_v", F.try_parse_json("body"))
    items = F.try_variant_get("_v", "$.items", "array<variant>")
    return (
        parsed.withColumn("has_more", F.try_variant_get("_v", "$.hasMore", "boolean"))
        .withColumn("item_count", F.when(items.isNotNull(), F.size(items)).cast("int"))
        .where("item_count IS NOT NULL AND has_more IS NOT NULL")
        .drop("_v")
    )


def successful_pages(pages: DataFrame) -> DataFrame:
    """Latest successful attempt per (load, offset): its header and raw body."""
    page = F.struct("attempt", "fetched_at", "has_more", "item_count", "body")
    return readable_pages(pages).groupBy(*LOAD_KEY, "page_offset").agg(F.max_by(page, "attempt").alias("p")).select(*LOAD_KEY, "page_offset", "p.*")


def walk(ok: DataFrame) -> DataFrame:
    """The pages each load's walk reads.

    The walk follows each page to offset + items (when it says ``hasMore`` and holds
    items), and offsets only grow.  So when every page is at offset 0 or pointed at by another
    one, all of them are read.  Else the pages reachable from offset 0 are found by doubling:
    each round adds the pages 1, 2, 4, 8, ... links further on, so a load of a thousand pages takes
    ten rounds.  Every round joins page headers by (load, offset), with no window and no
    grouping by load, so a load holding a large share of all pages is spread over many tasks.
    """
    place = [*LOAD_KEY, "page_offset"]
    following = F.col("page_offset") + F.col("item_count")
    links = ok.where("has_more AND item_count > 0").select(*place, following.alias("_to"))
    targets = links.select(*LOAD_KEY, F.col("_to").alias("page_offset"))
    if ok.where("page_offset <> 0").join(targets, place, "left_anti").isEmpty():
        return ok
    reached = ok.where("page_offset = 0").select(*place)
    links = links.join(ok.select(*LOAD_KEY, F.col("page_offset").alias("_to")), [*LOAD_KEY, "_to"]).select(*place, "_to").checkpoint()
    while not links.isEmpty():
        further = reached.join(links, place).select(*LOAD_KEY, F.col("_to").alias("page_offset"))
        reached = reached.union(further).checkpoint()
        ahead = links.select(*LOAD_KEY, F.col("page_offset").alias("_to"), F.col("_to").alias("_end"))
        links = links.join(ahead, [*LOAD_KEY, "_to"]).select(*place, F.col("_end").alias("_to")).checkpoint()
    return ok.join(reached, place, "left_semi")


def load_status(pages: DataFrame, read: DataFrame) -> DataFrame:
    """One row per load: pages_read, items_read, complete and missing_offset."""
    loads = pages.select(*LOAD_KEY).distinct()
    per = read.groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("pages_read"),
        F.sum("item_count").cast("long").alias("items_read"),
        F.max_by(F.struct("has_more", (F.col("page_offset") + F.col("item_count")).alias("end")), "page_offset").alias("_last"),
    )
    out = loads.join(per, LOAD_KEY, "left")
    complete = F.coalesce(~F.col("_last.has_more"), F.lit(False))
    return out.select(
        *LOAD_KEY,
        F.coalesce("pages_read", F.lit(0)).cast("int").alias("pages_read"),
        F.coalesce("items_read", F.lit(0)).cast("long").alias("items_read"),
        complete.alias("complete"),
        F.when(~complete, F.coalesce(F.col("_last.end"), F.lit(0))).cast("long").alias("missing_offset"),
    )


def flatten(read: DataFrame) -> DataFrame:
    """One row per item of every page read: its position, its JSON text and 29 values as text.

    Values bind by exact key name; a missing key or JSON null gives NULL, extra keys
    are ignored, strings of only white space become NULL and numbers keep their
    exact JSON text.  An item that isn't an object has no values.  ``_va_custo_kind`` is ``NUMBER``
    when the amount was a JSON number.
    """
    ship_package(read.sparkSession, spendmart)
    # Pages compress so well that without a shuffle few tasks would parse all that are stored.
    pages = read.select(*LOAD_KEY, "page_offset", "body").repartition(*LOAD_KEY, "page_offset")
    values = ", ".join(f"{c}: string" for c in EXPENSE_NAMES)
    # Without Arrow, pages are handed over a hundred at a time; an Arrow batch holds ten thousand, however large they are.
    records = F.udf(page_records, f"array<struct<item: string, {values}, _va_custo_kind: string>>", useArrow=False)
    rows = pages.select(*LOAD_KEY, "page_offset", F.posexplode(records("body")).alias("item_index", "_record"))
    return rows.select(
        *LOAD_KEY, "page_offset", "item_index", "_record.item", *[blank_as_null(F.col(f"_record.{c}")).alias(c) for c in EXPENSE_NAMES], "_record._va_custo_kind"
    )
