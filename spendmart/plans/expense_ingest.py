"""Loading the expense feed: fetched API pages into the raw expense table.

Per load (organisation, year, month): walk the pages, refuse incomplete paging, type
every record by the contract, quarantine bad ones with a reason, and refuse the load
at 20 bad records.  Loadable loads are upserted in (year, month, organisation) order
on (co_situacao_icc, co_natureza_despesa_deta, me_referencia, an_referencia), NULL
matching NULL; the key holds no organisation, so a later load replaces an earlier
organisation's rows with the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.contracts import EXPENSE_BUDGET, EXPENSE_COLUMNS, EXPENSE_KEY, EXPENSE_NAMES, EXPENSE_NOT_NULL, LOAD_KEY
from spendmart.operators.conform import conform_columns
from spendmart.operators.upsert import apply_loads, load_replacements, upsert
from spendmart.sources import expense_pages as P

LOAD_ORDER = "_load"


def read_pages(pages: DataFrame, keep=None) -> tuple[DataFrame, DataFrame]:
    """(pages read by each load's walk, per-load paging status).

    ``keep`` (for example a staging write) is applied to the latest successful
    attempts before the walk, so page bodies are parsed once although the walk
    reads them twice (headers, then the pages on the walk).
    """
    ok = P.successful_pages(pages)
    if keep is not None:
        ok = keep(ok)
    read = P.walk(ok)
    return read, P.load_status(pages, read)


def typed_items(flat: DataFrame) -> DataFrame:
    """Flattened items typed by the contract, with ``_reason`` NULL for good records.

    The amount must be a JSON number (not text) of at most two decimals.
    """
    amount_is_number = F.col("va_custo").isNull() | (F.col("_va_custo_kind") != "STRING")
    return conform_columns(
        flat,
        EXPENSE_COLUMNS,
        extra_checks=[(amount_is_number, "type:va_custo")],
        not_null=EXPENSE_NOT_NULL,
    )


def budget(status: DataFrame, typed: DataFrame, max_errors: int = EXPENSE_BUDGET) -> DataFrame:
    """One row per load: complete, records, rejected and passed."""
    counts = typed.groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("records"), F.count("_reason").cast("long").alias("rejected")
    )
    out = status.join(counts, LOAD_KEY, "left").select(
        *LOAD_KEY,
        "complete",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )
    return out.withColumn("passed", F.col("complete") & (F.col("rejected") < max_errors))


def good_records(typed: DataFrame, status: DataFrame) -> DataFrame:
    """Conforming records of complete loads: organisation and the 29 typed columns."""
    complete = status.where("complete").select(*LOAD_KEY)
    return typed.where(F.col("_reason").isNull()).join(complete, LOAD_KEY, "left_semi")


def rejected_records(typed: DataFrame, status: DataFrame) -> DataFrame:
    """Bad records of complete loads with their position, JSON text and reason."""
    complete = status.where("complete").select(*LOAD_KEY)
    bad = typed.where(F.col("_reason").isNotNull()).join(complete, LOAD_KEY, "left_semi")
    return bad.select(*LOAD_KEY, "page_offset", "item_index", "item", F.col("_reason").alias("reason"))


def loadable_batch(typed: DataFrame, report: DataFrame, order: DataFrame | None = None) -> DataFrame:
    """Good records of loads that passed, tagged with their load order.

    The order is (year, month, organisation) unless ``order`` gives each load an
    ``_load`` value of its own (as the stream does: the order loads completed in).
    """
    passed = report.where("passed").select(*LOAD_KEY)
    good = typed.where(F.col("_reason").isNull()).join(passed, LOAD_KEY, "left_semi")
    if order is None:
        return good.select(F.struct("ano", "mes", "organizacao").alias(LOAD_ORDER), *LOAD_KEY, *EXPENSE_NAMES)
    return good.join(order.select(*LOAD_KEY, LOAD_ORDER), LOAD_KEY).select(LOAD_ORDER, *LOAD_KEY, *EXPENSE_NAMES)


def apply_expense_loads(target: DataFrame, batch: DataFrame) -> DataFrame:
    return apply_loads(target.select(*EXPENSE_NAMES), batch, EXPENSE_KEY, LOAD_ORDER)


def upsert_all(target: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(target.select(*EXPENSE_NAMES), batch.select(*EXPENSE_NAMES), EXPENSE_KEY, null_safe=True)


def load_report(target: DataFrame, batch: DataFrame, report: DataFrame) -> DataFrame:
    """Per load: complete, records, rejected, outcome, stored and replaced."""
    rep = load_replacements(target.select(*EXPENSE_NAMES), batch, EXPENSE_KEY, LOAD_ORDER)
    rep = rep.select(
        F.col(f"{LOAD_ORDER}.organizacao").alias("organizacao"),
        F.col(f"{LOAD_ORDER}.ano").alias("ano"),
        F.col(f"{LOAD_ORDER}.mes").alias("mes"),
        "stored",
        "replaced",
    )
    out = report.join(rep, LOAD_KEY, "left")
    outcome = F.when(~F.col("complete"), "incomplete").when(~F.col("passed"), "over_budget").otherwise("applied")
    return out.select(
        *LOAD_KEY,
        "complete",
        "records",
        "rejected",
        outcome.alias("outcome"),
        F.when(F.col("passed"), F.coalesce("stored", F.lit(0))).otherwise(0).cast("long").alias("stored"),
        F.when(F.col("passed"), F.coalesce("replaced", F.lit(0))).otherwise(0).cast("long").alias("replaced"),
    )
