"""A lasting expense table in which every organisation-month is what its latest complete fetch says.

Unlike the keyed upsert of ``pipelines.run_expense_loads``, a load here owns its records: fetching
it again replaces these and no other organisation's, and the table doesn't depend on the order
of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from spendmart.contracts import EXPENSE_NAMES, EXPENSE_SCHEMA, LOAD_KEY
from spendmart.operators import parts as PT
from spendmart.operators import tables as TB
from spendmart.plans import expense_ingest as EI
from spendmart.plans.pipelines import request_marks
from spendmart.session import stage
from spendmart.sources import expense_pages as P
from spendmart.sources.landing import land_json_by_period

ROWS = StructType([StructField("organizacao", StringType()), StructField("ano", IntegerType()), StructField("mes", IntegerType()), *EXPENSE_SCHEMA.fields])


def months_path(root: str) -> str:
    return f"{root}/expense_months"


def sync_months(spark: SparkSession, pages: DataFrame, root: str, run: int) -> None:
    """Bring the table under ``root`` up to date with all ``pages`` fetched so far.

    Loads without new requests since the last run are skipped.  A load that is complete and within its
    budget of bad records replaces its own records, unless they are the same; any other keeps what it
    had and is tried again when new pages arrive.  Each run's outcomes are kept in ``outcomes``, its
    bad records under ``quarantine/expense_months``, and changed loads are landed as JSON.  A run that was
    stopped before its commit can simply be repeated.
    """
    path, made = months_path(root), request_marks(pages)
    started = TB.table_exists(spark, path)
    ledger = TB.read_table(spark, path, "ledger") if started else None
    pending = stage(spark, made.join(ledger, [*LOAD_KEY, "requests"], "left_anti") if started else made, root, "pending")
    if pending.isEmpty():
        return
    read, status = EI.read_pages(pages.join(pending, LOAD_KEY, "left_semi"), keep=lambda ok: stage(spark, ok, root, "pages"))
    status = stage(spark, status, root, "status")
    typed = stage(spark, EI.typed_items(P.flatten(read)), root, "records")
    budget = stage(spark, EI.budget(status, typed), root, "budget")
    passed = budget.where("passed").select(*LOAD_KEY)
    good = typed.where("_reason IS NULL").join(passed, LOAD_KEY, "left_semi").select(*LOAD_KEY, *EXPENSE_NAMES)

    EI.rejected_records(typed, status).write.mode("overwrite").parquet(f"{root}/quarantine/expense_months/run={run}")
    outcome = F.when(~F.col("complete"), "incomplete").when(~F.col("passed"), "over_budget").otherwise("applied")
    outcomes = budget.select(F.lit(run).alias("run"), *LOAD_KEY, "records", "rejected", outcome.alias("outcome"))
    if started:
        pending = ledger.join(pending, LOAD_KEY, "left_anti").unionByName(pending)
        outcomes = TB.read_table(spark, path, "outcomes").unionByName(outcomes)
    changed = PT.replace_parts(spark, path, good, passed, LOAD_KEY, label=run, beside={"ledger": pending, "outcomes": outcomes})
    land_json_by_period(good.join(changed, LOAD_KEY, "left_semi"), f"{root}/landing/expense_months", ("ano", "mes", "organizacao"))


def read_months(spark: SparkSession, root: str, where: str = "true") -> DataFrame:
    """The stored records of loads that meet ``where``, each with the run that last changed its load."""
    runs = TB.read_table(spark, months_path(root), "parts").select(*LOAD_KEY, F.col("label").alias("changed_in_run"))
    return PT.read_parts(spark, months_path(root), ROWS, where).join(runs, LOAD_KEY).select(*LOAD_KEY, *EXPENSE_NAMES, "changed_in_run")
