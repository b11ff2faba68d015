"""End-to-end jobs: feed ingestion and gated star builds, with their side outputs.

Every pipeline works under a ``root`` folder on shared storage:

* ``raw_rides``, ``raw_expenses``: the raw tables, published as versions (see
  ``operators.tables``), each version also holding the run's load report and ledger;
* ``ride_star``, ``expense_star``: the star schemas, published together or not at all;
* ``landing/``: landed CSV snapshots and JSON periods;
* ``quarantine/``: rejected lines and records with their reasons;
* ``_staging/``: typed records written once per run, which cuts lineage so a lost
  executor recomputes from Parquet instead of re-parsing the feed.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.contracts import EXPENSE_NAMES, EXPENSE_SCHEMA, LOAD_KEY, RIDE_NAMES
from spendmart.operators import quality as Q
from spendmart.operators import tables as TB
from spendmart.plans import expense_ingest as EI
from spendmart.plans import expenses as E
from spendmart.plans import ride_ingest as RI
from spendmart.plans import rides as R
from spendmart.sources import expense_pages as P
from spendmart.session import stage
from spendmart.sources.landing import keep_rejects, land_csv_snapshots, land_json_by_period

REPORT_SCHEMA = "check string, table_name string, row_count bigint, distinct_count bigint, passed boolean"


def _stage(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    return stage(spark, df, root, name)


def _together(*steps):
    """Run independent Spark actions as concurrent jobs; returns their results in order.

    Any failure is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def current_or(spark: SparkSession, path: str, fallback: DataFrame, name: str = "data") -> DataFrame:
    """The newest published version at ``path``, or ``fallback`` when none exists yet."""
    return TB.read_table(spark, path, name) if TB.table_exists(spark, path) else fallback


# ---------------------------------------------------------------- rides


@dataclass
class RideLoad:
    table: DataFrame
    deliveries: DataFrame


def ingest_rides(spark: SparkSession, lines: DataFrame, target: DataFrame, root: str, through=None) -> RideLoad:
    """Apply every delivery (up to ``through``, a delivery date) to the raw ride table.

    ``target`` is the starting table, used only when ``root`` holds no published raw
    ride table yet.  Steps: type every line once (staged), quarantine bad lines,
    decide each archive against the budget, land each loadable archive as a CSV
    snapshot, upsert all loadable archives in delivery order, then publish the new
    table together with the per-delivery report.  An empty feed is an error.
    """
    Q.require_rows(lines, "ride_feed_lines")
    if through is not None:
        lines = lines.where(F.col("delivery_date") <= F.lit(through).cast("date"))
    records = _stage(spark, RI.typed_records(lines), root, "ride-records")
    report = _stage(spark, RI.budget(lines, records), root, "ride-budget")
    batch = RI.loadable_batch(records, report)
    path = f"{root}/raw_rides"
    current = current_or(spark, path, target.select(*RIDE_NAMES))
    ledger = report.select("archive")
    if TB.table_exists(spark, path):
        ledger = TB.read_table(spark, path, "ledger").unionByName(ledger)
    final = RI.apply_deliveries(current, batch)
    deliveries = RI.delivery_report(current, batch, report)
    # Quarantine, landing and the new table version only read the staged records.
    _together(
        lambda: keep_rejects(RI.rejects(records), f"{root}/quarantine/rides", ("archive",)),
        lambda: land_csv_snapshots(batch.select("archive", *RIDE_NAMES), f"{root}/landing/rides"),
        lambda: TB.publish_tables(spark, path, {"data": final, "deliveries": deliveries, "ledger": ledger}),
    )
    return RideLoad(TB.read_table(spark, path), TB.read_table(spark, path, "deliveries"))


# ---------------------------------------------------------------- expenses


@dataclass
class ExpenseLoad:
    table: DataFrame
    loads: DataFrame
    done: bool


def request_marks(pages: DataFrame) -> DataFrame:
    """One row per load with ``requests``, a mark that changes when the load has new requests."""
    request = F.xxhash64("page_offset", "attempt", "fetched_at", "status_code").cast("decimal(38,0)")
    return pages.groupBy(*LOAD_KEY).agg(F.sum(request).alias("requests"))


def run_expense_loads(
    spark: SparkSession,
    pages: DataFrame,
    target: DataFrame,
    root: str,
    max_loads: int | None = None,
    order: DataFrame | None = None,
) -> ExpenseLoad:
    """Apply the next pending loads of ``pages`` to the raw expense table, oldest first.

    Each published version of ``raw_expenses`` carries a ledger of the loads finished
    so far (applied or refused) and the requests each was made of.  A run skips those
    with no new requests since, so a month fetched again is applied again and a refused
    load gets another chance when its missing pages arrive.  It takes the next ``max_loads``
    pending loads in (year, month, organisation) order (all when None), and
    publishes table, report and ledger in one commit.  A run stopped before its
    commit leaves only an unpublished folder, which the next run ignores, so its
    loads are simply redone; a stopped job therefore resumes without applying any
    load twice, and the end result equals one uninterrupted run.  ``order`` (load
    key plus ``_load``) replaces the default load order and limits the run to the
    loads it names.  An empty feed is an error.
    """
    Q.require_rows(pages, "expense_pages")
    path = f"{root}/raw_expenses"
    started = TB.table_exists(spark, path)
    current = read_raw_expenses(spark, path) if started else target.select(*EXPENSE_NAMES)
    all_loads = request_marks(pages)
    if order is not None:
        all_loads = all_loads.join(order.select(*LOAD_KEY), LOAD_KEY, "left_semi")
    if started:
        ledger = TB.read_table(spark, path, "ledger")
        pending = all_loads.join(ledger, [*LOAD_KEY, "requests"], "left_anti")
        earlier = TB.read_table(spark, path, "loads")
    else:
        ledger = all_loads.limit(0)
        pending = all_loads
        earlier = None
    chosen = pending
    if max_loads is not None:
        chosen = pending.orderBy("ano", "mes", "organizacao").limit(max_loads)
    chosen = _stage(spark, chosen, root, "expense-chunk")
    if chosen.isEmpty():
        loads = earlier if earlier is not None else spark.createDataFrame([], _LOADS_SCHEMA)
        return ExpenseLoad(current, loads, True)
    chunk_pages = pages.join(chosen, LOAD_KEY, "left_semi")
    read, status = EI.read_pages(chunk_pages, keep=lambda ok: _stage(spark, ok, root, "expense-pages"))
    status, typed = _together(
        lambda: _stage(spark, status, root, "expense-status"),
        lambda: _stage(spark, EI.typed_items(P.flatten(read)), root, "expense-records"),
    )
    report = _stage(spark, EI.budget(status, typed), root, "expense-budget")
    batch = EI.loadable_batch(typed, report, order)
    final = EI.apply_expense_loads(current, batch)
    loads = EI.load_report(current, batch, report)
    if earlier is not None:
        loads = earlier.join(chosen, LOAD_KEY, "left_anti").unionByName(loads)
    ledger = ledger.join(chosen, LOAD_KEY, "left_anti").unionByName(chosen)
    _together(
        lambda: keep_rejects(EI.rejected_records(typed, status), f"{root}/quarantine/expenses", ("ano", "mes", "organizacao")),
        lambda: land_json_by_period(batch.select(*LOAD_KEY, *EXPENSE_NAMES), f"{root}/landing/expenses", ("ano", "mes", "organizacao")),
        lambda: TB.publish_tables(
            spark,
            path,
            {"data": final, "loads": loads, "ledger": ledger},
            note=json.dumps({"run": uuid.uuid4().hex}),
            partition_by={"data": list(PERIOD)},
        ),
    )
    remaining = pending.join(chosen, LOAD_KEY, "left_anti")
    return ExpenseLoad(read_raw_expenses(spark, path), TB.read_table(spark, path, "loads"), remaining.isEmpty())


PERIOD = ("an_referencia", "me_referencia")


def read_raw_expenses(spark: SparkSession, path: str) -> DataFrame:
    """The published raw expense table, in contract column order.

    It is stored partitioned by reference period, so a filter on year and month
    reads only that period's folder.
    """
    return TB.read_table(spark, path, schema=EXPENSE_SCHEMA).select(*EXPENSE_NAMES)


_LOADS_SCHEMA = (
    "organizacao string, ano int, mes int, complete boolean, records bigint, rejected bigint, "
    "outcome string, stored bigint, replaced bigint"
)


def backfill_expenses(spark: SparkSession, pages: DataFrame, target: DataFrame, root: str, loads_per_run: int | None = None) -> ExpenseLoad:
    """Run expense loads until none is pending, ``loads_per_run`` at a time (all at once by default)."""
    while True:
        result = run_expense_loads(spark, pages, target, root, max_loads=loads_per_run)
        if result.done:
            return result


def ingest_expense_month(spark: SparkSession, pages: DataFrame, target: DataFrame, root: str, year: int, month: int) -> ExpenseLoad:
    """Load one reference month: every organisation's pages for (year, month)."""
    month_pages = pages.where((F.col("ano") == year) & (F.col("mes") == month))
    return backfill_expenses(spark, month_pages, target, root)


# ---------------------------------------------------------------- stars


def _gated_build(
    spark: SparkSession,
    raw: DataFrame,
    raw_name: str,
    dims: dict[str, DataFrame],
    fact_name: str,
    make_fact,
    path: str,
    raise_on_failure: bool,
) -> DataFrame:
    vdir = TB.stage_version(spark, path)
    # The dimensions are independent Spark jobs: submit them together.
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        list(pool.map(lambda item: item[1].write.parquet(f"{vdir}/{item[0]}", compression=TB.COMPRESSION), dims.items()))
    staged = {name: spark.read.parquet(f"{vdir}/{name}") for name in dims}
    report = Q.not_empty_report(raw, raw_name)
    for name, df in staged.items():
        report = report.unionByName(Q.unique_key_report(df, name))
    rows = report.collect()
    result = spark.createDataFrame(rows, REPORT_SCHEMA)
    if all(r["passed"] for r in rows):
        make_fact(staged).write.parquet(f"{vdir}/{fact_name}", compression=TB.COMPRESSION)
        TB.commit_version(spark, path, vdir)
    elif raise_on_failure:
        Q.require(rows)
    return result


def build_ride_star(spark: SparkSession, raw: DataFrame, root: str, corrected: bool = False, raise_on_failure: bool = True) -> DataFrame:
    """Stage the ride dimensions, gate them, then build and publish the star together.

    Returns the four-row gate report.  When a gate fails nothing is published, the
    previously published star stays, and ``QualityCheckError`` is raised unless
    ``raise_on_failure`` is false.
    """
    raw = raw.select(*RIDE_NAMES)
    if corrected:
        dims = {
            "dim_requests_corrected": R.dim_requests_corrected(raw),
            "dim_rides_corrected": R.dim_rides_corrected(raw),
            "dim_dates_corrected": R.dim_dates(raw, corrected=True),
        }

        def fact(s):
            return R.fact_daily_rides_corrected(R.dim_rides(raw), s["dim_requests_corrected"])

        fact_name, path = "fact_daily_rides_corrected", f"{root}/ride_star_corrected"
    else:
        dims = {"dim_requests": R.dim_requests(raw), "dim_rides": R.dim_rides(raw), "dim_dates": R.dim_dates(raw)}

        def fact(s):
            return R.fact_daily_rides(s["dim_rides"], s["dim_requests"])

        fact_name, path = "fact_daily_rides", f"{root}/ride_star"
    return _gated_build(spark, raw, "taxi_rides", dims, fact_name, fact, path, raise_on_failure)


def publish_ride_star(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Build a ride star whose ids are unique on any rides, publish it and read its daily fact back.

    Raises ``QualityCheckError``, and publishes nothing, when a gate fails: an empty raw table.
    """
    raw, path = raw.select(*RIDE_NAMES), f"{root}/ride_star_latest"
    dims = {"dim_requests": R.distinct_requests(raw), "dim_rides": R.latest_rides(raw), "dim_dates": R.dim_dates(raw, corrected=True)}
    _gated_build(spark, raw, "taxi_rides", dims, "fact_daily_rides", lambda s: R.fact_latest_rides(s["dim_rides"]), path, raise_on_failure=True)
    return TB.read_table(spark, path, "fact_daily_rides")


def build_expense_star(spark: SparkSession, raw: DataFrame, root: str, corrected: bool = False, raise_on_failure: bool = True) -> DataFrame:
    """The same gated build for the expense star (cost centres, paths, expenses, monthly fact)."""
    raw = raw.select(*EXPENSE_NAMES)
    dims = {"dim_cost_centers": E.dim_cost_centers(raw), "dim_cost_centers_relationship": E.dim_cost_centers_relationship(raw)}
    if corrected:
        dims["dim_expenses_corrected"] = E.dim_expenses_corrected(raw)

        def fact(s):
            return E.fact_monthly_expenses_corrected(raw)

        fact_name, path = "fact_monthly_expenses_corrected", f"{root}/expense_star_corrected"
    else:
        dims["dim_expenses"] = E.dim_expenses(raw)

        def fact(s):
            return E.fact_monthly_expenses(s["dim_expenses"], s["dim_cost_centers_relationship"])

        fact_name, path = "fact_monthly_expenses", f"{root}/expense_star"
    return _gated_build(spark, raw, "public_expenses", dims, fact_name, fact, path, raise_on_failure)


def publish_expense_star(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Build, gate and publish a star over ``records`` (organizacao and the raw expense columns); read its fact back.

    Organisations stay apart, and ids are unique even where codes are missing.  Raises
    ``QualityCheckError``, and publishes nothing, when a gate fails: no records.
    """
    path = f"{root}/expense_star_by_organisation"
    dims = {"dim_cost_centers": E.dim_cost_centers(records), "dim_paths": E.distinct_paths(records), "dim_expenses": E.expenses_by_organisation(records)}
    _gated_build(spark, records, "expense_months", dims, "fact_monthly_expenses", lambda s: E.fact_organisation_expenses(s["dim_expenses"]), path, raise_on_failure=True)
    return TB.read_table(spark, path, "fact_monthly_expenses")
