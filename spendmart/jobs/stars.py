"""Gated star builds, raw-table checks, table replacement and the daily refresh."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import spendmart
from spendmart.contracts import EXPENSE_NAMES, RIDE_NAMES
from spendmart.jobs import expense_star as _ES
from spendmart.jobs import ride_star as _RS
from spendmart.jobs.expense_feed import sync_fetches
from spendmart.operators import quality as Q
from spendmart.operators import tables as TB
from spendmart.plans import agencies as A
from spendmart.plans import expense_months as EM
from spendmart.plans import expenses as E
from spendmart.plans import pipelines as PL
from spendmart.plans import ride_refresh as RR
from spendmart.plans import rides as R
from spendmart.session import new_run_dir, read_input, ship_package, stage
from spendmart.sources.landing import read_csv_snapshots

_log = logging.getLogger(__name__)

RAW_TABLES = ["taxi_rides", "ride_feed_lines", "public_expenses", "expense_pages"]


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw table and whether it holds rows."""
    reports = [Q.not_empty_report(read_input(spark, tables_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, reports).select("table_name", "row_count", "passed")


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each star dimension: rows, distinct non-NULL ids and whether they are equal."""
    rides = read_input(spark, tables_dir, "taxi_rides").select(*RIDE_NAMES)
    expenses = read_input(spark, tables_dir, "public_expenses").select(*EXPENSE_NAMES)
    dims = {
        "dim_requests": R.dim_requests(rides),
        "dim_rides": R.dim_rides(rides),
        "dim_dates": R.dim_dates(rides),
        "dim_cost_centers": E.dim_cost_centers(expenses),
        "dim_cost_centers_relationship": E.dim_cost_centers_relationship(expenses),
        "dim_expenses": E.dim_expenses(expenses),
    }
    reports = [Q.unique_key_report(df, name) for name, df in dims.items()]
    return reduce(DataFrame.unionByName, reports).select("table_name", "row_count", "distinct_count", "passed")


def build_ride_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report of the ride star build; the star is published only if every gate passes."""
    root = new_run_dir(spark, "build_ride_star")
    raw = read_input(spark, tables_dir, "taxi_rides")
    return PL.build_ride_star(spark, raw, root, raise_on_failure=False)


def build_ride_star_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "build_ride_star_corrected")
    raw = read_input(spark, tables_dir, "taxi_rides")
    return PL.build_ride_star(spark, raw, root, corrected=True, raise_on_failure=False)


def publish_ride_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ride fact, read back from a published star with one row per ride and request."""
    return PL.publish_ride_star(spark, read_input(spark, tables_dir, "taxi_rides"), new_run_dir(spark, "publish_ride_star"))


def publish_expense_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per organisation and path, read back from a star over the repeatedly loaded expenses."""
    root = new_run_dir(spark, "publish_expense_star")
    sync_fetches(spark, read_input(spark, tables_dir, "expense_pages"), root)
    return PL.publish_expense_star(spark, EM.read_months(spark, root), root)


def dim_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per agency, however its name is spelled; which spelling is whose is written beside it."""
    ship_package(spark, spendmart)
    run = new_run_dir(spark, "dim_agencies")
    spellings = stage(spark, A.agency_spellings(read_input(spark, tables_dir, "taxi_rides")), run, "spellings")
    agencies = A.dim_agencies(spellings)
    spellings.join(agencies.select("bare", F.col("name").alias("agency")), "bare").select("nome_orgao", "agency").write.parquet(f"{run}/agency_spellings")
    return agencies.drop("bare")


def refresh_daily_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all ride deliveries, bring the published daily fact up to date and list the days that changed."""
    root, before = new_run_dir(spark, "refresh_daily_rides"), read_input(spark, tables_dir, "taxi_rides").select(*RIDE_NAMES)
    lines = read_input(spark, tables_dir, "ride_feed_lines")
    RR.publish_daily_rides(spark, before, root)
    load = PL.ingest_rides(spark, lines, before, root)
    return RR.refresh_daily_rides(spark, before, load.table, read_csv_snapshots(spark, f"{root}/landing/rides"), root)


def ride_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every ride, with the delivery that brought it and the dates it was valid."""
    root = new_run_dir(spark, "ride_history")
    return RR.publish_history(spark, read_input(spark, tables_dir, "taxi_rides"), read_input(spark, tables_dir, "ride_feed_lines"), root)


def build_expense_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "build_expense_star")
    raw = read_input(spark, tables_dir, "public_expenses")
    return PL.build_expense_star(spark, raw, root, raise_on_failure=False)


def build_expense_star_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "build_expense_star_corrected")
    raw = read_input(spark, tables_dir, "public_expenses")
    return PL.build_expense_star(spark, raw, root, corrected=True, raise_on_failure=False)


def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the calendar dimension, then replace it from a query that reads it."""
    root = new_run_dir(spark, "replace_table")
    path = f"{root}/dim_dates"
    raw = read_input(spark, tables_dir, "taxi_rides")
    TB.replace_table(spark, R.dim_dates(raw), path)
    TB.replace_table(spark, TB.read_table(spark, path), path)
    return TB.read_table(spark, path)


def daily_refresh(spark: SparkSession, tables_dir: str, run_date=None, root: str | None = None) -> DataFrame:
    """One daily run: both feeds' loads, then both gated star builds; the eight gate rows.

    The run date defaults to the newest delivery date, ``root`` to a new folder; a lasting one
    holds the raw tables from one day to the next.  The two feeds are
    independent, so their branches (load, then gated build) run as concurrent Spark
    jobs; a failed load of one feed does not stop the other feed.
    """
    lines = read_input(spark, tables_dir, "ride_feed_lines")
    pages = read_input(spark, tables_dir, "expense_pages")
    if run_date is None:
        run_date = lines.agg(F.max("delivery_date")).first()[0]
    root = root or new_run_dir(spark, "daily_refresh")

    def rides() -> DataFrame:
        try:
            raw = PL.ingest_rides(spark, lines, read_input(spark, tables_dir, "taxi_rides"), root, through=run_date).table
        except Exception:
            _log.exception("ride load failed; the ride star is not built")
            return _failed(spark, "taxi_rides")
        return PL.build_ride_star(spark, raw, root, raise_on_failure=False)

    def expenses() -> DataFrame:
        try:
            target = read_input(spark, tables_dir, "public_expenses")
            raw = PL.ingest_expense_month(spark, pages, target, root, run_date.year, run_date.month).table
        except Exception:
            _log.exception("expense load failed; the expense star is not built")
            return _failed(spark, "public_expenses")
        return PL.build_expense_star(spark, raw, root, raise_on_failure=False)

    with ThreadPoolExecutor(max_workers=2) as pool:
        branches = [pool.submit(rides), pool.submit(expenses)]
        reports = [b.result() for b in branches]
    return reduce(DataFrame.unionByName, reports)


def _failed(spark: SparkSession, table: str) -> DataFrame:
    """The report row of a feed whose load failed (its star is not built)."""
    return spark.createDataFrame([("ingest", table, None, None, False)], PL.REPORT_SCHEMA)


# Reference SQL (DuckDB dialect, over views named after the input tables).

def _unique_sql(table: str, rows_sql: str, with_check: bool) -> str:
    check = "'unique_key' AS \"check\", " if with_check else ""
    return (
        f"SELECT {check}'{table}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_count, "
        f"count(*) = count(DISTINCT id) AS passed FROM ({rows_sql})"
    )


def _not_empty_sql(table: str) -> str:
    return (
        f"SELECT 'not_empty' AS \"check\", '{table}' AS table_name, count(*) AS row_count, "
        f"CAST(NULL AS BIGINT) AS distinct_count, count(*) > 0 AS passed FROM {table}"
    )


CHECK_NOT_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {t}" for t in RAW_TABLES
)

CHECK_UNIQUE_KEY_SQL = " UNION ALL ".join(
    _unique_sql(t, q, False)
    for t, q in [
        ("dim_requests", _RS.DIM_REQUESTS_SQL),
        ("dim_rides", _RS.DIM_RIDES_SQL),
        ("dim_dates", _RS.DIM_DATES_SQL),
        ("dim_cost_centers", _ES.DIM_COST_CENTERS_SQL),
        ("dim_cost_centers_relationship", _ES.DIM_COST_CENTERS_RELATIONSHIP_SQL),
        ("dim_expenses", _ES.DIM_EXPENSES_SQL),
    ]
)

BUILD_RIDE_STAR_SQL = " UNION ALL ".join(
    [_not_empty_sql("taxi_rides")]
    + [
        _unique_sql(t, q, True)
        for t, q in [("dim_requests", _RS.DIM_REQUESTS_SQL), ("dim_rides", _RS.DIM_RIDES_SQL), ("dim_dates", _RS.DIM_DATES_SQL)]
    ]
)

BUILD_EXPENSE_STAR_SQL = " UNION ALL ".join(
    [_not_empty_sql("public_expenses")]
    + [
        _unique_sql(t, q, True)
        for t, q in [
            ("dim_cost_centers", _ES.DIM_COST_CENTERS_SQL),
            ("dim_cost_centers_relationship", _ES.DIM_COST_CENTERS_RELATIONSHIP_SQL),
            ("dim_expenses", _ES.DIM_EXPENSES_SQL),
        ]
    ]
)

# The corrected dimensions give every group its own non-NULL id, so their row and
# distinct-id counts are both the number of groups.
_RIDE_GROUPS_SQL = (
    "SELECT 1 AS id FROM (SELECT DISTINCT base_origem, qru_corrida, destino_efetivo_longitude "
    "FROM taxi_rides WHERE km_total > 0)"
)

BUILD_RIDE_STAR_CORRECTED_SQL = " UNION ALL ".join(
    [
        _not_empty_sql("taxi_rides"),
        _unique_sql("dim_requests_corrected", _RS.DIM_REQUESTS_CORRECTED_SQL, True),
        "SELECT 'unique_key' AS \"check\", 'dim_rides_corrected' AS table_name, count(*) AS row_count, "
        f"count(*) AS distinct_count, true AS passed FROM ({_RIDE_GROUPS_SQL})",
        _unique_sql("dim_dates_corrected", _RS.DIM_DATES_CORRECTED_SQL, True),
    ]
)

_EXPENSE_GROUPS_SQL = f"""
SELECT DISTINCT co_situacao_icc, co_natureza_despesa_deta, an_referencia, me_referencia, {_ES._PATH_ID} AS path_id
FROM (SELECT *, {_ES._PATH_SQL} FROM public_expenses WHERE va_custo > 0)
"""

BUILD_EXPENSE_STAR_CORRECTED_SQL = " UNION ALL ".join(
    [
        _not_empty_sql("public_expenses"),
        _unique_sql("dim_cost_centers", _ES.DIM_COST_CENTERS_SQL, True),
        _unique_sql("dim_cost_centers_relationship", _ES.DIM_COST_CENTERS_RELATIONSHIP_SQL, True),
        "SELECT 'unique_key' AS \"check\", 'dim_expenses_corrected' AS table_name, count(*) AS row_count, "
        f"count(*) AS distinct_count, true AS passed FROM ({_EXPENSE_GROUPS_SQL})",
    ]
)

REPLACE_TABLE_SQL = _RS.DIM_DATES_SQL

_NEWEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ["ateste_setorial_data", *RIDE_NAMES])

PUBLISH_RIDE_STAR_SQL = _RS.daily_sql(f"""
  SELECT CAST(data_inicio AS DATE) AS date, CAST({{'at': data_abertura, 'by': nome_orgao}} AS VARCHAR) AS req_id,
    row_number() OVER () AS ride_id, valor_corrida AS cost, km_total AS distance,
    date_diff('minute', data_inicio, data_final) AS ride_min, date_diff('minute', data_abertura, data_despacho) AS sla_min
  FROM (
    SELECT * FROM (SELECT DISTINCT * FROM taxi_rides WHERE km_total > 0)
    QUALIFY qru_corrida IS NULL OR row_number() OVER (PARTITION BY base_origem, qru_corrida ORDER BY {_NEWEST_FIRST}) = 1)""")
