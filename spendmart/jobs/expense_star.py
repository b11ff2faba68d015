"""Expense jobs: hierarchy reads, the cost-centre and expense dimensions and the monthly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.contracts import EXPENSE_NAMES
from spendmart.operators.dedup import positive
from spendmart.plans import expenses as E
from spendmart.session import read_input


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "public_expenses").select(*EXPENSE_NAMES)


def latest_period(df: DataFrame, year: str = "an_referencia", month: str = "me_referencia") -> tuple[int, int]:
    """The newest (year, month) present, found by one aggregate."""
    row = df.agg(F.max(F.struct(F.col(year).alias("y"), F.col(month).alias("m"))).alias("p")).first()
    if row is None or row["p"] is None:
        raise ValueError("no period present")
    return int(row["p"]["y"]), int(row["p"]["m"])


def positive_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw expense rows with a positive amount."""
    return positive(_raw(spark, tables_dir), "va_custo")


def expenses_for_period(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """One reference month of the raw expense table (the newest one by default).

    The period columns are plain filters, so Parquet row groups outside the month
    are skipped; a table partitioned by year and month is pruned to one folder.
    """
    raw = _raw(spark, tables_dir)
    if year is None or month is None:
        year, month = latest_period(raw)
    return raw.where((F.col("an_referencia") == year) & (F.col("me_referencia") == month))


def expense_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.expense_surrogate_keys(_raw(spark, tables_dir))


def deepest_cost_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.deepest_cost_center(_raw(spark, tables_dir))


def sentinel_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.sentinel_levels(_raw(spark, tables_dir))


def dim_cost_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.dim_cost_centers(_raw(spark, tables_dir))


def dim_cost_centers_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.dim_cost_centers_relationship(_raw(spark, tables_dir))


def expense_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.expense_settlement(_raw(spark, tables_dir))


def cost_center_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.cost_center_history(_raw(spark, tables_dir))


def dim_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.dim_expenses(_raw(spark, tables_dir))


def dim_expenses_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.dim_expenses_corrected(_raw(spark, tables_dir))


def join_expenses_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return E.join_expenses_hierarchy(E.dim_expenses(raw), E.dim_cost_centers_relationship(raw))


def fact_monthly_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return E.fact_monthly_expenses(E.dim_expenses(raw), E.dim_cost_centers_relationship(raw))


def fact_monthly_expenses_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.fact_monthly_expenses_corrected(_raw(spark, tables_dir))


def expense_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.expense_key_conflicts(_raw(spark, tables_dir))


def leaves_with_many_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.leaves_with_many_paths(_raw(spark, tables_dir))


def monthly_top_unit_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly positive spend per top-level unit with its year-to-date total."""
    return E.monthly_top_unit_spend(_raw(spark, tables_dir))


# Reference SQL (DuckDB dialect, over a view named public_expenses).

def _present(code: str) -> str:
    return f"({code} IS NOT NULL AND {code} <> '-9')"


def _when(code: str, value: str) -> str:
    return f"CASE WHEN {_present(code)} THEN {value} END"


_LEAF = "coalesce(" + ", ".join(_when(f"co_siorg_n0{i}", f"co_siorg_n0{i}") for i in (7, 6, 5, 4))
LEAF_CODE_SQL = _LEAF + ", '')"
_COST_CENTER_SQL = _LEAF + ", co_siorg_n04)"
_LEAF_NAME_SQL = "coalesce(" + ", ".join(_when(f"co_siorg_n0{i}", f"ds_siorg_n0{i}") for i in (7, 6, 5, 4)) + ", '')"
_L1 = "co_siorg_n04"
_L2 = f"CASE WHEN {_present('co_siorg_n05')} THEN co_siorg_n05 ELSE {_L1} END"
_L3 = f"CASE WHEN {_present('co_siorg_n06')} THEN co_siorg_n06 ELSE {_L2} END"
_L4 = f"CASE WHEN {_present('co_siorg_n07')} THEN co_siorg_n07 ELSE {_L3} END"
_PATH_SQL = (
    f"{_L1} AS first_level_cost_center, {_L2} AS second_level_cost_center, "
    f"{_L3} AS third_level_cost_center, {_L4} AS fourth_level_cost_center"
)
_PATH_ID = "sha256(first_level_cost_center || second_level_cost_center || third_level_cost_center || fourth_level_cost_center)"
_EXPENSE_ID = (
    "sha256(co_situacao_icc || co_natureza_despesa_deta || CAST(me_referencia AS VARCHAR) || "
    "CAST(an_referencia AS VARCHAR) || co_natureza_despesa_deta)"
)
_KEY = "co_situacao_icc, co_natureza_despesa_deta, me_referencia, an_referencia"

POSITIVE_EXPENSES_SQL = "SELECT * FROM public_expenses WHERE va_custo > 0"

EXPENSE_SURROGATE_KEYS_SQL = f"""
SELECT {_KEY}, {_EXPENSE_ID} AS expense_id, {_PATH_ID} AS path_id
FROM (SELECT *, {_PATH_SQL} FROM public_expenses)
"""

DEEPEST_COST_CENTER_SQL = f"""
SELECT co_siorg_n04, ds_siorg_n04, co_siorg_n05, ds_siorg_n05, co_siorg_n06, ds_siorg_n06, co_siorg_n07, ds_siorg_n07,
  {LEAF_CODE_SQL} AS leaf_code, {_LEAF_NAME_SQL} AS leaf_name, {_COST_CENTER_SQL} AS cost_center
FROM public_expenses
"""

SENTINEL_LEVELS_SQL = "SELECT " + ", ".join(
    f"{_when(f'co_siorg_n0{i}', f'co_siorg_n0{i}')} AS code_n0{i}, {_when(f'co_siorg_n0{i}', f'ds_siorg_n0{i}')} AS name_n0{i}"
    for i in (4, 5, 6, 7)
) + ", me_referencia, an_referencia, va_custo FROM public_expenses"

DIM_COST_CENTERS_SQL = f"""
SELECT id, min(name) AS name FROM (SELECT {LEAF_CODE_SQL} AS id, {_LEAF_NAME_SQL} AS name FROM public_expenses) GROUP BY id
"""

DIM_COST_CENTERS_RELATIONSHIP_SQL = f"""
SELECT {_PATH_ID} AS id, * FROM (SELECT DISTINCT {_PATH_SQL} FROM public_expenses)
"""

DIM_EXPENSES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY reference_year ASC NULLS FIRST, reference_month ASC NULLS FIRST,
    cost_center ASC NULLS FIRST, expense_category ASC NULLS FIRST, expense_detail ASC NULLS FIRST,
    expense_value ASC NULLS FIRST) AS rn
  FROM (SELECT {_EXPENSE_ID} AS id, an_referencia AS reference_year, me_referencia AS reference_month,
      {_COST_CENTER_SQL} AS cost_center, no_esfera_orcamentaria AS expense_category,
      no_natureza_despesa_deta AS expense_detail, va_custo AS expense_value
    FROM public_expenses WHERE va_custo > 0)) WHERE rn = 1
"""

JOIN_EXPENSES_HIERARCHY_SQL = f"""
SELECT e.id AS expense_id, e.reference_year, e.reference_month, e.cost_center, e.expense_category, e.expense_detail,
  e.expense_value, p.first_level_cost_center, p.second_level_cost_center, p.third_level_cost_center,
  p.fourth_level_cost_center, p.id AS path_id
FROM ({DIM_EXPENSES_SQL}) e LEFT JOIN ({DIM_COST_CENTERS_RELATIONSHIP_SQL}) p ON e.cost_center = p.fourth_level_cost_center
"""

FACT_MONTHLY_EXPENSES_SQL = f"""
SELECT reference_year, reference_month, first_level_cost_center, second_level_cost_center, third_level_cost_center,
  fourth_level_cost_center, CAST(sum(expense_value) AS DECIMAL(26,2)) AS total_expense
FROM ({JOIN_EXPENSES_HIERARCHY_SQL}) GROUP BY ALL
"""

FACT_MONTHLY_EXPENSES_CORRECTED_SQL = f"""
SELECT an_referencia AS reference_year, me_referencia AS reference_month, first_level_cost_center,
  second_level_cost_center, third_level_cost_center, fourth_level_cost_center,
  CAST(sum(va_custo) AS DECIMAL(26,2)) AS total_expense
FROM (SELECT *, {_PATH_SQL} FROM public_expenses WHERE va_custo > 0) GROUP BY ALL
"""

EXPENSE_KEY_CONFLICTS_SQL = f"""
SELECT {_KEY}, count(DISTINCT cost_center) AS cost_centers, count(*) AS row_count,
  CAST(sum(va_custo) AS DECIMAL(26,2)) AS positive_total
FROM (SELECT *, {_COST_CENTER_SQL} AS cost_center FROM public_expenses WHERE va_custo > 0)
GROUP BY {_KEY} HAVING count(DISTINCT cost_center) > 1
"""

LEAVES_WITH_MANY_PATHS_SQL = f"""
SELECT fourth_level_cost_center, count(*) AS paths FROM (SELECT DISTINCT {_PATH_SQL} FROM public_expenses)
GROUP BY fourth_level_cost_center HAVING count(*) > 1
"""

EXPENSES_FOR_PERIOD_SQL = """
SELECT * FROM public_expenses
WHERE an_referencia * 100 + me_referencia = (SELECT max(an_referencia * 100 + me_referencia) FROM public_expenses)
"""

MONTHLY_TOP_UNIT_SPEND_SQL = """
SELECT *, CAST(sum(month_spend) OVER (PARTITION BY top_unit, reference_year ORDER BY reference_month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(26,2)) AS year_to_date_spend
FROM (SELECT co_siorg_n04 AS top_unit, an_referencia AS reference_year, me_referencia AS reference_month,
    CAST(sum(va_custo) AS DECIMAL(26,2)) AS month_spend
  FROM public_expenses WHERE va_custo > 0 GROUP BY ALL)
"""

EXPENSE_SETTLEMENT_SQL = """
SELECT reference_year, reference_month, lag_months, amount,
  CAST(sum(amount) OVER so_far AS DECIMAL(26,2)) AS cumulative_amount,
  CAST(sum(amount) OVER so_far AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY reference_year, reference_month) AS DOUBLE), 0) AS settled_share
FROM (SELECT an_referencia AS reference_year, me_referencia AS reference_month,
    CAST(12 * an_emissao + me_emissao - 12 * an_referencia - me_referencia AS INT) AS lag_months,
    CAST(sum(coalesce(va_custo, 0)) AS DECIMAL(26,2)) AS amount
  FROM public_expenses GROUP BY ALL)
WINDOW so_far AS (PARTITION BY reference_year, reference_month ORDER BY lag_months NULLS LAST ROWS UNBOUNDED PRECEDING)
"""

COST_CENTER_HISTORY_SQL = """
WITH pairs AS (
  SELECT co_siorg_n05 AS unit, co_siorg_n04 AS parent, make_date(an_referencia, me_referencia, 1) AS m FROM public_expenses
  UNION ALL SELECT co_siorg_n06, co_siorg_n05, make_date(an_referencia, me_referencia, 1) FROM public_expenses
  UNION ALL SELECT co_siorg_n07, co_siorg_n06, make_date(an_referencia, me_referencia, 1) FROM public_expenses),
counted AS (SELECT unit, parent, m, count(*) AS n FROM pairs WHERE unit <> '-9' AND parent <> '-9' GROUP BY ALL),
months AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY unit, m ORDER BY n DESC, parent) = 1),
moves AS (SELECT * FROM months QUALIFY parent IS DISTINCT FROM lag(parent) OVER (PARTITION BY unit ORDER BY m))
SELECT unit AS cost_center, parent AS parent_cost_center, m AS valid_from,
  lead(m) OVER (PARTITION BY unit ORDER BY m) - 1 AS valid_to
FROM moves
"""
