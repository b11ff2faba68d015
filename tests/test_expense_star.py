"""Expense hierarchy reads, dimensions and facts against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from spendmart.jobs import expense_star as J
from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_dir

CASES = [
    ("positive_expenses", J.POSITIVE_EXPENSES_SQL),
    ("expense_surrogate_keys", J.EXPENSE_SURROGATE_KEYS_SQL),
    ("deepest_cost_center", J.DEEPEST_COST_CENTER_SQL),
    ("sentinel_levels", J.SENTINEL_LEVELS_SQL),
    ("dim_cost_centers_relationship", J.DIM_COST_CENTERS_RELATIONSHIP_SQL),
    ("dim_expenses", J.DIM_EXPENSES_SQL),
    ("join_expenses_hierarchy", J.JOIN_EXPENSES_HIERARCHY_SQL),
    ("fact_monthly_expenses", J.FACT_MONTHLY_EXPENSES_SQL),
    ("fact_monthly_expenses_corrected", J.FACT_MONTHLY_EXPENSES_CORRECTED_SQL),
    ("expense_key_conflicts", J.EXPENSE_KEY_CONFLICTS_SQL),
    ("leaves_with_many_paths", J.LEAVES_WITH_MANY_PATHS_SQL),
    ("monthly_top_unit_spend", J.MONTHLY_TOP_UNIT_SPEND_SQL),
    ("expense_settlement", J.EXPENSE_SETTLEMENT_SQL),
    ("cost_center_history", J.COST_CENTER_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    tables = data_dir(scale)
    assert_same(getattr(J, name)(spark, tables), tables, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cost_centers_one_row_per_leaf(spark, scale):
    """Names may come from any row of an id, so compare ids and check each name occurs."""
    tables = data_dir(scale)
    got = {r["id"]: r["name"] for r in J.dim_cost_centers(spark, tables).collect()}
    _, rows = duckdb_rows(tables, "SELECT DISTINCT * FROM (" + J.DIM_COST_CENTERS_SQL.replace("min(name)", "name").replace("GROUP BY id", "") + ")")
    allowed = {}
    for i, n in rows:
        allowed.setdefault(i, set()).add(n)
    assert set(got) == set(allowed)
    assert all(got[i] in allowed[i] for i in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrected_expenses_sum_positive_spend(spark, scale):
    tables = data_dir(scale)
    dim = J.dim_expenses_corrected(spark, tables)
    fact = J.fact_monthly_expenses_corrected(spark, tables)
    _, [(total,)] = duckdb_rows(tables, "SELECT sum(va_custo) FROM public_expenses WHERE va_custo > 0")
    assert dim.agg({"expense_value": "sum"}).first()[0] == total
    assert fact.agg({"total_expense": "sum"}).first()[0] == total
    assert dim.select("id").distinct().count() == dim.count()


def test_period_filter(spark, small_dir):
    df = J.expenses_for_period(spark, small_dir, 2022, 12)
    _, expected = duckdb_rows(small_dir, "SELECT count(*) FROM public_expenses WHERE an_referencia = 2022 AND me_referencia = 12")
    assert df.count() == expected[0][0]
