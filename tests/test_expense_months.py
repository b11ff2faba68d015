"""The lasting expense table: each load owns its records, whatever the history.  All records are made up."""

from __future__ import annotations
from spendmart.operators import tables as TB
from spendmart.plans import expense_months as EM
from spendmart.session import new_run_dir
from tests.test_expense_refetch import PAGES, page, record


def stored(spark, root):
    return sorted((r["organizacao"], r["co_situacao_icc"], str(r["va_custo"]), r["changed_in_run"]) for r in EM.read_months(spark, root).collect())


def test_a_load_replaces_its_own_records_only(spark):
    root, later_root = new_run_dir(spark, "test-months"), new_run_dir(spark, "test-months")
    same = record("10", "5.00")
    first = [page("x", 0, 1, record("10", "1.00")), page("y", 0, 1, same), page("z", 0, 1, same, more=True)]
    EM.sync_months(spark, spark.createDataFrame(first, PAGES), root, 1)
    assert stored(spark, root) == [("x", "10", "1.00", 1), ("y", "10", "5.00", 1)]
    too_bad = ", ".join([record("9", '"x"')] * 20)
    later = [*first, page("x", 0, 2, record("10", "2.00")), page("y", 0, 2, same), page("z", 1, 2, too_bad)]
    pages = spark.createDataFrame(later, PAGES)
    EM.sync_months(spark, pages, root, 2)
    assert stored(spark, root) == [("x", "10", "2.00", 2), ("y", "10", "5.00", 1)]
    versions = TB.committed_versions(spark, EM.months_path(root))
    EM.sync_months(spark, pages, root, 3)
    assert TB.committed_versions(spark, EM.months_path(root)) == versions
    outcomes = {(r["run"], r["organizacao"]): r["outcome"] for r in TB.read_table(spark, EM.months_path(root), "outcomes").collect()}
    assert outcomes == {(1, "x"): "applied", (1, "y"): "applied", (1, "z"): "incomplete", (2, "x"): "applied", (2, "y"): "applied", (2, "z"): "over_budget"}
    EM.sync_months(spark, pages, later_root, 1)
    assert [r[:3] for r in stored(spark, later_root)] == [r[:3] for r in stored(spark, root)]
    emptied = [*later, page("x", 0, 3, "")]
    EM.sync_months(spark, spark.createDataFrame(emptied, PAGES), root, 4)
    assert stored(spark, root) == [("y", "10", "5.00", 1)]
