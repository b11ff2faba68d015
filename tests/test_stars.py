"""Gated star builds, table publishing and the hand-worked cases of the builders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendmart.contracts import EXPENSE_SCHEMA, RIDE_SCHEMA
from spendmart.jobs import expense_star, stars
from spendmart.operators import tables as TB
from spendmart.operators.quality import QualityCheckError, unique_key_report
from spendmart.plans import expenses as E
from spendmart.plans import pipelines as PL
from spendmart.plans import rides as R
from spendmart.session import new_run_dir
from tests.compare import bag, duckdb_rows


def _ride(base, qru, agency, requested, approved, started, ended, km, fare, lon, reason="r"):
    day = dt.date(2022, 8, 7)

    def ts(t, d=day):
        return None if t is None else dt.datetime.combine(d, dt.time.fromisoformat(t))

    row = {f.name: None for f in RIDE_SCHEMA.fields}
    row.update(
        base_origem=base, qru_corrida=qru, nome_orgao=agency, motivo_corrida=reason,
        data_abertura=ts(requested), data_despacho=ts(approved), data_inicio=ts(started), data_final=ts(ended),
        km_total=Decimal(km), valor_corrida=Decimal(fare), destino_efetivo_longitude=None if lon is None else Decimal(lon),
    )
    return row


@pytest.fixture
def hand_rides(spark):
    # Made-up rides of 2022-08-07 (a Sunday); the fourth is requested on Monday.
    rows = [
        _ride("DF", 1, "Min A", "10:00:59", "10:01:00", "10:10:50", "10:20:10", "5.00", "10.00", "-47.90"),
        _ride("DF", 2, "Min A", "11:00:00", "11:02:30", "11:10:00", "11:15:59", "2.50", "10.01", None),
        _ride("RJ", 1, "Min B", "12:00:00", None, "12:10:00", "12:18:00", "1.00", "10.01", "-43.20"),
        _ride("DF", 4, "Min B", "09:00:00", None, None, None, "0.00", "0.00", None),
        _ride("SP", 1, "Min A", "10:00:59", "10:01:00", "10:10:50", "10:20:10", "5.00", "10.00", "-47.90"),
    ]
    rows[3]["data_abertura"] = dt.datetime(2022, 8, 8, 9, 0, 0)
    return spark.createDataFrame([tuple(r[f.name] for f in RIDE_SCHEMA.fields) for r in rows], RIDE_SCHEMA)


def test_hand_worked_rides(hand_rides):
    import hashlib

    req = R.dim_requests(hand_rides)
    assert req.count() == 4
    ids = {r["id"] for r in req.collect()}
    assert hashlib.sha256(b"2022-08-07 10:00:59Min A").hexdigest() in ids
    rides = R.dim_rides(hand_rides)
    assert {r["id"] for r in rides.collect()} == {
        hashlib.sha256(t.encode()).hexdigest() for t in ["1-47.90", "2UNKNOWN_DESTINATION", "1-43.20"]
    }
    dates = R.dim_dates(hand_rides).collect()
    assert len(dates) == 13
    assert [r["ts"] for r in dates if r["is_weekend"]] == [dt.datetime(2022, 8, 8, 9, 0, 0)]
    fact = R.fact_daily_rides(rides, req).collect()
    assert [tuple(r) for r in fact] == [
        (dt.date(2022, 8, 7), 3, 3, Decimal("30.02"), Decimal("10.0066"), 7, 1, Decimal("10.00"), Decimal("2.83"))
    ]


def test_request_collision_fails_gate(spark, hand_rides):
    extra = hand_rides.limit(1).withColumn("motivo_corrida", F.lit("other"))
    raw = hand_rides.unionByName(extra)
    assert R.dim_requests(raw).count() == 5
    root = new_run_dir(spark, "test-gate")
    with pytest.raises(QualityCheckError):
        PL.build_ride_star(spark, raw, root)
    assert not TB.table_exists(spark, f"{root}/ride_star")


def _expense(n4, n5, n6, n7, nature, amount):
    row = {f.name: None for f in EXPENSE_SCHEMA.fields}
    row.update(
        co_siorg_n04=n4, co_siorg_n05=n5, co_siorg_n06=n6, co_siorg_n07=n7, co_natureza_despesa_deta=nature,
        va_custo=Decimal(amount), an_referencia=2022, me_referencia=1, co_situacao_icc="S1",
    )
    return tuple(row[f.name] for f in EXPENSE_SCHEMA.fields)


@pytest.fixture
def hand_expenses(spark):
    # Made-up expenses of January 2022 under one situation code.
    rows = [
        _expense("1", "10", "100", "1000", "A", "100.00"),
        _expense("1", "10", "-9", "-9", "B", "50.00"),
        _expense("1", "-9", "100", "-9", "C", "30.00"),
        _expense("1", "10", "100", "-9", "D", "-5.00"),
        _expense("1", "10", "-9", "-9", "A", "70.00"),
        _expense("-9", "-9", "-9", "-9", "E", "7.00"),
    ]
    return spark.createDataFrame(rows, EXPENSE_SCHEMA)


def test_hand_worked_expenses(hand_expenses):
    assert {r["id"] for r in E.dim_cost_centers(hand_expenses).collect()} == {"1000", "10", "100", ""}
    paths = {tuple(r[1:]) for r in E.dim_cost_centers_relationship(hand_expenses).collect()}
    assert paths == {
        ("1", "10", "100", "1000"), ("1", "10", "10", "10"), ("1", "1", "100", "100"),
        ("1", "10", "100", "100"), ("-9", "-9", "-9", "-9"),
    }
    dim = E.dim_expenses(hand_expenses).collect()
    assert len(dim) == 4 and sum(r["expense_value"] for r in dim) == Decimal("157.00")
    fact = {tuple(r[2:6]): r["total_expense"] for r in E.fact_monthly_expenses(
        E.dim_expenses(hand_expenses), E.dim_cost_centers_relationship(hand_expenses)).collect()}
    assert fact == {
        ("1", "10", "10", "10"): Decimal("120.00"), ("1", "1", "100", "100"): Decimal("30.00"),
        ("1", "10", "100", "100"): Decimal("30.00"), ("-9", "-9", "-9", "-9"): Decimal("7.00"),
    }
    corrected = E.fact_monthly_expenses_corrected(hand_expenses).agg(F.sum("total_expense")).first()[0]
    assert corrected == Decimal("257.00")


def test_expense_star_publishes_together(spark, small_dir):
    root = new_run_dir(spark, "test-star")
    raw = spark.read.parquet(f"{small_dir}/public_expenses.parquet")
    report = PL.build_expense_star(spark, raw, root, raise_on_failure=False).collect()
    assert len(report) == 4
    if all(r["passed"] for r in report):
        fact = TB.read_table(spark, f"{root}/expense_star", "fact_monthly_expenses")
        assert bag(fact.collect()) == bag(expense_star.fact_monthly_expenses(spark, small_dir).collect())
        before = bag(fact.collect())
        bad = raw.limit(1).withColumn("co_situacao_icc", F.lit(None).cast("string")).withColumn("va_custo", F.lit(1).cast("decimal(16,2)"))
        failing = raw.unionByName(bad).unionByName(bad)
        PL.build_expense_star(spark, failing, root, raise_on_failure=False)
        assert bag(TB.read_table(spark, f"{root}/expense_star", "fact_monthly_expenses").collect()) == before


def test_replace_table(spark, small_dir):
    root = new_run_dir(spark, "test-replace")
    path = f"{root}/t"
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    TB.replace_table(spark, df, path)
    staged = TB.stage_version(spark, path)
    spark.range(3).write.parquet(f"{staged}/data")
    assert TB.read_table(spark, path).count() == 10
    TB.replace_table(spark, TB.read_table(spark, path), path)
    assert sorted(map(tuple, TB.read_table(spark, path).collect())) == sorted(map(tuple, df.collect()))
    TB.replace_table(spark, df.limit(0), path)
    empty = TB.read_table(spark, path)
    assert empty.count() == 0 and empty.columns == ["id", "x"]
    from spendmart.jobs import ride_star

    assert bag(stars.replace_table(spark, small_dir).collect()) == bag(ride_star.dim_dates(spark, small_dir).collect())


def test_checks_match_counts(spark, small_dir):
    got = {r["table_name"]: (r["row_count"], r["passed"]) for r in stars.check_not_empty(spark, small_dir).collect()}
    for t in stars.RAW_TABLES:
        _, [(n,)] = duckdb_rows(small_dir, f"SELECT count(*) FROM {t}")
        assert got[t] == (n, n > 0)
    uniq = {r["table_name"]: r for r in stars.check_unique_key(spark, small_dir).collect()}
    assert set(uniq) == {"dim_requests", "dim_rides", "dim_dates", "dim_cost_centers", "dim_cost_centers_relationship", "dim_expenses"}
    assert all(r["passed"] == (r["row_count"] == r["distinct_count"]) for r in uniq.values())


SQL_CASES = [
    ("check_not_empty", stars.CHECK_NOT_EMPTY_SQL),
    ("check_unique_key", stars.CHECK_UNIQUE_KEY_SQL),
    ("build_ride_star", stars.BUILD_RIDE_STAR_SQL),
    ("build_expense_star", stars.BUILD_EXPENSE_STAR_SQL),
    ("build_ride_star_corrected", stars.BUILD_RIDE_STAR_CORRECTED_SQL),
    ("build_expense_star_corrected", stars.BUILD_EXPENSE_STAR_CORRECTED_SQL),
    ("replace_table", stars.REPLACE_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_reports_match_reference_sql(spark, scale, name, sql):
    from tests.compare import assert_same
    from tests.conftest import data_dir

    tables = data_dir(scale)
    assert_same(getattr(stars, name)(spark, tables), tables, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expense_queries_match_reference_sql(spark, scale):
    from tests.compare import assert_same
    from tests.conftest import data_dir

    tables = data_dir(scale)
    assert_same(expense_star.expenses_for_period(spark, tables), tables, expense_star.EXPENSES_FOR_PERIOD_SQL)
    assert_same(expense_star.dim_cost_centers(spark, tables), tables, expense_star.DIM_COST_CENTERS_SQL)


def test_empty_raw_table_fails_naming_it(spark, hand_rides):
    root = new_run_dir(spark, "test-empty")
    with pytest.raises(QualityCheckError, match="taxi_rides"):
        PL.build_ride_star(spark, hand_rides.limit(0), root)
    assert not TB.table_exists(spark, f"{root}/ride_star")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_ride_star_matches_reference_sql(spark, scale):
    from tests.compare import assert_same
    from tests.conftest import data_dir

    assert_same(stars.publish_ride_star(spark, data_dir(scale)), data_dir(scale), stars.PUBLISH_RIDE_STAR_SQL)


def test_published_ride_star_needs_rides(spark, hand_rides):
    root = new_run_dir(spark, "test")
    with pytest.raises(QualityCheckError, match="taxi_rides"):
        PL.publish_ride_star(spark, hand_rides.limit(0), root)
    assert not TB.table_exists(spark, f"{root}/ride_star_latest")
    PL.publish_ride_star(spark, hand_rides, root)
    rides = TB.read_table(spark, f"{root}/ride_star_latest", "dim_rides")
    assert rides.count() == TB.read_table(spark, f"{root}/ride_star_latest", "fact_daily_rides").agg(F.sum("rides_count")).first()[0]


def test_hash_ids_are_stored_and_compared_as_half_their_text(spark, tmp_path):
    ids = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    folder = TB.replace_table(spark, ids, f"{tmp_path}/ids")
    assert sum(f.stat().st_size for f in Path(folder).glob("data/*.parquet")) < 45 * 20_000
    # Made-up ids that would be equal if only some were read as bytes.
    texts = spark.createDataFrame([("61",), ("a",), ("AB",), ("ab",), ("ab\n",), ("",), ("0",), ("00",), ("ab",), (None,)], "id string")
    for table, distinct in ((ids, 20_000), (texts, 8)):
        assert unique_key_report(table, "t").first()["distinct_count"] == distinct
