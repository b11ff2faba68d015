"""Landing replaces only the periods or archives landed, and reads text back exactly."""

from __future__ import annotations

from decimal import Decimal

from spendmart.contracts import EXPENSE_SCHEMA, RIDE_SCHEMA
from spendmart.session import new_run_dir
from spendmart.sources.landing import land_csv_snapshots, land_json_by_period, read_csv_snapshots, read_json_periods


def _expense(month, name, amount):
    row = {f.name: None for f in EXPENSE_SCHEMA.fields}
    row.update(an_referencia=2022, me_referencia=month, no_natureza_despesa_deta=name, va_custo=Decimal(amount))
    return tuple(row[f.name] for f in EXPENSE_SCHEMA.fields)


def test_json_landing_replaces_only_landed_periods(spark):
    # Made-up records; names hold the characters a hand-made encoder would break.
    root = new_run_dir(spark, "test-land-json")
    first = spark.createDataFrame([_expense(1, "a [b] {c}, d", "1.00"), _expense(2, "", "2.50"), _expense(2, None, "3.00")], EXPENSE_SCHEMA)
    land_json_by_period(first, f"{root}/landing")
    second = spark.createDataFrame([_expense(2, 'x "y"', "9.99")], EXPENSE_SCHEMA)
    land_json_by_period(second, f"{root}/landing")
    got = sorted((r["me_referencia"], r["no_natureza_despesa_deta"], r["va_custo"]) for r in read_json_periods(spark, f"{root}/landing").collect())
    assert got == [(1, "a [b] {c}, d", Decimal("1.00")), (2, 'x "y"', Decimal("9.99"))]


def _ride(qru, comment, agency):
    row = {f.name: None for f in RIDE_SCHEMA.fields}
    row.update(base_origem="DF", qru_corrida=qru, conteste_info=comment, nome_orgao=agency)
    return tuple(row[f.name] for f in RIDE_SCHEMA.fields)


def test_csv_snapshot_replaces_only_landed_archives(spark):
    # Made-up rides; comments hold commas, quotes, a carriage return, blanks and accents.
    root = new_run_dir(spark, "test-land-csv")
    rows = [("a.zip", *_ride(1, 'quoted "x", comma\r', " Órgão ")), ("a.zip", *_ride(2, "", "")), ("b.zip", *_ride(3, None, None))]
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("archive", T.StringType())] + list(RIDE_SCHEMA.fields))
    land_csv_snapshots(spark.createDataFrame(rows, schema), f"{root}/landing")
    land_csv_snapshots(spark.createDataFrame([("b.zip", *_ride(4, "new", "B"))], schema), f"{root}/landing")
    got = sorted((r["archive"], r["qru_corrida"], r["conteste_info"], r["nome_orgao"]) for r in read_csv_snapshots(spark, f"{root}/landing").collect())
    assert got == [("a.zip", 1, 'quoted "x", comma\r', " Órgão "), ("a.zip", 2, "", ""), ("b.zip", 4, "new", "B")]
