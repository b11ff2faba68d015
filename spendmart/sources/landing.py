"""Landing files: CSV snapshots of ride deliveries and JSON expense records per period.

Both replace only what they land: writes use dynamic partition overwrite, so landing
an archive (or a period) again swaps that folder and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmart.contracts import EXPENSE_NAMES, EXPENSE_SCHEMA, RIDE_SCHEMA

# CSV options that keep text exact both ways: RFC-style doubled quotes and no trimming.
# The writer puts NULL as an empty field and '' as a quoted empty field ("").
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
    "lineSep": "\n",  # so that a carriage return is text like any other
    "mode": "FAILFAST",
}


def land_csv_snapshots(df: DataFrame, path: str, by: str = "archive") -> None:
    """Write one CSV snapshot folder (with a header per file) per value of ``by``.

    Landing again replaces only the folders of the values landed.  Rows are not
    repartitioned by ``by``, so a very large delivery is written by many tasks.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(by)
        .csv(path)
    )


# Spark's reader turns both an empty field and "" into NULL unless "" is read as a
# marker; the marker (a NUL character) is turned back into '' for text columns.
_EMPTY_MARK = "\u0000"


def read_csv_snapshots(spark: SparkSession, path: str, by: str = "archive", line_breaks: bool = False) -> DataFrame:
    """Read landed ride snapshots back with the raw ride contract's types.

    ``line_breaks``: texts may hold line breaks; each file is then read by one task.
    """
    schema = T.StructType(list(RIDE_SCHEMA.fields) + [T.StructField(by, T.StringType(), True)])
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).option("multiLine", line_breaks).csv(path)
    text = [f.name for f in RIDE_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})


def keep_rejects(df: DataFrame, path: str, by: tuple[str, ...]) -> None:
    """Write rejected records with their reasons, one folder per delivery or load; one that comes again replaces its own."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def land_json_by_period(df: DataFrame, path: str, period: tuple[str, str] = ("an_referencia", "me_referencia")) -> None:
    """Write records as JSON Lines, one folder per period, replacing only those periods.

    A heavy period is written by as many tasks as hold its rows (no repartition).
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "true")
        .partitionBy(*period)
        .json(path)
    )


def read_json_periods(spark: SparkSession, path: str) -> DataFrame:
    """Read landed expense records back with the raw expense contract's types."""
    return spark.read.schema(EXPENSE_SCHEMA).option("mode", "FAILFAST").json(path).select(*EXPENSE_NAMES)
