"""Quality gates: a raw table must hold rows and a dimension id must be unique.

Each check returns a one-row report ``DataFrame``; ``require`` raises when a collected
report row did not pass.  Only these one-row reports ever reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

REPORT_COLUMNS = ["check", "table_name", "row_count", "distinct_count", "passed"]


class QualityCheckError(ValueError):
    """A quality gate failed; the message names the table and the check."""


def not_empty_report(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("not_empty").alias("check"),
        F.lit(table_name).alias("table_name"),
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(None).cast("long").alias("distinct_count"),
        (F.col("row_count") > 0).alias("passed"),
    )


def unique_key_report(df: DataFrame, table_name: str, column: str = "id") -> DataFrame:
    """Row count against distinct non-NULL ids in one aggregate; equal means unique.

    One NULL id makes the counts differ, and an empty table passes.  Hash ids are compared as
    bytes, half as long to shuffle; a first byte keeps them apart from other texts.
    """
    value = F.col(column).cast("string")
    packed = F.when(value.rlike("^(?:[0-9a-f]{2})+\\z"), F.concat(F.lit(b"\1"), F.unhex(value))).otherwise(F.concat(F.lit(b"\0"), F.encode(value, "utf-8")))
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(packed).alias("distinct_count")
    ).select(
        F.lit("unique_key").alias("check"),
        F.lit(table_name).alias("table_name"),
        F.col("row_count").cast("long").alias("row_count"),
        F.col("distinct_count").cast("long").alias("distinct_count"),
        (F.col("row_count") == F.col("distinct_count")).alias("passed"),
    )


def require_rows(df: DataFrame, table_name: str) -> None:
    """Raise ``QualityCheckError`` when a table that a job is about to read is empty."""
    if df.isEmpty():
        raise QualityCheckError(f"not_empty failed on {table_name}")


def require(rows: list[Row]) -> None:
    """Raise ``QualityCheckError`` naming every failed check in collected report rows."""
    failed = [f"{r['check']} failed on {r['table_name']}" for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckError("; ".join(failed))
