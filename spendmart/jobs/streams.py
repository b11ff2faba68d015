"""Streaming jobs over the delivered ride lines and the fetched expense pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmart.contracts import EXPENSE_NAMES, RIDE_NAMES
from spendmart.session import new_run_dir, read_input, table_path
from spendmart.streaming import feeds


def _table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder that holds a table's files and the pattern of their names: a table is one file or a folder of them."""
    path = table_path(tables_dir, name)
    one_file = spark.read.parquet(path).inputFiles()[0].endswith(f"/{name}.parquet")
    return (tables_dir, f"{name}.parquet") if one_file else (path, "*.parquet")


def ride_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ride delivery lines into the raw ride table (restartable)."""
    root = new_run_dir(spark, "ride_feed_stream")
    target = read_input(spark, tables_dir, "taxi_rides").select(*RIDE_NAMES)
    folder, glob = _table_files(spark, tables_dir, "ride_feed_lines")
    return feeds.ride_feed_stream(spark, folder, target, root, glob=glob)


def expense_pages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fetched expense pages into the raw expense table as loads complete."""
    root = new_run_dir(spark, "expense_pages_stream")
    target = read_input(spark, tables_dir, "public_expenses").select(*EXPENSE_NAMES)
    folder, glob = _table_files(spark, tables_dir, "expense_pages")
    return feeds.expense_pages_stream(spark, folder, target, root, glob=glob)
