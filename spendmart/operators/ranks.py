"""Exact ranks and medians of groups too large to sort in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.session import stage


def matches(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Rows meet where these columns are equal, NULLs too."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def ranked_values(rows: DataFrame, group: list[str], run_dir: str) -> DataFrame:
    """``rows`` (group columns, value) -> group columns, value, times, upto, total; one row per distinct value.

    ``upto`` counts the group's rows up to this value, ``total`` all of them; NULL values don't
    count.  Repeats are counted before any shuffle.  Distinct values are then partitioned by
    range, so a large group spans many tasks; each adds what the group's earlier ranges hold.
    """
    counts = rows.where("value IS NOT NULL").groupBy(*group, "value").agg(F.count("*").alias("times"))
    ranges = counts.repartitionByRange(*group, "value").withColumn("part", F.spark_partition_id())
    ranges = stage(rows.sparkSession, ranges, run_dir, "ranges")
    whole = Window.partitionBy(*group)
    before = (
        ranges.groupBy(*group, "part")
        .agg(F.sum("times").alias("held"))
        .withColumn("total", F.sum("held").over(whole))
        .withColumn("before", F.sum("held").over(whole.orderBy("part")) - F.col("held"))
    )
    running = ranges.withColumn("upto", F.sum("times").over(Window.partitionBy("part", *group).orderBy("value")))
    joined = running.join(before, matches(running, before, ["part", *group]))
    return joined.select(*[running[c] for c in [*group, "value", "times"]], (running["upto"] + before["before"]).alias("upto"), before["total"])


def medians(rows: DataFrame, group: list[str], run_dir: str) -> DataFrame:
    """``rows`` (group columns, value) -> group columns, median (a double: the mean of the middle two of an even count)."""
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("value"))).cast("double")
    upper = F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col("value"))).cast("double")
    return ranked_values(rows, group, run_dir).groupBy(*group).agg(((lower + upper) / 2).alias("median"))
