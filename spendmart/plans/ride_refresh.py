"""Keeping up with new ride deliveries: the published daily fact, and the history of every ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.contracts import RIDE_KEY, RIDE_NAMES, RIDE_SCHEMA
from spendmart.operators import parts as PT
from spendmart.operators import tables as TB
from spendmart.plans import ride_ingest as RI
from spendmart.plans import rides as R
from spendmart.session import stage

DAY = "CAST(data_inicio AS DATE) AS date"


def daily_path(root: str) -> str:
    return f"{root}/daily_rides"


def fact_of_days(raw: DataFrame, days: DataFrame) -> DataFrame:
    """The daily ride fact of these days alone, from the rides that have any version on one of them."""
    keys = PT.on_keys(raw.selectExpr(*RIDE_KEY, DAY), days, ["date"], "left_semi").select(*RIDE_KEY).distinct()
    fact = R.fact_latest_rides(R.latest_rides(PT.on_keys(raw, keys, RIDE_KEY, "left_semi")))
    return PT.on_keys(fact, days, ["date"], "left_semi")


def publish_daily_rides(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Publish the whole daily fact, one part per day; days that are stored as they should be aren't written again."""
    fact = stage(spark, R.fact_latest_rides(R.latest_rides(raw)), root, "daily-rides")
    days = fact.select("date")
    held = PT.held_parts(spark, daily_path(root))
    return PT.replace_parts(spark, daily_path(root), fact, days if held is None else days.union(held.select("date")), ["date"])


def refresh_daily_rides(spark: SparkSession, before: DataFrame, after: DataFrame, touched: DataFrame, root: str) -> DataFrame:
    """Bring the published daily fact from ``before`` to ``after``, two states of the raw ride table.

    ``touched`` holds the keys of rides that deliveries brought.  Only days on which one of these rides was
    or is are computed again, and only those that differ are written.  Returns one row for each of
    these: change (added, changed or removed), and rides and cost on both sides.
    """
    touched = touched.select(*RIDE_KEY).distinct()
    seen = [PT.on_keys(raw.where("km_total > 0"), touched, RIDE_KEY, "left_semi").selectExpr(DAY) for raw in (before, after)]
    days = stage(spark, seen[0].union(seen[1]).distinct(), root, "touched-days")
    now = stage(spark, fact_of_days(after.select(*RIDE_NAMES), days), root, "daily-rides")
    old = PT.read_parts(spark, daily_path(root), now.schema)
    changed = PT.replace_parts(spark, daily_path(root), now, days, ["date"]).select("date")
    sides = changed
    for side, fact in (("before", old), ("after", now)):
        sides = PT.on_keys(sides, fact.select("date", F.col("rides_count").alias(f"rides_{side}"), F.col("total_rides_cost").alias(f"cost_{side}"), F.lit(True).alias(f"_{side}")), ["date"], "left")
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed").otherwise("changed")
    return sides.where("_before OR _after").select("date", change.alias("change"), "rides_before", "rides_after", "cost_before", "cost_after")


def read_daily_rides(spark: SparkSession, root: str) -> DataFrame:
    schema = R.fact_latest_rides(R.latest_rides(spark.createDataFrame([], RIDE_SCHEMA))).schema
    return PT.read_parts(spark, daily_path(root), schema)


def ride_history(start: DataFrame, batch: DataFrame) -> DataFrame:
    """Every version of every ride, with the archive that brought it and the dates it was valid.

    ``start`` is the raw ride table before any delivery, ``batch`` the good lines of all deliveries that
    apply.  A delivery's lines with one key are that key's new version and end the one before.
    The window runs over one row per key and delivery, never over a key's lines.
    """
    order = RI.LOAD_ORDER
    loads = batch.select(*RIDE_KEY, order).distinct().withColumn("valid_to", F.lead(f"{order}.delivery_date").over(Window.partitionBy(*RIDE_KEY).orderBy(order)))
    first = loads.groupBy(*RIDE_KEY).agg(F.min(f"{order}.delivery_date").alias("valid_to"))
    none = [F.lit(None).cast(t).alias(c) for c, t in (("archive", "string"), ("valid_from", "date"))]
    started = PT.on_keys(start.select(*RIDE_NAMES).distinct(), first, RIDE_KEY, "left").select(*RIDE_NAMES, *none, "valid_to")
    brought = PT.on_keys(batch.select(order, *RIDE_NAMES).distinct(), loads, [*RIDE_KEY, order], "left")
    return started.union(brought.select(*RIDE_NAMES, f"{order}.archive", f"{order}.delivery_date", "valid_to"))


def publish_history(spark: SparkSession, start: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Type the delivered ``lines``, and publish the history that they and ``start`` make."""
    records = stage(spark, RI.typed_records(lines), root, "ride-records")
    TB.replace_table(spark, ride_history(start, RI.loadable_batch(records, RI.budget(lines, records))), f"{root}/ride_history")
    return TB.read_table(spark, f"{root}/ride_history")
