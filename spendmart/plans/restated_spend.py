"""All past spend under today's hierarchy of units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.hierarchy import leaf_code
from spendmart.operators.dedup import positive
from spendmart.plans.expenses import cost_center_history
from spendmart.session import stage


def units_above(parents: DataFrame, run_dir: str) -> DataFrame:
    """``parents`` (unit, above) -> every pair of a unit and another above it, in any number of steps.

    Each round joins the pairs with themselves, which doubles the steps they span, so rounds
    grow with the logarithm of the hierarchy's depth.  Parents that form a circle end it too:
    they add no pairs after one turn.  Pairs grow with units times depth, not with spend.
    """
    spark = parents.sparkSession
    known, size = stage(spark, parents.distinct(), run_dir, "above"), -1
    while size != (size := known.count()):
        further = known.select("unit", F.col("above").alias("via")).join(known.select(F.col("unit").alias("via"), "above"), "via")
        known = stage(spark, known.union(further.select("unit", "above")).distinct(), run_dir, "above")
    return known.where("unit <> above")


def restated_unit_spend(raw: DataFrame, run_dir: str) -> DataFrame:
    """Positive spend of every unit and month: its own, and with all units that are below it today.

    Spend is summed per unit and month before it goes up the hierarchy.  A unit that the rows
    don't name ('') has spend of its own only.
    """
    month = [F.col("an_referencia").alias("reference_year"), F.col("me_referencia").alias("reference_month")]
    own = positive(raw, "va_custo").groupBy(leaf_code().alias("unit"), *month).agg(F.sum("va_custo").alias("spend"))
    today = cost_center_history(raw).where("valid_to IS NULL").select(F.col("cost_center").alias("unit"), F.col("parent_cost_center").alias("above"))
    own = stage(raw.sparkSession, own, run_dir, "own")
    counted = own.withColumn("own", F.col("spend")).withColumnRenamed("unit", "cost_center").unionByName(
        own.join(units_above(today, run_dir), "unit").select(F.col("above").alias("cost_center"), "reference_year", "reference_month", "spend", F.lit(0).alias("own"))
    )
    return counted.groupBy("cost_center", "reference_year", "reference_month").agg(
        F.sum("own").cast("decimal(26,2)").alias("own_spend"), F.sum("spend").cast("decimal(26,2)").alias("total_spend")
    )
