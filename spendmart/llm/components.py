"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.session import new_run_dir, stage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) -> node, component (the smallest node reachable), for every linked node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows.  The links never grow in number, each
    step is a grouped minimum and a join, and a node with very many links is split by
    Spark's handling of skewed joins.  Each round's links are written to the shared folder.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    known = stage(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), run, "links")
    mark = None
    while mark != (mark := known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = known.union(known.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        known = stage(spark, smaller.select("x.a", F.col("x.m").alias("b")).where("a <> b").distinct(), run, "links")
    return known.select(F.col("a").alias("node"), F.col("b").alias("component")).union(known.select("b", "b").distinct())
