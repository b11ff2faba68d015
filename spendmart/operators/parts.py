"""Tables kept in parts: a new version rewrites only the parts whose rows differ.

A part is all rows with one value of the table's key columns, such as a day, or a load's
organisation, year and month.  A version holds the rows of the parts it changed, in as few
files as they need, and a small table, ``parts``, that names the version holding each part, and
counts and fingerprints its rows.  Committing the version (see ``operators.tables``) publishes all of that
at once.  Readers leave out what a later version has replaced.  The fingerprint doesn't depend on the order of rows, so writing the same rows again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendmart.operators import tables as TB

MARK = ["row_count", "mark_1", "mark_2"]


def fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per part: the keys, ``row_count`` and two sums of row hashes, equal for equal bags of rows."""
    columns = [F.col(c) for c in sorted(rows.columns)]
    present = [c.isNull() for c in columns]  # a NULL leaves a hash as it was
    hashes = [F.xxhash64(F.lit(seed), *columns, *present).cast("decimal(38,0)") for seed in (1, 2)]
    return rows.groupBy(*keys).agg(F.count("*").alias("row_count"), F.sum(hashes[0]).alias("mark_1"), F.sum(hashes[1]).alias("mark_2"))


def on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join two tables on equal keys, NULL equal to NULL; the right side's keys are dropped."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    match = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    joined = left.join(right, match, how)
    return joined.drop(*[f"_right_{k}" for k in keys]) if how in ("inner", "left") else joined


def held_parts(spark: SparkSession, path: str) -> DataFrame | None:
    return TB.read_table(spark, path, "parts") if TB.table_exists(spark, path) else None


def replace_parts(spark: SparkSession, path: str, rows: DataFrame, replaced: DataFrame, keys: list[str], label: int = 0, beside: dict[str, DataFrame] | None = None) -> DataFrame:
    """Make the parts named in ``replaced`` hold what ``rows`` has of them, and publish the new version.

    A part without rows is emptied; parts not named stay.  Only parts that differ from what is stored
    are written.  Returns these with their new ``row_count`` and ``label``, which is kept with
    every part until it changes again.  Tables in ``beside`` are published in the same commit.
    ``rows`` and ``replaced`` are read more than once, so they should be stored tables.
    """
    version = TB.stage_version(spark, path)
    now = on_keys(replaced.select(*keys).distinct(), fingerprints(rows, keys), keys, "left").fillna(0, MARK)
    held = held_parts(spark, path)
    if held is not None:
        stored = held.select(*keys, *[F.col(m).alias(f"_{m}") for m in MARK])
        now = on_keys(now, stored, keys, "left").where(" OR ".join(f"NOT {m} <=> _{m}" for m in MARK)).drop(*[f"_{m}" for m in MARK])
    name = version.rsplit("/", 1)[-1]
    now.withColumns({"version": F.lit(name), "label": F.lit(label)}).write.parquet(f"{version}/changed")
    changed = spark.read.parquet(f"{version}/changed")
    written = on_keys(rows, changed.select(*keys), keys, "left_semi").withColumn("_version", F.lit(name))
    written.sortWithinPartitions(*keys).write.parquet(f"{version}/rows")
    kept = changed if held is None else on_keys(held, changed.select(*keys), keys, "left_anti").unionByName(changed)
    kept.write.parquet(f"{version}/parts")
    for other, table in (beside or {}).items():
        table.write.parquet(f"{version}/{other}")
    TB.commit_version(spark, path, version)
    return changed.select(*keys, "row_count", "label")


def read_parts(spark: SparkSession, path: str, schema: StructType, where: str = "true") -> DataFrame:
    """The published rows of those parts whose keys (or ``label``) meet ``where``."""
    parts = TB.read_table(spark, path, "parts").where("row_count > 0").where(where).drop(*MARK, "label").withColumnRenamed("version", "_version")
    folders = [f"{path}/{r['_version']}/rows" for r in parts.select("_version").distinct().collect()]  # one per version in use
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("_version", StringType())])).parquet(*folders)
    return on_keys(rows, parts, parts.columns, "left_semi").select(*schema.names)
