"""Publishing tables so readers see the old or the new version, never a mix or nothing.

A stored table is a folder of numbered versions, ``v00000001``, ``v00000002``, ... and
a ``_commits`` folder.  A version is written completely first; publishing it is the
creation of one small commit file ``_commits/v0000000N``, a single atomic file
operation.  Readers take the highest committed version, so a failed or half-written
version is never seen, and a table can be replaced from a query that reads it,
because the new version goes to a new folder.

A group of tables (a star schema) is published the same way: all its tables are
written inside one version folder and one commit file publishes them together.
Old versions are kept; removing them is left to the table's owner.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMITS = "_commits"
COMPRESSION = "zstd"  # hash ids, which are most of a star's bytes, take half the space that they do with snappy


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _version_name(n: int) -> str:
    return f"v{n:08d}"


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in _list_names(spark, f"{path}/{_COMMITS}") if n.startswith("v"))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version, or None when nothing was published."""
    versions = committed_versions(spark, path)
    return f"{path}/{versions[-1]}" if versions else None


def _next_version(spark: SparkSession, path: str) -> str:
    used = [int(n[1:]) for n in _list_names(spark, path) if n.startswith("v") and n[1:].isdigit()]
    return _version_name(max(used, default=0) + 1)


def _commit(spark: SparkSession, path: str, version: str, note: str = "") -> None:
    fs, p, jvm = _fs(spark, f"{path}/{_COMMITS}/{version}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}/{_COMMITS}/.{version}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(note.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not publish {path}/{version}")


def read_commit_note(spark: SparkSession, path: str, version_dir: str) -> str:
    version = version_dir.rstrip("/").rsplit("/", 1)[-1]
    fs, p, jvm = _fs(spark, f"{path}/{_COMMITS}/{version}")
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def publish_tables(
    spark: SparkSession,
    path: str,
    frames: Mapping[str, DataFrame],
    note: str = "",
    partition_by: Mapping[str, list[str]] | None = None,
) -> str:
    """Write every frame into a new version folder, then publish them all at once.

    Returns the published version folder.  If any write fails, nothing is committed
    and readers keep the previous version.
    """
    version = _next_version(spark, path)
    vdir = f"{path}/{version}"

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        parts = (partition_by or {}).get(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{vdir}/{name}")

    # The tables of one version are independent Spark jobs; write them together.
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        list(pool.map(write, frames.items()))
    _commit(spark, path, version, note)
    return vdir


def replace_table(spark: SparkSession, df: DataFrame, path: str, note: str = "") -> str:
    """Replace the table at ``path`` with ``df`` (staged write, then atomic publish)."""
    return publish_tables(spark, path, {"data": df}, note=note)


def read_table(spark: SparkSession, path: str, name: str = "data", schema: StructType | None = None) -> DataFrame:
    """Read the newest published version of a table (or of one table of a group)."""
    vdir = current_version(spark, path)
    if vdir is None:
        raise FileNotFoundError(f"no published version at {path}")
    reader = spark.read.schema(schema) if schema else spark.read  # a partitioned table without rows has no files to tell it
    return reader.parquet(f"{vdir}/{name}")


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def stage_version(spark: SparkSession, path: str) -> str:
    """Reserve a new, unpublished version folder; readers ignore it until committed."""
    return f"{path}/{_next_version(spark, path)}"


def commit_version(spark: SparkSession, path: str, vdir: str, note: str = "") -> None:
    """Publish a staged version folder (all tables written into it become visible at once)."""
    _commit(spark, path, vdir.rstrip("/").rsplit("/", 1)[-1], note)
