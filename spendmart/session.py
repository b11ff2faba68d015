"""Where jobs read their inputs and keep their own tables.

Jobs keep staged tables, landed files, quarantine tables and stream checkpoints under
one shared root: the folder the cluster names in ``spark.checkpoint.dir``.  Every run of
a job gets its own sub-folder, so concurrent or repeated runs never overwrite each other.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table (a Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage.  Only a local session
    with no such setting gets a fresh folder of its own, which becomes the context's
    checkpoint folder so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="spendmart-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/spendmart/{job}-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` once to the run folder and read it back.

    This cuts the lineage (a lost executor recomputes from Parquet, not from the
    feed) and hands later steps plain columns, which keeps query plans small.
    """
    path = f"{run_dir}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[tuple[int, str]] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession, package: ModuleType) -> None:
    """Make a Python package importable on executors (once per Spark context).

    Steps that run Python on executors (``mapInPandas``, Python data sources) unpickle
    functions by module name; on a cluster the package is usually installed on every
    node, and otherwise this zips it and hands it to ``SparkContext.addPyFile``.
    """
    key = (id(spark.sparkContext), package.__name__)
    with _SHIP_LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(package.__file__))
        base = os.path.dirname(pkg_dir)
        out = os.path.join(tempfile.mkdtemp(prefix="spendmart-py-"), f"{package.__name__}.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, base))
        spark.sparkContext.addPyFile(out)
        _SHIPPED.add(key)
