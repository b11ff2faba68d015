"""Whitening embeddings: principal components scaled to unit variance, by distributed block matrices.

Entries are first put on a grid of whole numbers, so that sums are exact and vectors can be
centred before anything is multiplied.  The centred rows, numbered without gaps, are cut into
blocks of a ``BlockMatrix``.  Its transpose times itself is the scatter matrix, whose
eigenvectors are found on the driver (it is as wide as a vector is long), and a second
block multiplication projects all rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.session import new_run_dir, stage

SCALE, SHIFT = 1024, 100_000
BLOCK_ROWS = 1024
#: Row blocks that one task multiplies.
BLOCKS_TOGETHER = 16

USABLE = (
    "vec_id IS NOT NULL AND size(embedding) > 0"
    " AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('Infinity'))"
)
ROW = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def multiply(a: BlockMatrix, b: BlockMatrix) -> BlockMatrix:
    """``a`` times ``b``; their common side is split among tasks, each with BLOCKS_TOGETHER blocks of it.

    Python's own ``BlockMatrix.multiply`` lacks the parameter for that, so that one task would get all rows.
    """
    parts = max(1, math.ceil(a.numColBlocks / BLOCKS_TOGETHER))
    product = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, a.rowsPerBlock, b.colsPerBlock)


def number_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Staged ``rows`` with ``at``, numbered from 0 without gaps; ``_id`` holds their partition and place in it."""
    part = F.shiftright("_id", 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("rows")).orderBy("_part").collect()  # one row per partition
    starts, total = [], 0
    for r in counts:
        starts.append((r["_part"], total))
        total += r["rows"]
    starts = spark.createDataFrame(starts, "_part long, _start long")
    return rows.join(F.broadcast(starts), part == F.col("_part")).withColumn("at", F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_part", "_start")


def principal_axes(scatter: np.ndarray, n: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first eigenvalues of the covariance and, in columns, their eigenvectors, without those of no variance."""
    values, vectors = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    some = values > max(values[0], 0) * len(scatter) * np.finfo(float).eps
    return values[some], vectors[:, some]


def whiten_vectors(vectors: DataFrame, most: int = 8) -> DataFrame:
    """``vectors`` (vec_id, embedding) -> a row for each vector and each of its first ``most`` components.

    ``whitened`` is the component's value, of mean 0 and variance 1 over all vectors, and ``explained``
    the component's share of the variance.  ``identity_error`` is by how much the covariance of the
    result differs from the identity at most.  ``n`` counts the vectors; ``deviation`` is the exact
    squared distance from their mean times n squared (NULL where a long can't hold it), on the
    grid where an entry c is floor(1024 * c) + 100000.

    Rows without an id or a vector, and vectors that are empty or hold missing or non-finite
    numbers, are left out; so are those of another length than most (ties: than the longest).
    Repeated rows count as often as they come.  Components without any variance are left out, so a
    single vector, or equal ones, give no rows.
    """
    spark, run = vectors.sparkSession, new_run_dir(vectors.sparkSession, "whitening")
    usable = vectors.where(USABLE).select("vec_id", "embedding")
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    if lengths is None:
        return spark.createDataFrame([], ROW)
    dim = int(lengths)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    usable = usable.where(F.size("embedding") == dim).select("vec_id", whole.alias("x"), F.monotonically_increasing_id().alias("_id"))
    rows = number_rows(spark, stage(spark, usable, run, "rows"))

    sums = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"), F.count("*").alias("n")).orderBy("i").collect()  # one row per dimension
    n, total = sums[0]["n"], F.array(*[F.lit(r["s"]) for r in sums])
    offset = F.zip_with("x", total, lambda x, s: x * n - s)
    distance = F.aggregate(offset, F.lit(0).cast("decimal(38,0)"), lambda a, o: (a + o.cast("decimal(19,0)") * o.cast("decimal(19,0)")).cast("decimal(38,0)"))
    centred = rows.select("at", array_to_vector(F.transform(offset, lambda o: o.cast("double") / n)).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, dim).toBlockMatrix(BLOCK_ROWS, dim)

    scatter = multiply(blocks.transpose(), blocks).toLocalMatrix().toArray()
    values, axes = principal_axes(scatter, n, most)
    if not len(values):
        return spark.createDataFrame([], ROW)
    whitening = Matrices.dense(dim, len(values), (axes / np.sqrt(values)).ravel("F").tolist())
    projected = multiply(blocks, BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), dim, len(values)))

    def listed(block: tuple) -> list[tuple[int, list[float]]]:
        (no, _), matrix = block
        return [(no * BLOCK_ROWS + i, row.tolist()) for i, row in enumerate(matrix.toArray())]

    found = stage(spark, projected.blocks.flatMap(listed).toDF("at long, whitened array<double>"), run, "projected")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    means = found.agg(*[F.avg(F.col("whitened")[i] * F.col("whitened")[j]) for i, j in pairs], *[F.avg(F.col("whitened")[i]) for i in range(len(values))]).first()
    error = max(abs(means[k] - means[len(pairs) + i] * means[len(pairs) + j] - (i == j)) for k, (i, j) in enumerate(pairs))
    explained = F.array(*[F.lit(float(v * n / np.trace(scatter))) for v in values])
    known = rows.select("at", "vec_id", distance.alias("d"))
    return known.join(found, "at").select("vec_id", F.posexplode("whitened").alias("i", "whitened"), "d").select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), F.col("d").try_cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("i")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
