"""Whitening: vectors in uncorrelated components of equal variance, by MLlib's block matrices.

The centred vectors become the rows of a matrix that is cut into blocks. Its
transpose times itself is the scatter, a small matrix whose eigenvectors are
found in one place; a second product projects the rows on them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import cut_lineage

BLOCK = 1024
BLOCKS_A_TASK = 32


@dataclass
class Whitening:
    """The vectors' components and what they were fitted on."""

    rows: DataFrame  # id, vector, whitened array<double>
    count: int  # distinct vectors fitted on
    sums: list[float]  # of each dimension over these
    explained: list[float]  # share of all variance, by component
    identity_error: float | None  # how far the components' covariance is from the identity


def numbered(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once, with ``index`` from 0 without gaps."""
    placed = cut_lineage(rows.withColumn("place", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("place", 33)  # the task that numbered a row; the other bits count its rows
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))  # one row per task
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "index", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "start", "place")


def centred_matrix(rows: DataFrame, means: list[float]) -> BlockMatrix:
    """Blocks of the vectors less their means, in the order of ``index``."""
    centred = F.zip_with("vector", F.lit(means), lambda x, mean: x - mean)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(indexed).toBlockMatrix(BLOCK, BLOCK)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, summed over shares of the rows.

    The Python method ``multiply`` has no argument for the shares, and without
    them one task would get all blocks.
    """
    shares = max(1, math.ceil(matrix.numRowBlocks / BLOCKS_A_TASK))
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, shares)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, onto: np.ndarray) -> BlockMatrix:
    """The matrix times a small one that every task gets."""
    height, width = onto.shape
    blocks = [((row // BLOCK, 0), DenseMatrix(min(BLOCK, height - row), width, onto[row:row + BLOCK].ravel("F")))
              for row in range(0, height, BLOCK)]
    context = matrix.blocks.context
    return matrix.multiply(BlockMatrix(context.parallelize(blocks, 1), BLOCK, BLOCK, height, width))


def components_of(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and unit vectors (as columns) of the first components, each one's largest entry positive."""
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:most], vectors[:, ::-1][:, :most]
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(0)[None], 0)
    return variances, vectors * np.where(largest < 0, -1, 1)


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening:
    """Each vector's first ``components`` whitened components, fitted on the distinct vectors.

    Vectors that are null, empty or hold a null or non-finite entry are left
    out, as are those of another length than most have (of equally common
    lengths the greatest counts). Null ids stay null, repeated rows each give a
    row, and other columns are left out. A component without variance, as when
    all vectors are equal, is null. An empty table gives an empty one.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size("vector") > 0)
    found = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable)
    rows = numbered(found, "vectors")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    nothing = F.lit(None).cast("array<double>").alias("whitened")
    if size is None:
        return Whitening(rows.select(F.col("id").alias(id_col), "vector", nothing), 0, [], [], None)
    size = size["size"]
    distinct = numbered(rows.where(F.size("vector") == size).select("vector").distinct(), "distinct")
    count = distinct.count()
    totals = distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()  # one row per dimension
    sums = [row[1] for row in totals]
    means = [total / count for total in sums]

    fitted = centred_matrix(distinct, means)
    covariance = scatter(fitted) / count
    variances, directions = components_of(covariance, components)
    all_variance = float(np.trace(covariance))
    varied = variances > size * np.finfo(float).eps * max(variances[0], 0)
    weights = directions[:, varied] / np.sqrt(variances[varied])
    explained = [float(v) / all_variance if all_variance > 0 else 0.0 for v in np.maximum(variances, 0)]
    if not varied.any():
        every = F.array_repeat(F.lit(None).cast("double"), len(variances)).alias("whitened")
        return Whitening(rows.where(F.size("vector") == size).select(F.col("id").alias(id_col), "vector", every), count, sums, explained, None)

    error = float(np.abs(scatter(projected(fitted, weights)) / count - np.eye(weights.shape[1])).max())
    whitened = projected(centred_matrix(rows.where(F.size("vector") == size), means), weights).toIndexedRowMatrix()
    values = F.array(*[F.col("values")[i] for i in range(weights.shape[1])], *[F.lit(None).cast("double")] * int((~varied).sum()))
    return Whitening(joined_back(rows, whitened, values, size, id_col), count, sums, explained, error)


def joined_back(rows: DataFrame, whitened: IndexedRowMatrix, values: Column, size: int, id_col: str) -> DataFrame:
    """The projected rows of a matrix beside the ids and vectors that they come from."""
    projected_rows = callMLlibFunc("getIndexedRows", whitened._java_matrix_wrapper._java_model).toDF("index", "values")
    projected_rows = projected_rows.select("index", vector_to_array("values").alias("values"))
    return rows.where(F.size("vector") == size).join(projected_rows, "index").select(F.col("id").alias(id_col), "vector", values.alias("whitened"))
