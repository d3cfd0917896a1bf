"""Whitening of embedding tables with distributed block matrices.

Centred rows are numbered and cut into the blocks of a distributed matrix.  Its
transpose times itself is the scatter matrix, which is only as large as the
embeddings are wide, so that its eigenvectors are found on the driver.  The
block matrix times the whitening matrix then gives every row in components
that are uncorrelated and have variance 1.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lakeshore.llm.vector_blocks import usable
from lakeshore.workspace import cut_lineage, read_source

BLOCK_ROWS = 1024
BLOCKS_PER_PART = 64
COMPONENTS = 8
EXACT = "decimal(38,0)"
SMALLEST_SHARE = 1e-12  # of the variance; components with less have none but for rounding


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, stored, with a column ``name`` that counts them from 0 without gaps."""
    stored = cut_lineage(rows.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))
    parts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    # one row for each partition, so that a single task can add them up
    parts = parts.withColumn("_before", F.sum("_rows").over(W.orderBy("_part")) - F.col("_rows"))
    return (stored.join(parts.drop("_rows"), "_part")
            .withColumn(name, F.col("_before") + F.col("_at") - F.col("_first")).drop("_part", "_at", "_first", "_before"))


def block_matrix(rows: DataFrame, number: str, vector: Column, n: int, width: int) -> BlockMatrix:
    """The distributed matrix of ``n`` numbered vectors."""
    indexed = rows.select(F.col(number).alias("index"), array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n, width).toBlockMatrix(BLOCK_ROWS, width)


def covariance(centred: BlockMatrix) -> np.ndarray:
    """The covariance matrix of centred rows.

    All products add up to one block.  They are added in parts first, an
    option that the Python form of ``multiply`` lacks, so that no task gets all rows.
    """
    parts = ceil(centred.numRows() / (BLOCK_ROWS * BLOCKS_PER_PART))
    wrapped = centred.transpose()._java_matrix_wrapper.call("multiply", centred._java_matrix_wrapper._java_model, parts)
    width = centred.numCols()
    return BlockMatrix(wrapped, width, width).toLocalMatrix().toArray() / centred.numRows()


def principal(covariances: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, at most ``most``, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(covariances)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    varied = values > SMALLEST_SHARE * np.trace(covariances)
    return values[varied], vectors[:, varied]


def whiten(rows: DataFrame, vector: str, key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """(key, n, deviation, whitened, explained, identity_error) for every row with a usable ``vector`` of whole numbers.

    ``whitened`` holds the row's values in the ``components`` that have most
    variance, most first, and ``explained`` their shares of all variance.
    ``deviation`` is the exact sum over dimensions of (n * value - column sum)^2.
    ``identity_error`` tells how far the whitened rows' covariance is from the
    identity.  Components without variance are left out, so that a single row,
    or equal ones, have none.  Vectors that are NULL, empty, hold NULL or have
    another length than most take no part.  Rows that repeat a key, or lack
    one, count as rows of their own.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("x")).where(usable(F.col("x")))
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, n = lengths or (1, 0)
    rows = numbered(rows.where(F.size("x") == width), "number")
    sums = rows.agg(*[F.coalesce(F.sum(F.col("x")[i]), F.lit(0)) for i in range(width)]).first()
    gaps = F.zip_with("x", F.array(*map(F.lit, sums)), lambda x, total: x * n - total)
    exact = F.aggregate(gaps, F.lit(0).cast(EXACT), lambda total, gap: (
        total + gap.cast("decimal(19,0)") * gap.cast("decimal(19,0)")).cast(EXACT))
    rows = rows.select("key", "number", exact.alias("deviation"), F.transform(gaps, lambda gap: gap / n).alias("centred"))
    nothing = rows.select("key", F.lit(n).cast("long").alias("n"), "deviation", F.array().cast("array<double>").alias("whitened"),
                          F.array().cast("array<double>").alias("explained"), F.lit(0.0).alias("identity_error"))
    if n == 0:
        return nothing.withColumnRenamed("key", key)

    centred = block_matrix(rows, "number", F.col("centred"), n, width)
    scatter = covariance(centred)
    values, vectors = principal(scatter, components)
    if not len(values):
        return nothing.withColumnRenamed("key", key)
    whitening = DenseMatrix(width, len(values), (vectors / np.sqrt(values)).ravel("F"))
    projected = centred.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), width, len(values)))
    found = cut_lineage(projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
                        .toDF("number long, whitened array<double>"))

    means = found.agg(*[F.avg(F.col("whitened")[i]) for i in range(len(values))]).first()
    recentred = F.zip_with("whitened", F.array(*map(F.lit, means)), lambda value, mean: value - mean)
    error = np.abs(covariance(block_matrix(found, "number", recentred, n, len(values))) - np.eye(len(values))).max()
    return rows.join(found, "number").select(
        F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, (values / np.trace(scatter)).tolist())).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten_embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in its eight strongest components, one row for each component."""
    rows = read_source(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(1024.0) * x.cast("double")) + 100_000)
    found = whiten(rows.select("vec_id", whole.alias("x")), "x")
    return found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error",
                        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.col("explained")[F.col("at")].alias("explained"), "identity_error")
