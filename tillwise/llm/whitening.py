"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Centred rows become a distributed ``BlockMatrix``. Its transpose times itself is the
scatter matrix, whose size depends on the dimensions only, so its eigenvectors are found
locally. Another block product then projects every row on the scaled eigenvectors.

Components are quantised to ``1 / SCALE`` first and each distinct vector counts once in
the fit, so frequent copies of one text don't bend the space. Rows are centred before
they are multiplied: the offset of the quantised values would drown their variance.

Defined cases: vectors that are null, or hold a null, NaN or infinity, are left out.
Shorter vectors count as filled up with zeros. Directions in which the data do not vary
have no component, so a single distinct vector gives no rows. A ``deviation`` beyond 64
bits is an error in ANSI mode, Spark's default.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import numbered

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
BLOCK_ROWS = 4096
BLOCKS_PER_TASK = 8
LEAST_VARIANCE = 1e-12  # of the strongest component; less is rounding error


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """A matrix from ``row`` numbers and ``centred`` arrays."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("centred").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, width)


def _covariance(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The covariance of centred rows. All products belong to one block of the result, so they
    are dealt out by row blocks first, which only the Java method offers, and then added."""
    splits = max(1, n // (BLOCK_ROWS * BLOCKS_PER_TASK))
    scatter = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(scatter, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / n


def _rows(matrix: BlockMatrix) -> DataFrame:
    """``row`` numbers and ``values`` of a matrix, kept inside the JVM."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("row"), vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors in the fit), ``deviation``
    (the vector's exact squared distance from the mean, times n squared), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the covariance of the whitened fit is from the identity).
    """
    spark = vectors.sparkSession
    finite = "embedding IS NOT NULL AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))"
    quantised = numbered(
        vectors.where(finite).selectExpr("vec_id", f"transform(embedding, c -> CAST(floor({SCALE} * CAST(c AS double)) AS long) + {OFFSET}L) AS x"),
        "row", "quantised-vectors",
    )
    n_rows, width = quantised.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    none = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not width:
        return none
    filled = quantised.withColumn("x", F.expr(f"concat(x, array_repeat({OFFSET}L, {width} - size(x)))"))
    fit = numbered(filled.select("x").distinct(), "row", "distinct-vectors")
    sums = [r["s"] for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    n = fit.count()
    gaps = f"zip_with(x, array({', '.join(f'{s}L' for s in sums)}), (x, s) -> {n}L * x - s)"
    centre = lambda df: df.withColumn("gaps", F.expr(gaps)).withColumn("centred", F.expr(f"transform(gaps, g -> g / {n}D)"))

    fitted = _blocks(centre(fit), n, width)
    covariance = _covariance(fitted, n)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_VARIANCE * variances.max()]
    if not len(order):
        return none
    scaled = directions[:, order] / np.sqrt(variances[order])
    block = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, len(order), scaled.ravel(order="F")))], 1)
    whitening = BlockMatrix(block, width, len(order))
    error = float(np.abs(_covariance(fitted.multiply(whitening), n) - np.eye(len(order))).max())

    shares = (variances[order] / np.trace(covariance)).tolist()
    rows = centre(filled)
    projected = _rows(_blocks(rows, n_rows, width).multiply(whitening))
    return rows.select("row", "vec_id", F.expr("aggregate(gaps, 0L, (sum, g) -> sum + g * g)").alias("deviation")).join(projected, "row").select(
        "vec_id", "deviation", F.posexplode("values").alias("pos", "whitened")
    ).select(
        "vec_id", (F.col("pos") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, shares)), F.col("pos") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
