"""Whiten embeddings: rotate and scale them so that their principal components are uncorrelated with variance one.

Rows are indexed and dealt into the blocks of a distributed matrix. The scatter matrix is that
matrix, transposed and multiplied by itself; its eigenvectors are found locally, as it only has as many rows
as a vector has entries; and a second multiplication projects every row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

COMPONENTS = 16
#: Rows of a block.
BLOCK_ROWS = 1024
#: An eigenvalue below this share of the largest one is rounding error: the vectors don't vary in its direction.
FLAT = 1e-12


class Whitening(NamedTuple):
    """Number of fitted vectors ``n``, their ``sums`` by dimension, and of each component the eigenvalue share ``explained`` and its column in ``matrix``."""

    n: int
    sums: list
    explained: list[float]
    matrix: np.ndarray
    identity_error: float


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor empty and holds only finite numbers, if it has the most frequent length."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    sound = vectors.where((F.size(column) > 0) & finite)
    lengths = sound.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return sound.where(F.size(column) == (lengths["length"] if lengths else 0))


def numbered_rows(rows: DataFrame) -> DataFrame:
    """``rows``, written once, with consecutive numbers from 0 in ``index``; only one count for each written part is gathered."""
    placed = materialize(rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    counts = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([0, *(n for _, n in counts)]).tolist()
    offsets = placed.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(counts, starts, strict=False)], "part long, start long")
    index = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("index", index).drop("part", "start", "place")


def centred_blocks(rows: DataFrame, column: str, n: int, sums: list) -> BlockMatrix:
    """The vectors of ``rows`` (``index``, ``column``), less their mean, as a distributed matrix.

    The difference is taken before the division, so whole numbers are centred without a rounding error however far from zero they lie.
    """
    total = F.array(*map(F.lit, sums))
    centred = F.zip_with(column, total, lambda x, s: (x * n - s).cast("double") / n)
    frame = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(frame).toBlockMatrix(BLOCK_ROWS, len(sums))


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The matrix, transposed and multiplied by itself.

    All blocks add to one small result. Splitting the rows that are summed over keeps them from meeting in
    one task; Spark offers this only on its Java matrix.
    """
    splits = max(1, blocks.numRows() // (BLOCK_ROWS * 8))
    one, other = blocks.transpose()._java_matrix_wrapper, blocks._java_matrix_wrapper._java_model
    return BlockMatrix(one.call("multiply", other, splits), blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def project(blocks: BlockMatrix, matrix: np.ndarray) -> BlockMatrix:
    """Every row multiplied by ``matrix``."""
    local = Matrices.dense(*matrix.shape, matrix.ravel(order="F"))
    block = blocks._java_matrix_wrapper._sc.parallelize([((0, 0), local)], 1)
    return blocks.multiply(BlockMatrix(block, *matrix.shape))


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit the whitening on each distinct vector of ``vectors`` once; None without vectors.

    Components come in order of falling eigenvalue; directions in which the vectors don't vary have none.
    """
    rows = numbered_rows(vectors.select(column).distinct())
    totals = rows.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("at").collect()
    if not totals:
        return None
    n, sums = totals[0]["n"], [r["total"] for r in totals]
    blocks = centred_blocks(rows, column, n, sums)
    values, axes = np.linalg.eigh(scatter(blocks) / n)
    order = [i for i in np.argsort(-values) if values[i] > FLAT * values.max()][:components]
    matrix = axes[:, order] / np.sqrt(values[order])
    if not order:
        return Whitening(n, sums, [], matrix, 0.0)
    error = np.abs(scatter(project(blocks, matrix)) / n - np.eye(len(order))).max()
    return Whitening(n, sums, (values[order] / values.sum()).tolist(), matrix, float(error))


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with their whitened form in the array ``whitened``, one entry per component."""
    rows = numbered_rows(vectors.drop("whitened"))
    placed = project(centred_blocks(rows, column, fitted.n, fitted.sums), fitted.matrix).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", placed._java_matrix_wrapper._java_model)
    return rows.join(found.select("index", vector_to_array("vector").alias("whitened")), "index").drop("index")
