"""Whitening of whole-number vectors with distributed block matrices.

Centred vectors are laid into blocks of a fixed number of rows, block by block
within each task. The transposed matrix times itself gives the scatter, whose
eigenvectors are found locally, and the matrix times the whitening matrix
projects every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Most rows of a block: 8 MB at 64 components.
BLOCK_ROWS = 16_384
#: A dense block as MLlib stores it, and its place in the matrix.
DENSE = pa.struct([
    ("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())), ("rowIndices", pa.list_(pa.int32())),
    ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_()),
])
PLACE = pa.struct([("i", pa.int64()), ("j", pa.int64())])


@dataclass(frozen=True)
class Whitening:
    """What was learned from the distinct vectors: their number, sums, components and variance shares."""

    n: int
    sums: list[int]
    matrix: np.ndarray  # a column for each component, its eigenvector over the root of its eigenvalue
    explained: np.ndarray

    @property
    def middle(self) -> list[int]:
        """The means, rounded down."""
        return [s // self.n for s in self.sums]

    def centred(self, vector: Column) -> Column:
        """The vector less the means, as doubles; whole parts are taken off before fractions."""
        middle, rest = F.lit(self.middle).cast("array<bigint>"), F.lit([s % self.n / self.n for s in self.sums])
        return F.zip_with(F.zip_with(vector, middle, lambda x, m: (x - m).cast("double")), rest, lambda x, r: x - r)


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """Adds ``row``, by which each task's rows fill blocks of their own, and gives the blocks' size; ``rows`` is a written table."""
    task, place = F.spark_partition_id(), F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    counts = rows.groupBy(task.alias("task")).count().collect()  # a number for each task
    size = min(BLOCK_ROWS, -(-sum(r["count"] for r in counts) // max(1, len(counts))) or 1)
    first, starts = 0, {}
    for at, n in sorted(map(tuple, counts)):
        starts[at] = first
        first += -(-n // size) * size
    known = F.lit([starts.get(at, 0) for at in range(max(starts, default=0) + 1)]).cast("array<bigint>")
    return rows.withColumn("row", F.element_at(known, task + 1) + place), size


def _blocks(rows: DataFrame, size: int, width: int, side: int = 1) -> BlockMatrix:
    """``row`` and ``vector`` as a matrix; its blocks of ``size`` rows follow one another in lines of ``side``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, np.zeros((size, width))

        def done() -> pa.RecordBatch:
            dense = {"type": 1, "numRows": size, "numCols": width, "colPtrs": None, "rowIndices": None, "values": held.ravel(), "isTransposed": True}
            return pa.RecordBatch.from_arrays([pa.array([dict(zip("ij", divmod(at, side), strict=True))], PLACE), pa.array([dense], DENSE)], ["at", "block"])

        for batch in batches:
            row, values = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, width)
            for block in np.unique(row // size).tolist():
                if at not in (None, block):
                    yield done()
                    held[:] = 0
                own, at = row // size == block, block
                held[row[own] % size] = values[own]
        if at is not None:
            yield done()

    kind = StructType().add("at", StructType().add("i", "long").add("j", "long")).add("block", MatrixUDT())
    filled = rows.select("row", "vector").mapInArrow(fill, kind)
    # The same call as in BlockMatrix's constructor, without a way through Python objects.
    return BlockMatrix(callMLlibFunc("createBlockMatrix", filled, size, width, 0, 0), size, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself, with its rows dealt over as many tasks as it has partitions."""
    flipped, parts = matrix.transpose(), matrix._java_matrix_wrapper._java_model.blocks().getNumPartitions()
    product = flipped._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, flipped.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def fit_whitening(distinct: DataFrame, width: int, components: int) -> Whitening:
    """Components of the written table's column ``vector``, the strongest first."""
    each = distinct.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.count("x"), F.sum(F.col("x").cast("decimal(38,0)")))
    sums = sorted(map(tuple, each.collect()))
    model = Whitening(sums[0][1] if sums else 0, [int(s) for _, _, s in sums], np.zeros((width, 0)), np.zeros(0))
    if not sums:
        return model
    rows, size = _numbered(distinct)
    covariance = _scatter(_blocks(rows.select("row", model.centred(F.col("vector")).alias("vector")), size, width)) / model.n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * width * np.finfo("float64").eps]
    return Whitening(model.n, model.sums, vectors[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance))


def _projected(rows: DataFrame, size: int, width: int, matrix: np.ndarray) -> DataFrame:
    """Columns row and whitened for ``row`` and the centred ``vector``.

    The blocks form a square, and the small matrix stands along the diagonal, so
    that Spark's grid of result blocks has as many tasks as there are blocks to fill.
    """
    spark, found = rows.sparkSession, matrix.shape[1]
    last = rows.agg(F.max("row")).first()[0]
    side = isqrt(last // size) + 1
    small = spark.sparkContext.parallelize(range(side), min(side, spark.sparkContext.defaultParallelism)).map(
        lambda i: ((i, i), DenseMatrix(width, found, matrix.ravel(order="F")))
    )
    product = _blocks(rows, size, width, side).multiply(BlockMatrix(small, width, found))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                flat = np.asarray(values).reshape(found, -1).T.ravel()
                each = pa.ListArray.from_arrays(pa.array(range(0, len(flat) + 1, found), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([pa.array(range(first, first + len(each)), pa.int64()), each], ["row", "whitened"])

    blocks = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("at", "block")
    first = (F.col("at._1").cast("long") * side + F.col("at._2")) * size
    return blocks.select(first.alias("first"), F.unwrap_udt("block")["values"].alias("values")).mapInArrow(lines, "row long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Whitening, float]:
    """Whitened vectors (id, vector, whitened), the model, and how far their covariance is from the identity.

    Vectors are arrays of whole numbers; null ones and those with a null take no
    part, and shorter ones count as filled up with zeros. The model is learned from
    each distinct vector once, so copies don't weigh more, and the covariance is
    measured over the same vectors. Directions without variance give no component:
    equal vectors have an empty ``whitened``. Repeated rows and null ids stay. An
    empty table gives no rows, a model without components and an error of 0.
    """
    whole = F.col(vector_col).isNotNull() & ~F.exists(F.coalesce(vector_col, F.array()), lambda x: x.isNull())
    rows = vectors.where(whole).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows, size = _numbered(rows.withColumn("vector", filled).checkpoint())
    distinct = rows.groupBy("vector").agg(F.min("row").alias("first")).checkpoint()
    model = fit_whitening(distinct.select("vector"), width, components)
    if not model.explained.size:
        return rows.select("id", "vector", F.array().cast("array<double>").alias("whitened")), model, 0.0
    found = _projected(rows.select("row", model.centred(F.col("vector")).alias("vector")), size, width, model.matrix)
    found = rows.join(found, "row").checkpoint()
    fitted = found.join(distinct.select(F.col("first").alias("row")), "row", "left_semi").select(F.col("whitened").alias("vector"))
    covariance = _scatter(_blocks(*_numbered(fitted.checkpoint()), len(model.explained))) / model.n
    return found.select("id", "vector", "whitened"), model, float(np.abs(covariance - np.eye(len(covariance))).max())
