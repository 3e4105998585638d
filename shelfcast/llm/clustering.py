"""Clusters of whole-number vectors around centroids, with distances read from lookup tables.

In every round each batch of vectors tabulates, for each dimension, the squared
difference between every value that occurs and every centroid. A vector's
distances are then sums of table rows. All sums are exact, so the result doesn't
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = pa.decimal128(38, 0)


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (the first of several) and its squared distance."""
    reach = max(int(np.abs(m).max(initial=0)) for m in (values, centroids))
    if values.shape[1] * (2 * reach) ** 2 >= 2**63:
        values, centroids = values.astype(object), centroids.astype(object)
    distances = np.zeros((len(values), len(centroids)), values.dtype)
    for column, centres in zip(values.T, centroids.T, strict=True):
        occurring, place = np.unique(column, return_inverse=True)
        table = (occurring[:, None] - centres) ** 2
        distances += table[place]
    best = distances.argmin(axis=1) if len(values) else np.zeros(0, "int64")
    return best, distances[np.arange(len(values)), best]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _cluster_sums(centroids: np.ndarray):
    """A task's count and component sums of each cluster that it has vectors of."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), "int64"), np.zeros(centroids.shape, object)
        for batch in batches:
            values = _matrix(batch.column(0), centroids.shape[1])
            best, _ = nearest(values, centroids)
            for cluster in np.unique(best).tolist():
                own = values[best == cluster]
                # Two halves of a number add up without overflow.
                sums[cluster] += (own >> 32).sum(axis=0).astype(object) * 2**32 + (own & 0xFFFFFFFF).sum(axis=0).astype(object)
                counts[cluster] += len(own)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(counts[held]), pa.array([list(map(Decimal, s)) for s in sums[held]], pa.list_(EXACT))],
            ["cluster", "n", "sums"],
        )

    return add


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest(_matrix(batch.column(1), centroids.shape[1]), centroids)
            exact = pa.array(distance).cast(EXACT) if distance.dtype != object else pa.array(list(map(Decimal, distance)), EXACT)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int32()), exact], ["id", "cluster", "distance"])

    return assign


def cluster_vectors(vectors: DataFrame, order: Column, k: int = 40, rounds: int = 5, width: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's cluster: id, cluster, distance, cluster_inertia, inertia, centroid.

    Vectors are arrays of ``width`` whole numbers; those that are null, hold a null
    or have another length take no part. The first ``k`` of them by ``order`` (equal
    ones by their components) are the first centroids, or all if there are fewer. A
    round moves each centroid to the rounded-down mean of its vectors; one without
    vectors stays. Distances are squared. Repeated rows and null ids count like any
    other. Nothing but the centroids and sums for each of them reaches the driver.
    """
    whole = (F.size(vector_col) == width) & ~F.exists(vector_col, lambda x: x.isNull())
    rows = vectors.where(whole).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"), order.alias("turn")).checkpoint()
    first = rows.orderBy(F.col("turn").asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], "int64").reshape(-1, width)
    for _ in range(rounds if first else 0):
        parts = rows.select("vector").mapInArrow(_cluster_sums(centroids), "cluster int, n long, sums array<decimal(38,0)>")
        sums = parts.select("cluster", "n", F.posexplode("sums").alias("at", "s")).groupBy("cluster", "at").agg(F.sum("n"), F.sum("s"))
        centroids = centroids.copy()
        for cluster, at, n, total in sums.collect():
            centroids[cluster, at] = int(total) // n
    kind = rows.select("id").dtypes[0][1]
    found = rows.select("id", "vector").mapInArrow(_assign(centroids), f"id {kind}, cluster int, distance decimal(38,0)").checkpoint()
    inertia = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(c, inertia.get(c), sum(inertia.values()), m.tolist()) for c, m in enumerate(centroids)],
        "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid array<bigint>",
    )
    return found.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
