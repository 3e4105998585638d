"""Exact top-k search by inner product over an impact-ordered index.

Every dimension of a tile of vectors is a posting list, ordered by value and cut
into segments of equal quantised value. A query takes segments by what they can
add to its scores, largest first, and leaves a vector aside only once the most
that it can still reach is below the k-th best score known. Vectors that may
still belong to the result are scored in full.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 16_384
TILE_QUERIES = 4_096
#: Component values share a segment if they agree after division by this.
LEVEL = 32


class ImpactIndex:
    """Posting segments of a matrix of whole numbers, one row per vector."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype("float64")
        self.reach = np.abs(self.rows).max(initial=0)
        self.order = np.argsort(rows, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.rows.T, self.order, axis=1)
        cuts = []
        for d, values in enumerate(self.values):
            edges = np.flatnonzero(np.diff(values // LEVEL)) + 1
            cuts += [(d, a, b) for a, b in zip([0, *edges], [*edges, len(values)], strict=True)]
        self.dim, self.lo, self.hi = np.array(cuts).reshape(-1, 3).T
        self.low, self.high = self.values[self.dim, self.lo], self.values[self.dim, self.hi - 1]

    def search(self, query: np.ndarray, k: int, skip: np.ndarray) -> np.ndarray:
        """Rows that hold the k best scores, ties with the last one included; rows in ``skip`` have none.

        Rows within rounding error of the k-th best are kept too.
        """
        n = len(self.rows)
        doubt = len(query) ** 2 * self.reach * np.abs(query).max(initial=0) * 2.0**-50
        ends = np.stack((query[self.dim] * self.low, query[self.dim] * self.high))
        floor = np.full(len(query), np.inf)
        np.minimum.at(floor, self.dim, ends.min(axis=0))
        gain = ends.max(axis=0) - floor[self.dim]  # what a segment adds at most over its dimension's least
        turn = np.argsort(-gain, kind="stable")
        done = np.cumsum((self.hi - self.lo)[turn])
        score, best = np.full(n, floor.sum()), -np.inf
        score[skip] = -np.inf
        possible, at = np.arange(n), 0
        while at < len(turn) and len(possible) > 4 * k:
            upto = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + done[-1] / 8)))
            for s in turn[at:upto].tolist():
                d, a, b = self.dim[s], self.lo[s], self.hi[s]
                score[self.order[d, a:b]] += query[d] * self.values[d, a:b] - floor[d]
            at = upto
            left = np.zeros(len(query))
            np.maximum.at(left, self.dim[turn[at:]], gain[turn[at:]])
            if n > k:
                first = np.setdiff1d(np.argpartition(-score, k)[: k + 1], skip)
                if len(first) >= k:
                    best = max(best, np.partition(self.rows[first] @ query, len(first) - k)[len(first) - k])
            possible = possible[score[possible] + left.sum() >= best - doubt]
        return np.setdiff1d(possible, skip)


def _matrix(vectors: pd.Series) -> np.ndarray:
    width = vectors.map(len).max()
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors]) if len(vectors) else np.zeros((0, 0))


def _search_tile(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            both = _matrix(pd.concat([queries["vector"], rows["vector"]]))
            if both.shape[1] * int(np.abs(both).max(initial=0)) ** 2 >= 2**63:
                both = both.astype(object)
            asked, held, ids = both[: len(queries)], both[len(queries) :], rows["id"].to_numpy()
            index = ImpactIndex(held)
            for own, query in zip(queries["id"].to_numpy(), asked, strict=True):
                found = index.search(query.astype("float64"), k, np.flatnonzero(ids == own))
                scores = held[found] @ query
                top = np.lexsort((ids[found], -scores))[:k]
                out.append(pd.DataFrame({"query_id": own, "id": ids[found][top], "score": [Decimal(int(s)) for s in scores[top]]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's k best other rows: query_id, rank (from 1), id, score.

    Vectors are arrays of whole numbers of at most 2**53; the score is their exact
    inner product, and equal scores go to the smaller id. Components that a
    shorter vector lacks count as 0. Rows with a null id, vector or component take
    no part. Rows with the query's id are its own; repeated queries count once.
    Queries and rows meet in tiles of bounded size, each pair of tiles in a group.
    """
    whole = F.col(vector_col).isNotNull() & ~F.exists(F.coalesce(vector_col, F.array()), lambda x: x.isNull())
    rows = vectors.where(whole & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("long")).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    tiles, groups = max(1, -(-n // TILE_ROWS)), max(1, -(-asking // TILE_QUERIES))
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))
    asked = rows.where("asks").dropDuplicates(["id"]).select("id", "vector", part(groups).alias("group"), every(tiles).alias("tile"))
    held = rows.select("id", "vector", part(tiles).alias("tile"), every(groups).alias("group"))
    found = asked.groupBy("tile", "group").cogroup(held.groupBy("tile", "group")).applyInPandas(_search_tile(k), "query_id long, id long, score decimal(38,0)")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
