"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected on random lines, and each line keeps its projections in a sorted array. A
query opens a window around its own projection on every line. Widening the windows stands for
hashing anew with wider buckets. Vectors that fall into enough windows are verified by their exact
distance, until the nearest ones found are nearer than the radius that the windows cover.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 24
#: Half a window's width in units of the radius, and the windows that a vector must fall into: a
#: vector within the radius passes with a probability of 0.97.
HALF_WIDTH = 1.2
COLLISIONS = 15
WIDEN = 1.2


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 0):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self._lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        shifted = (self.vectors @ self._lines).T
        self._order = np.argsort(shifted, axis=1, kind="stable").astype(np.int32)
        self._sorted = np.take_along_axis(shifted, self._order, axis=1)
        self._spread = float(np.median(self._sorted[:, -1] - self._sorted[:, 0])) if len(ids) else 0.0

    def nearest(self, query: np.ndarray, query_id: int, k: int) -> list[tuple[float, int]]:
        """The ``k`` nearest other vectors found, as (distance, id), ties to the smaller id."""
        query = query.astype(np.float64)
        at = query @ self._lines
        low = high = np.array([np.searchsorted(line, x) for line, x in zip(self._sorted, at)])
        hits = np.zeros(len(self.ids), np.int64)
        distances = np.full(len(self.ids), np.inf)
        seen = np.zeros(len(self.ids), bool)
        radius = max(self._spread / 50, float(np.linalg.norm(query)) * 1e-3)
        others = len(self.ids) - int((self.ids == query_id).sum())
        while True:
            reach = HALF_WIDTH * radius
            new_low = np.array([np.searchsorted(line, x - reach) for line, x in zip(self._sorted, at)])
            new_high = np.array([np.searchsorted(line, x + reach, "right") for line, x in zip(self._sorted, at)])
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            added = [part for order, a, b, c, d in zip(self._order, new_low, low, high, new_high) for part in (order[a:b], order[c:d])]
            hits += np.bincount(np.concatenate(added), minlength=len(hits))
            low, high = new_low, new_high
            fresh = np.flatnonzero((hits >= COLLISIONS) & ~seen)
            seen[fresh] = True
            distances[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
            distances[self.ids == query_id] = np.inf
            found = np.flatnonzero(distances <= radius)
            if len(found) >= min(k, others) or seen.all():
                break
            radius *= WIDEN
        found = np.flatnonzero(np.isfinite(distances))
        best = found[np.lexsort((self.ids[found], distances[found]))[:k]]
        return [(float(distances[i]), int(self.ids[i])) for i in best]


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null, not zero and without null or non-finite components."""
    values = F.col(vector_col)
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.where(values.isNotNull() & fine & F.exists(values, lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, block_size: int = 8192) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries``, a row's own id left out.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the Euclidean distance in
    double precision. All vectors are indexed, in blocks of about ``block_size`` dealt by a hash of
    the id; every block answers all queries and the answers are merged. Vectors of another length
    than the query are no candidates; see :func:`usable` for rows that take no part.
    """
    rows = usable(vectors, vector_col).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    asked = usable(queries, vector_col).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    blocks = max(1, -(-rows.count() // block_size))
    dealt = rows.withColumn("size", F.size("v")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    spread = asked.withColumn("size", F.size("v")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table.column("v").combine_chunks()
        return table.column("id").to_numpy(), values.flatten().to_numpy().reshape(len(values), -1)

    def answer(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            index = CollisionIndex(*matrix(block))
            for query_id, query in zip(*matrix(asked)):
                found += [(int(query_id), i, d) for d, i in index.nearest(query, query_id, k)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    answers = dealt.groupBy("size", "block").cogroup(spread.groupBy("size", "block")).applyInArrow(answer, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
