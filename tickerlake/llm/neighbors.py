"""Nearest neighbours by counting collisions of single projections.

Every task keeps its vectors in one sorted array per random projection. A
query opens a window around its own value in each array and widens all windows
step by step. A vector that lies in enough windows at once is measured exactly.
The search ends when any nearer vector would almost surely have been counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Random projections, and the share of them in which a vector must collide to be measured.
PROJECTIONS = 32
THRESHOLD = 0.5
#: Standard deviations of safety with which a nearer vector would have reached the threshold.
SAFETY = 1.0
#: Share of the vectors in the first windows, and how much wider each next step is.
FIRST_SHARE = 0.1
WIDEN = 1.8
#: Queries that are sent to all tasks at a time.
QUERY_BLOCK = 4_096


class CollisionIndex:
    """Sorted projections of some vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 0) -> None:
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        values = vectors @ self.directions
        self.order = np.argsort(values, axis=0, kind="stable").T.astype(np.int64)
        self.sorted = np.take_along_axis(values.T, self.order, axis=1)

    def _reached(self, half: float, distance: float) -> bool:
        """Whether a vector at ``distance`` would be in enough windows of half width ``half``."""
        if distance == 0:
            return True
        share = math.erf(half / distance / math.sqrt(2))
        return PROJECTIONS * share - SAFETY * math.sqrt(PROJECTIONS * share * (1 - share)) >= THRESHOLD * PROJECTIONS

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, nearest first, ties by id; ``own`` is left out."""
        n = len(self.ids)
        at = query @ self.directions
        middle = np.array([np.searchsorted(s, v) for s, v in zip(self.sorted, at, strict=True)])
        reach = max(1, int(n * FIRST_SHARE / 2))
        rows = np.arange(PROJECTIONS)
        edge = np.abs(self.sorted[rows, np.minimum(n - 1, middle + reach)] - at)
        half = max(float(np.median(edge)), 1e-12)
        low, high = middle.copy(), middle.copy()
        counts = np.zeros(n, np.int64)
        measured = self.ids == own
        near_ids, near = self.ids[:0], np.zeros(0)
        while True:
            left = np.array([np.searchsorted(s, v) for s, v in zip(self.sorted, at - half, strict=True)])
            right = np.array([np.searchsorted(s, v, "right") for s, v in zip(self.sorted, at + half, strict=True)])
            fresh = [o[a:b] for o, a, b in zip(self.order, left, low, strict=True)] + [o[a:b] for o, a, b in zip(self.order, high, right, strict=True)]
            counts += np.bincount(np.concatenate(fresh), minlength=n)
            low, high = np.minimum(low, left), np.maximum(high, right)
            found = np.flatnonzero((counts >= THRESHOLD * PROJECTIONS) & ~measured)
            if len(found):
                measured[found] = True
                near_ids = np.concatenate([near_ids, self.ids[found]])
                near = np.concatenate([near, np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1))])
                best = np.lexsort((near_ids, near))[:k]
                near_ids, near = near_ids[best], near[best]
            if measured.all() or (len(near) == k and self._reached(half, near[-1])):
                return near_ids, near
            half *= WIDEN


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that have a direction: no nulls, NaNs or infinities, not all zero."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and a matrix for the vectors of each length."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = pa.array(np.flatnonzero(lengths == length))
        yield ids.take(rows).to_numpy(), vectors.take(rows).flatten().to_numpy().reshape(-1, length)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries`` by Euclidean distance.

    Both have ``vec_id`` and ``embedding``; a query's own id is no candidate,
    and vectors are compared with those of their length. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (the distance), ties to the
    smaller ``vec_id``. Rows without a direction (see ``usable``) take no
    part, and repeated queries count once. Other columns are ignored.

    Queries go out in blocks of bounded size, and every task searches its own
    vectors, so the index is never in one place.
    """
    vectors = usable(vectors)
    queries = usable(queries).dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // QUERY_BLOCK)
    results = []
    for block in range(max(1, blocks)):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))) == block).toArrow().combine_chunks()
        asked = list(_by_length(part.column(0).combine_chunks(), part.column(1).combine_chunks())) if part.num_rows else []

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, matrix in _by_length(batch.column(0), batch.column(1)):
                    index = CollisionIndex(ids, matrix)
                    for query_ids, points in asked:
                        if points.shape[1] == matrix.shape[1]:
                            found = [(q, *index.search(q, p, k)) for q, p in zip(query_ids, points, strict=True)]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.repeat(query_ids, [len(f[1]) for f in found])), pa.array(np.concatenate([f[1] for f in found])),
                                 pa.array(np.concatenate([f[2] for f in found]))], ["query_id", "vec_id", "score"])

        results.append(vectors.mapInArrow(search, "query_id long, vec_id long, score double"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
