"""Connected components of an edge table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_root

#: Edges that one task reduces in memory at most.
TASK_EDGES = 1_000_000


def scratch_path(spark: SparkSession) -> str:
    """A new folder name in the storage that the driver and all executors share."""
    return f"{checkpoint_root(spark)}/tickerlake-{uuid.uuid4().hex}"


def shared_copy(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the checkpoint folder, so lost executors cost no recomputation."""
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _spanning_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition by a star for each of its components."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while (up := root.get(top, top)) != top:
            top = up
        while x != top:
            root[x], x = top, root.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    moved = [(x, top) for x in list(root) if (top := find(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in moved], pa.int64()) for i in (0, 1)], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (columns ``a``, ``b``) reaches: columns ``node``, ``root``.

    Tasks of at most ``TASK_EDGES`` edges reduce theirs to a star for each
    component. If there is more than one task, two steps join up their stars:
    every node links its larger neighbours to its smallest neighbour, then its
    smaller neighbours and itself to the smallest. This repeats until nothing
    changes, a number of rounds that grows with the logarithm of the
    component's size. Neighbour minima are aggregated before they are joined
    back, so a node with very many neighbours is no single task. Self-loops
    and NULL ends are ignored; nodes without an edge are not returned.
    """
    state = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges = shared_copy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"))
    now, before = edges.agg(*state).first(), None
    while now != before:
        tasks = -(-now[0] // TASK_EDGES)
        edges = shared_copy(edges.coalesce(max(1, tasks)).mapInArrow(_spanning_stars, "a long, b long"))
        if tasks <= 1:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        joined = edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")
        edges = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(joined.select("a", F.col("low").alias("b")))
        edges = shared_copy(edges.where("a > b").distinct())
        now, before = edges.agg(*state).first(), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
