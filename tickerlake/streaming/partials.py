"""Partial results of a stream, stored per micro-batch and merged when read.

Each batch adds one small partition, replaced as a whole if the batch runs
again. Every so many batches the partitions so far are merged into one, from
which later reads go on, so that reading stays quick however long the stream
runs. No row is ever too late: an old bucket gets one more partial result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.plans.store import read_or_empty, write_batch

MERGE_EVERY = 50


def read_partials(spark: SparkSession, root: str, name: str, schema_ddl: str) -> DataFrame:
    """All partial results stored under ``name``: the newest merged ones and those after them."""
    merged = read_or_empty(spark, root, f"{name}_merged", f"{schema_ddl}, batch int")
    parts = read_or_empty(spark, root, name, f"{schema_ddl}, batch int")
    through = merged.agg(F.coalesce(F.max("batch"), F.lit(-1))).scalar()
    newest = merged.where(F.col("batch") == through)
    return newest.unionByName(parts.where(F.col("batch") > through)).drop("batch")


def add_partials(
    partials: DataFrame,
    batch_id: int,
    root: str,
    name: str,
    schema_ddl: str,
    merge: Callable[[DataFrame], DataFrame],
    merge_every: int | None = None,
) -> None:
    """Store a batch's partial results; ``merge`` combines those of equal keys into the same columns."""
    write_batch(partials.withColumn("batch", F.lit(batch_id)), root, name, ["batch"])
    if (batch_id + 1) % (merge_every or MERGE_EVERY) == 0:
        stored = read_partials(partials.sparkSession, root, name, schema_ddl)
        write_batch(merge(stored).withColumn("batch", F.lit(batch_id)), root, f"{name}_merged", ["batch"])
