"""Finding published quote messages that never reached the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.operators import layers
from tickerlake.schema import BRONZE_COLUMNS


def lost_messages(records: DataFrame, loaded: DataFrame) -> DataFrame:
    """Messages of the topic that equal none of the loaded ones, each once, from its first record.

    Both sides are read into typed quotes, so spelling, order and further
    members of the JSON don't matter, and are counted together by all fields:
    NULL equals NULL, and a message sent very often costs one row per task.
    Unreadable values are left out. ``payload`` is the message's text on one line.
    """
    sent = layers.type_messages(records.select("partition", "offset", "timestamp", J.utf8_text("value").alias("v")), "v")
    arrived = layers.type_messages(loaded.select("v"), "v", [])
    record = F.struct("timestamp", "partition", "offset", "v").alias("record")
    none = F.lit(None).cast("struct<timestamp: timestamp, partition: int, offset: bigint, v: string>").alias("record")
    both = sent.select(layers.READABLE, *BRONZE_COLUMNS, record).unionByName(arrived.select(layers.READABLE, *BRONZE_COLUMNS, none))
    # Unreadable rows form a group of their own, which is dropped after counting: the JSON is parsed once.
    counted = both.groupBy(layers.READABLE, *BRONZE_COLUMNS).agg(
        F.min("record").alias("first"), F.count_if(F.col("record").isNull()).alias("arrived"), F.bool_and(layers.READABLE).alias("counts"))
    return counted.where("counts AND arrived = 0").select(
        "first.partition", "first.offset", F.col("first.timestamp").alias("published_at"), "symbol", "fetched_at",
        F.translate("first.v", "\n\r", "  ").alias("payload"))
