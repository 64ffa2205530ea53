"""The quote topic: records in the broker's shape, decoding and publishing.

A record carries ``key``, ``value`` (UTF-8 JSON bytes), ``topic``,
``partition``, ``offset`` and ``timestamp``. The topic is reached through a
Spark data source: ``kafka`` on a cluster, or any file format holding
records of the same shape (useful where no broker is reachable). Offsets
checkpointed by the consuming query replace the consumer's own commits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schema
from tickerlake.functions import json as J

QUOTE_TOPIC = "stock-quotes"


@dataclass(frozen=True)
class Topic:
    """Where records are read from and written to.

    ``fmt='kafka'`` uses Spark's Kafka source and sink with ``options``
    (``kafka.bootstrap.servers`` and so on); any other format reads and
    appends record files at ``path``.
    """

    name: str = QUOTE_TOPIC
    fmt: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)


def as_records(messages: DataFrame, topic: str = QUOTE_TOPIC, key_col: str | None = "symbol", value_col: str = "value") -> DataFrame:
    """Messages as topic records: UTF-8 bytes of the JSON text, keyed by symbol."""
    key = J.encode_utf8(F.col(key_col)) if key_col else F.lit(None).cast("binary")
    return messages.select(
        key.alias("key"), J.encode_utf8(F.col(value_col)).alias("value"), F.lit(topic).alias("topic")
    )


def publish(records: DataFrame, topic: Topic, mode: str = "append") -> None:
    """Batch write of records to the topic.

    A file-backed topic may be written with ``mode='overwrite'`` to replace
    what one run published; a broker topic is always appended to.
    """
    if topic.fmt == "kafka":
        records.write.format("kafka").options(**topic.options).option("topic", topic.name).save()
    else:
        records.write.mode(mode).format(topic.fmt).options(**topic.options).save(topic.path)


def publish_stream(records: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None):
    """Streaming write of records to the topic, with a checkpoint.

    The Kafka sink is at-least-once; a file-backed topic is written through
    the file sink, whose commit log makes it exactly-once.
    """
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    if topic.fmt == "kafka":
        writer = writer.format("kafka").options(**topic.options).option("topic", topic.name)
    else:
        writer = writer.format(topic.fmt).options(**topic.options).option("path", topic.path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_stream(spark: SparkSession, topic: Topic, starting: str = "earliest") -> DataFrame:
    """Streaming read of the topic's records from ``starting`` offsets."""
    if topic.fmt == "kafka":
        return (
            spark.readStream.format("kafka")
            .options(**topic.options)
            .option("subscribe", topic.name)
            .option("startingOffsets", starting)
            .load()
        )
    return spark.readStream.schema(schema.TOPIC_RECORDS).format(topic.fmt).options(**topic.options).load(topic.path)


def decode_records(records: DataFrame) -> DataFrame:
    """Adds ``text`` (the value as UTF-8 text, NULL if not UTF-8) and ``message``
    (the parsed VARIANT when the text is one strict JSON object, else NULL)."""
    text = J.utf8_text("value")
    return records.withColumn("text", text).withColumn("message", J.strict_object("text"))


def json_decode(records: DataFrame) -> DataFrame:
    """Per record: whether the value is one strict JSON object, and its sorted keys."""
    d = decode_records(records)
    is_object = F.col("message").isNotNull()
    return d.select(
        "partition",
        "offset",
        is_object.alias("is_object"),
        F.when(is_object, J.object_keys("message")).alias("keys"),
    )
