"""Prepare the stored documents for training a language model, stage by stage.

Every stage takes the documents that the stage before it kept and returns
them with the same columns; the last returns token ids. Each result is written
as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import bpe, jaccard, mixing, quality, secrets
from tickerlake.llm.graph import shared_copy
from tickerlake.sources.tables import table_file

#: Documents whose quality score is lower are dropped.
LEAST_QUALITY = 0.3
#: Weights of the sources, in turn, and the share of all words that the mix keeps, in percent.
SOURCE_WEIGHTS = [3, 2, 2]
MIX_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_file(data_dir, "labels"))
    return quality.scored(docs, labels, name="_quality").where(F.col("_quality") >= LEAST_QUALITY).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return jaccard.one_of_each_group(docs, words=5, percent=80)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secrets.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source up to its share of the mix."""
    return mixing.mixed(docs, SOURCE_WEIGHTS, MIX_PERCENT)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return bpe.encoded(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("secrets", remove_secrets),
    ("mixture", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = spark.read.parquet(table_file(data_dir, "documents"))
    for _, stage in STAGES:
        docs = shared_copy(stage(spark, docs, data_dir))
    return docs
