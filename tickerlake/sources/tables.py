"""Readers for the stored tables, each with its declared schema.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Declaring the schema skips inference and lets Spark prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerlake import schema

SCHEMAS: dict[str, T.StructType] = {
    "quotes": schema.QUOTES,
    "api_responses": schema.API_RESPONSES,
    "topic_records": schema.TOPIC_RECORDS,
    "landing_objects": schema.LANDING_OBJECTS,
    "raw_quotes": schema.RAW_QUOTES,
    "loaded_messages": schema.RAW_QUOTES,
}


def table_file(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``data_dir``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_file(data_dir, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any storage that Spark reads, is a folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: all its Parquet files, in arrival order.

    A table stored as a folder is read part by part, and parts added to the
    folder are picked up by later triggers. A table stored as one file is that
    file alone. The checkpoint of the consuming query records which files were
    read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_file(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed quotes table."""
    return read_table(spark, data_dir, "quotes")
