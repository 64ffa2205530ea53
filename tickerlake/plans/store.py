"""Writing and publishing tables.

Tables are Parquet folders under a root on shared storage. A job writes a
table and continues from what it wrote, which cuts the lineage and means a
lost executor costs a re-read, not a recomputation of everything upstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import table_path
from tickerlake.sources.tables import exists

#: Folders and rows that one task writes on average, at most, where rows are few and folders many.
TASK_FOLDERS = 100
TASK_ROWS = 100_000


def balanced(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Rebalance rows before a write so files come out few and evenly sized.

    With a partitioned layout, rows of one folder are gathered by a hash of
    the partition columns; adaptive execution then splits a folder that holds
    too much (a hot symbol) into several tasks and merges small ones, so the
    write neither scatters one folder over every task nor puts a hot one on
    a single task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as table ``name`` under ``root`` and return the stored table."""
    path = table_path(root, name)
    writer = balanced(df, partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_batch(df: DataFrame, root: str, name: str, partition_by: list[str]) -> None:
    """Idempotent write of one micro-batch: replaces only the partitions it holds.

    Streaming jobs tag rows with the batch id and include it in
    ``partition_by``, so a batch replayed after a restart overwrites its own
    earlier output instead of adding to it. The column ``batch`` is the same
    in all rows, so they aren't gathered by it.
    """
    (
        balanced(df, [c for c in partition_by if c != "batch"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table_path(root, name))
    )


def replace_batch(df: DataFrame, root: str, name: str, batch_id: int, partition_by: list[str] | None = None) -> DataFrame:
    """Write one batch of table ``name`` in place of whatever it held, and return it as stored.

    Unlike ``write_batch`` this also replaces folders for which the batch has
    no rows any more, so a batch may be repeated with other input.
    """
    path = f"{table_path(root, name)}/batch={batch_id}"
    writer = balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text_folders(df: DataFrame, root: str, name: str, text: str, folder: str) -> None:
    """Write column ``text`` of ``df`` as lines, in a folder under ``name`` for each value of column ``folder``.

    A new file costs as much time as thousands of lines, so tasks are dealt by
    the number of folders, not by size alone. They take the rows in order: most
    folders get a single file, and one with very many rows is shared by tasks.
    """
    folders, rows = df.agg(F.count_distinct(folder), F.count("*")).first()
    tasks = max(1, -(-folders // TASK_FOLDERS), -(-rows // TASK_ROWS))
    df.select(text, folder).repartitionByRange(tasks, folder, text).write.mode("overwrite").partitionBy(folder).text(table_path(root, name))


def read_or_empty(spark: SparkSession, root: str, name: str, schema_ddl: str) -> DataFrame:
    """The stored table, or an empty one with ``schema_ddl`` when nothing was written yet."""
    path = table_path(root, name)
    if not exists(spark, path):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(path)


def register_table(spark: SparkSession, database: str, name: str, root: str, folder: str | None = None) -> str:
    """Register a Parquet folder under ``root``, by default ``name``, in the catalog as ``database.name``.

    The table is external: dropping it from the catalog leaves the files.
    Partition folders already written are registered with it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    full = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(f"{database}.{name}", path=table_path(root, folder or name), source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name, database)):
        spark.catalog.recoverPartitions(f"{database}.{name}")
    return f"{database}.{name}"
