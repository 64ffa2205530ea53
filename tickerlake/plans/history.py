"""The stored trade history, into which each load of quotes is merged.

Two tables are kept by trading day: ``polls``, every quote once, and
``trade_history``, the ticks merged from them. A merge touches only the days that
the load has quotes of. It writes a new version of each and then one small file
that says which version holds; until that is there, readers see the versions
before. A quote that is loaded again is already among the polls, so it changes
nothing, and since a day is always merged from all its polls, neither the order
of the loads nor how the quotes are split into loads matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.time import utc_date
from tickerlake.operators import trades
from tickerlake.plans.store import balanced, read_or_empty
from tickerlake.session import table_path

VERSIONS = "trade_date date, load int"
POLLS = (
    "ticker string, market_timestamp timestamp, seq bigint, current_price double, day_high double, day_low double, "
    "day_open double, prev_close double, fetched_at timestamp"
)
HISTORY = (
    "ticker string, market_timestamp timestamp, current_price double, day_high double, day_low double, day_open double, "
    "prev_close double, fetched_at timestamp, polls bigint"
)


def _versions(spark: SparkSession, root: str) -> dict:
    """The load whose version of each trading day holds; one entry a day."""
    log = read_or_empty(spark, root, "history_versions", VERSIONS)
    return {r.trade_date: r.load for r in log.groupBy("trade_date").agg(F.max("load").alias("load")).collect()}


def _read_days(spark: SparkSession, root: str, name: str, schema_ddl: str, days: dict) -> DataFrame:
    """The rows of the given versions of some days of a table."""
    if not days:
        return spark.createDataFrame([], schema_ddl)
    base = table_path(root, name)
    folders = [f"{base}/load={load}/trade_date={day}" for day, load in sorted(days.items())]
    return spark.read.schema(schema_ddl).parquet(*folders)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The trade history as it holds now."""
    return _read_days(spark, root, "trade_history", HISTORY, _versions(spark, root))


def merge_quotes(quotes: DataFrame, root: str) -> DataFrame:
    """Merge a load of quotes into the trade history stored under ``root`` and return the history."""
    spark = quotes.sparkSession
    held = _versions(spark, root)
    load = max(held.values(), default=-1) + 1
    found = trades.trades(quotes)
    touched = [r[0] for r in found.select(utc_date("market_timestamp")).distinct().collect()]  # days, not rows
    if not touched:
        return read_history(spark, root)
    before = _read_days(spark, root, "polls", POLLS, {day: held[day] for day in touched if day in held})
    polls = _write_days(before.unionByName(found).dropDuplicates(["ticker", "market_timestamp", "seq"]), root, "polls", POLLS, load)
    _write_days(trades.merged(polls), root, "trade_history", HISTORY, load)
    # A single file: it is there as a whole or not at all.
    entry = spark.createDataFrame([(day,) for day in touched], "trade_date date")
    entry.coalesce(1).write.mode("overwrite").parquet(f"{table_path(root, 'history_versions')}/load={load}")
    return read_history(spark, root)


def _write_days(rows: DataFrame, root: str, name: str, schema_ddl: str, load: int) -> DataFrame:
    """Write a load's version of some days, in place of what an interrupted merge left, and return it as stored."""
    path = f"{table_path(root, name)}/load={load}"
    dated = balanced(rows.withColumn("trade_date", utc_date("market_timestamp")), ["trade_date"])
    dated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("trade_date").parquet(path)
    return rows.sparkSession.read.schema(schema_ddl).parquet(path)
