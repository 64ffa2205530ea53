"""Relative strength index of streamed quotes, right for any order of arrival.

A quote changes its own RSI and that of the few quotes after it. Each batch
works out only these and adds them to a table of changes, where a later value
of a quote replaces an earlier one. It reads the days that it has quotes of and,
of a symbol's other days, the first and last few prices, which are kept in a
small table of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlake.operators.aggregates import EVENT_ORDER
from tickerlake.operators.frames import row_frames
from tickerlake.operators.windows import rsi_columns
from tickerlake.plans.store import read_or_empty, write_batch
from tickerlake.streaming.partials import add_partials, read_partials

PRICES = "symbol string, market_timestamp timestamp, fetched_at timestamp, seq long, current_price double, trade_date date"
COLUMNS = ["symbol", *EVENT_ORDER, "current_price", "trade_date"]
CHANGES = "symbol string, market_timestamp timestamp, fetched_at timestamp, seq long, copy int, rsi double, batch int"


def _same_day(a: DataFrame, b: DataFrame):
    return a["symbol"].eqNullSafe(b["symbol"]) & a["trade_date"].eqNullSafe(b["trade_date"])


def newest_edges(edges: DataFrame) -> DataFrame:
    """Of the prices kept for each symbol and day, those of the newest version."""
    newest = F.max("version").over(Window.partitionBy("symbol", "trade_date"))
    return edges.withColumn("_newest", newest).where("version = _newest").drop("_newest")


def _edges(days: DataFrame, rows: int) -> DataFrame:
    """The first and the last ``rows`` prices of each symbol and day."""
    day = Window.partitionBy("symbol", "trade_date")
    placed = days.withColumn("_at", F.row_number().over(day.orderBy(*EVENT_ORDER))).withColumn("_all", F.count("*").over(day))
    return placed.where((F.col("_at") <= rows) | (F.col("_at") > F.col("_all") - rows)).select(*COLUMNS)


def add_rsi_changes(spark: SparkSession, root: str, batch_id: int, preceding: int = 10) -> None:
    """Work out the RSI values that the batch changes, from the table ``silver`` that already holds it."""
    reach = preceding + 1
    silver = read_or_empty(spark, root, "silver", f"{PRICES}, batch int")
    touched = silver.where(F.col("batch") == batch_id).select("symbol", "trade_date").distinct()
    days = [r[0] for r in touched.select("trade_date").distinct().collect()]
    if not days:
        return
    in_days = reduce(lambda a, b: a | b, [F.col("trade_date").isNull() if d is None else F.col("trade_date") == F.lit(d) for d in days])
    stored = silver.where(in_days)
    whole = stored.join(touched, _same_day(stored, touched), "left_semi").select(*COLUMNS, (F.col("batch") == batch_id).alias("is_new"))
    kept = newest_edges(read_partials(spark, root, "edges", f"{PRICES}, version int").where(F.col("version") < batch_id))
    symbols = touched.select("symbol").distinct()
    others = kept.join(touched, _same_day(kept, touched), "left_anti")
    others = others.join(symbols, others["symbol"].eqNullSafe(symbols["symbol"]), "left_semi").select(*COLUMNS, F.lit(False).alias("is_new"))

    def compute(rows: DataFrame, w: WindowSpec) -> DataFrame:
        # Copies of a quote are told apart by their place among each other.
        return (
            rsi_columns(rows, w, preceding)
            .withColumn("copy", F.row_number().over(w) - F.rank().over(w))
            .withColumn("changed", F.max("is_new").over(w.rowsBetween(-reach, 0)))
        )

    changes = row_frames(whole.unionByName(others), compute, "symbol", EVENT_ORDER, reach).where("changed")
    write_batch(changes.select("symbol", *EVENT_ORDER, "copy", "rsi", F.lit(batch_id).alias("batch")), root, "rsi_changes", ["batch"])
    add_partials(_edges(whole, reach).withColumn("version", F.lit(batch_id)), batch_id, root, "edges", f"{PRICES}, version int", newest_edges)


def live_rsi(spark: SparkSession, root: str) -> DataFrame:
    """The RSI of every quote streamed so far, by the newest change of each."""
    changes = read_or_empty(spark, root, "rsi_changes", CHANGES)
    newest = changes.groupBy("symbol", *EVENT_ORDER, "copy").agg(F.max_by("rsi", "batch").alias("rsi"))
    return newest.select("symbol", "market_timestamp", "seq", "rsi")
