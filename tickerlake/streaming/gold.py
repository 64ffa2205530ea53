"""Keeping the dashboard tables current as quotes stream in.

* ``last_quotes_stream``: a streaming aggregate (``max_by`` on the ingest
  order) whose state holds one row per symbol; each batch rewrites the
  table, so a late or out-of-order quote never displaces a newer one.
* ``candles_stream``: each batch stores what it adds to the ten-minute
  candles; ``live_candles`` merges it on reading, so late quotes count and
  the newest candles are there. A watermark only marks candles as final.
* ``rsi_stream``: each batch adds the RSI of its quotes and corrects those
  that follow them (see ``tickerlake.streaming.rsi``).
* ``gold_refresh_stream``: each batch brings all five dashboard tables up to
  date from what it adds and a small state per symbol; no batch reads all of
  silver, and late quotes count as if they had been on time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions.time import bucket_start, shift_minutes, truncate_minute
from tickerlake.operators import aggregates as A
from tickerlake.operators import gold, layers
from tickerlake.operators import windows as W
from tickerlake.plans import models
from tickerlake.plans.store import read_or_empty, replace_batch, write_batch, write_table
from tickerlake.session import table_path
from tickerlake.streaming import rsi
from tickerlake.streaming.ingest import ALL_AVAILABLE, start
from tickerlake.streaming.partials import add_partials, read_partials


def last_quotes_stream(quotes: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert the last-quotes table after every batch, from state, without rescanning."""
    silver = layers.silver_from_quotes(quotes)
    latest = silver.groupBy("symbol").agg(
        F.max_by(F.struct("current_price", "change_amount", "change_percent"), A.order_key(A.INGEST_ORDER)).alias("_q")
    ).select("symbol", "_q.current_price", "_q.change_amount", "_q.change_percent")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path(root, "last_quotes"))

    writer = latest.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or ALL_AVAILABLE)).start()


CANDLE_PARTS = (
    "symbol string, candle_time timestamp, candle_low double, candle_high double, "
    "first struct<key: struct<market_timestamp: timestamp, fetched_at: timestamp, seq: bigint>, price: double>, "
    "last struct<key: struct<market_timestamp: timestamp, fetched_at: timestamp, seq: bigint>, price: double>, "
    "price_sum double, quotes bigint, seen_until timestamp"
)


def candle_parts(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """What a batch of silver adds to each candle, in the columns of ``CANDLE_PARTS``.

    ``seen_until`` is the newest market time that isn't after its own fetch
    time, so a quote dated in the future doesn't close the candles before it.
    """
    priced = F.struct(A.order_key(A.EVENT_ORDER).alias("key"), F.col("current_price").alias("price"))
    plausible = F.col("market_timestamp") <= F.col("fetched_at")
    return (
        silver.where(F.col("market_timestamp").isNotNull())
        .groupBy("symbol", bucket_start("market_timestamp", minutes).alias("candle_time"))
        .agg(
            F.min("day_low").alias("candle_low"),
            F.max("day_high").alias("candle_high"),
            F.min(priced).alias("first"),
            F.max(priced).alias("last"),
            F.sum("current_price").alias("price_sum"),
            F.count(F.lit(1)).alias("quotes"),
            F.max(F.when(plausible, F.col("market_timestamp"))).alias("seen_until"),
        )
    )


def merge_candle_parts(parts: DataFrame) -> DataFrame:
    """One row per candle from the parts that the batches added."""
    return parts.groupBy("symbol", "candle_time").agg(
        F.min("candle_low").alias("candle_low"),
        F.max("candle_high").alias("candle_high"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("quotes").alias("quotes"),
        F.max("seen_until").alias("seen_until"),
    )


def candle_columns() -> list[Column]:
    """The columns of a candle, from its merged parts."""
    return [
        *map(F.col, ("symbol", "candle_time", "candle_low", "candle_high")),
        F.col("first.price").alias("candle_open"),
        F.col("last.price").alias("candle_close"),
        (F.col("price_sum") / F.col("quotes")).alias("trend_line"),
    ]


def candles_stream(quotes: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After every batch, store what it adds to the ten-minute candles; read them with ``live_candles``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = candle_parts(layers.silver_from_quotes(batch))
        add_partials(parts, batch_id, root, "candle_parts", CANDLE_PARTS, merge_candle_parts)

    return start(quotes, handle, checkpoint, trigger)


def live_candles(spark: SparkSession, root: str, minutes: int = 10, wait_minutes: int = 30) -> DataFrame:
    """Every candle of the quotes streamed so far, the newest included.

    ``is_final`` tells whether the stream is ``wait_minutes`` past the
    candle's end. A quote that comes later still corrects the candle.
    """
    candles = merge_candle_parts(read_partials(spark, root, "candle_parts", CANDLE_PARTS))
    watermark = shift_minutes(candles.agg(F.max("seen_until")).scalar(), -wait_minutes)
    return candles.select(
        *candle_columns(),
        F.coalesce(shift_minutes("candle_time", minutes) <= watermark, F.lit(False)).alias("is_final"),
    )


def _append_silver(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Add a batch of quotes to silver, stored by trading day, and return what it adds."""
    silver = layers.with_trade_date(layers.silver_from_quotes(batch))
    write_batch(silver.withColumn("batch", F.lit(batch_id)), root, "silver", ["trade_date", "batch"])
    return silver


def rsi_stream(quotes: DataFrame, root: str, checkpoint: str, preceding: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Work out each new quote's RSI and correct those after it; read them with ``rsi.live_rsi``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_silver(batch, batch_id, root)
        rsi.add_rsi_changes(batch.sparkSession, root, batch_id, preceding)

    return start(quotes, handle, checkpoint, trigger)


LAST = "symbol string, last struct<key: struct<fetched_at: timestamp, market_timestamp: timestamp, seq: bigint>, current_price: double, change_amount: double, change_percent: double>"
SPREAD = "symbol string, quotes bigint, mean double, squares double, newest timestamp"


def _state_before(spark: SparkSession, root: str, name: str, schema_ddl: str, batch_id: int) -> DataFrame:
    """A state table as the batch before ``batch_id`` left it."""
    stored = read_or_empty(spark, root, name, f"{schema_ddl}, batch int").where(F.col("batch") < batch_id)
    return stored.where(F.col("batch") == stored.agg(F.max("batch")).scalar()).drop("batch")


def last_of(silver: DataFrame) -> DataFrame:
    """Each symbol's last quote in ingest order, in the columns of ``LAST``."""
    quote = F.struct(A.order_key(A.INGEST_ORDER).alias("key"), "current_price", "change_amount", "change_percent")
    return silver.groupBy("symbol").agg(F.max(quote).alias("last"))


def spread_of(silver: DataFrame) -> DataFrame:
    """Each symbol's number of prices, their mean and the sum of squared distances from it, in the columns of ``SPREAD``."""
    price = F.col("current_price")
    return silver.groupBy("symbol").agg(
        F.count(price).alias("quotes"), F.avg(price).alias("mean"), (F.var_pop(price) * F.count(price)).alias("squares"),
        F.max("market_timestamp").alias("newest"))


def merge_spreads(before: DataFrame, added: DataFrame) -> DataFrame:
    """Put together two ``SPREAD`` tables with one row per symbol each.

    The distance of the two means, weighted by both counts, is what the squared
    distances grow by.
    """
    n = F.sum("quotes").cast("double")
    both = (n * n - F.sum(F.col("quotes").cast("double") * F.col("quotes"))) / 2
    apart = F.max("mean") - F.min("mean")
    return before.unionByName(added).groupBy("symbol").agg(
        F.sum("quotes").alias("quotes"),
        (F.sum(F.col("quotes") * F.col("mean")) / n).alias("mean"),
        (F.sum("squares") + both / n * apart * apart).alias("squares"),
        F.max("newest").alias("newest"),
    )


def _recent_average(silver: DataFrame, spread: DataFrame, minutes: int = 10) -> DataFrame:
    """``gold.avg_volatility_10min`` from each symbol's ``spread`` and the silver rows of the last minutes."""
    anchor = truncate_minute(F.lit(spread.agg(F.max("newest")).first()[0]))
    recent = layers.since(silver, shift_minutes(anchor, -minutes)).where(F.col("market_timestamp") <= anchor)
    volatility = F.sqrt(F.col("squares") / F.col("quotes"))
    return recent.groupBy("symbol").agg(F.avg("current_price").alias("avg_price_10min")).join(spread, "symbol").select(
        "symbol", "avg_price_10min", volatility.alias("volatility"), F.try_divide(volatility, F.col("mean")).alias("relative_volatility"))


def gold_refresh_stream(quotes: DataFrame, root: str, checkpoint: str, as_of=gold.DEFAULT_AS_OF, keep: int = 12, trigger: dict | None = None) -> StreamingQuery:
    """After each batch: add it to silver and bring the five dashboard tables up to date.

    The states hold each symbol's last quote, the spread of its prices and its
    ``keep`` newest candles. An older candle never returns among the newest, so
    nothing else is needed of the past. The ten-minute figures read the newest
    days of silver. The RSI is kept as changes, see ``rsi.live_rsi``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _append_silver(batch, batch_id, root)
        silver = spark.read.parquet(table_path(root, "silver"))
        added = silver.where(F.col("batch") == batch_id)
        last = _state_before(spark, root, "last_state", LAST, batch_id).unionByName(last_of(added)).groupBy("symbol").agg(F.max("last").alias("last"))
        last = replace_batch(last, root, "last_state", batch_id)
        spread = replace_batch(merge_spreads(_state_before(spark, root, "spread_state", SPREAD, batch_id), spread_of(added)), root, "spread_state", batch_id)
        candles = merge_candle_parts(_state_before(spark, root, "candle_state", CANDLE_PARTS, batch_id).unionByName(candle_parts(added)))
        candles = replace_batch(W.top_k_per_symbol(candles, keep), root, "candle_state", batch_id)
        write_table(last.select("symbol", "last.current_price", "last.change_amount", "last.change_percent"), root, "last_quotes")
        write_table(candles.select(*candle_columns()), root, "candlestick_10min")
        write_table(gold.heatmap_change_10min(silver, as_of), root, "heatmap_change_10min")
        write_table(_recent_average(silver, spread), root, "avg_volatility_10min")
        rsi.add_rsi_changes(spark, root, batch_id)

    return start(quotes, handle, checkpoint, trigger)


def refreshed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Silver and the five dashboard tables that ``gold_refresh_stream`` keeps under ``root``, by name."""
    stored = {name: spark.read.parquet(table_path(root, name)) for name in ("silver", *models.GOLD_TABLES) if name != "rsi_index"}
    return {**stored, "rsi_index": rsi.live_rsi(spark, root)}


def gold_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in silver and each dashboard table under ``root``."""
    counts = [t.select(F.lit(name).alias("relation"), F.count(F.lit(1)).alias("row_count")) for name, t in refreshed_tables(spark, root).items()]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
