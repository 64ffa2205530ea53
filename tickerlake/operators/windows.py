"""Per-row window operators over silver in each symbol's event order.

Event order is ``(market_timestamp, fetched_at, seq)`` with NULLs first;
``seq`` breaks ties, and rows tied on all three are repeats of one quote.
Row-frame operators go through ``row_frames`` so a symbol is split by day;
bucket values are computed as an aggregate and joined back, so no window
ever holds a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlake.functions.numeric import gain, loss, rsi_from_means
from tickerlake.functions.time import bucket_start
from tickerlake.operators.aggregates import EVENT_ORDER, order_key
from tickerlake.operators.frames import row_frames


def price_diff(silver: DataFrame) -> DataFrame:
    """Price minus the symbol's previous price in event order; NULL on the first row."""

    def compute(df: DataFrame, w: WindowSpec) -> DataFrame:
        return df.withColumn("diff", F.col("current_price") - F.lag("current_price").over(w))

    return row_frames(silver, compute, "symbol", EVENT_ORDER, 1)


def gain_loss_split(silver: DataFrame) -> DataFrame:
    """Non-negative gain and loss of each price change; the first row gives 0 and 0."""

    def compute(df: DataFrame, w: WindowSpec) -> DataFrame:
        d = F.col("current_price") - F.lag("current_price").over(w)
        return df.withColumn("_d", d).withColumn("gain", gain("_d")).withColumn("loss", loss("_d")).drop("_d")

    return row_frames(silver, compute, "symbol", EVENT_ORDER, 1)


def rolling_mean(silver: DataFrame, column: str = "current_price", preceding: int = 10) -> DataFrame:
    """Mean of ``column`` over the row and up to ``preceding`` rows before it."""

    def compute(df: DataFrame, w: WindowSpec) -> DataFrame:
        return df.withColumn("mean_price", F.avg(column).over(w.rowsBetween(-preceding, 0)))

    return row_frames(silver, compute, "symbol", EVENT_ORDER, preceding)


def rsi_columns(df: DataFrame, w: WindowSpec, preceding: int = 10) -> DataFrame:
    """Adds ``rsi`` from simple means of gains and losses over ``preceding + 1`` rows."""
    frame = w.rowsBetween(-preceding, 0)
    d = F.col("current_price") - F.lag("current_price").over(w)
    return (
        df.withColumn("_d", d)
        .withColumn("_gain", gain("_d"))
        .withColumn("_loss", loss("_d"))
        .withColumn("rsi", rsi_from_means(F.avg("_gain").over(frame), F.avg("_loss").over(frame)))
        .drop("_d", "_gain", "_loss")
    )


def rsi(silver: DataFrame, preceding: int = 10) -> DataFrame:
    """Relative strength index of every row; needs ``preceding + 1`` earlier prices."""
    return row_frames(silver, lambda df, w: rsi_columns(df, w, preceding), "symbol", EVENT_ORDER, preceding + 1)


def _bucket_edge(silver: DataFrame, minutes: int, first: bool, name: str) -> DataFrame:
    timed = silver.where(F.col("market_timestamp").isNotNull()).withColumn(
        "bucket_start", bucket_start("market_timestamp", minutes)
    )
    pick = F.min_by if first else F.max_by
    edges = timed.groupBy(F.col("symbol").alias("_sym"), F.col("bucket_start").alias("_bucket")).agg(
        pick("current_price", order_key(EVENT_ORDER)).alias(name)
    )
    on = timed["symbol"].eqNullSafe(edges["_sym"]) & (timed["bucket_start"] == edges["_bucket"])
    return timed.join(edges, on, "inner").drop("_sym", "_bucket")


def bucket_first_value(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Each timed row with the first price of its symbol's bucket (``candle_open``)."""
    return _bucket_edge(silver, minutes, True, "candle_open")


def bucket_last_value(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Each timed row with the last price of its symbol's whole bucket (``candle_close``)."""
    return _bucket_edge(silver, minutes, False, "candle_close")


def recency_rank(candles: DataFrame) -> DataFrame:
    """Numbers each symbol's candles from newest (1) to oldest, without gaps."""
    w = Window.partitionBy("symbol").orderBy(F.col("candle_time").desc())
    return candles.withColumn("rn", F.row_number().over(w).cast("bigint"))


def top_k_per_symbol(candles: DataFrame, k: int = 12) -> DataFrame:
    """Each symbol's ``k`` newest candles.

    Filtering on the rank lets Spark plan a per-group limit on both sides of
    the shuffle, so at most ``k`` rows per symbol leave each map task.
    """
    return recency_rank(candles).where(F.col("rn") <= k).drop("rn")


def last_rows(silver: DataFrame, n: int, order=EVENT_ORDER) -> DataFrame:
    """Each symbol's ``n`` last rows in ``order``, planned as a per-group limit."""
    w = Window.partitionBy("symbol").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return silver.withColumn("_back", F.row_number().over(w)).where(F.col("_back") <= n)
