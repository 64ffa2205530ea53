"""Grouped aggregates over silver quotes.

All of them are plain ``groupBy().agg()`` with algebraic or ordered
aggregates, so Spark combines partial results on the map side before the
shuffle: a symbol holding a large share of the rows costs one partial row per
map task, not one oversized reduce task. Symbols group as stored, case and
padding included, and NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.time import bucket_start, truncate_minute, utc_date

EVENT_ORDER = ("market_timestamp", "fetched_at", "seq")
INGEST_ORDER = ("fetched_at", "market_timestamp", "seq")


def order_key(order=EVENT_ORDER):
    """Struct ordering key; NULL fields sort first, as in Spark's ascending order."""
    return F.struct(*[F.col(c) for c in order])


def latest_minute_anchor(silver: DataFrame) -> DataFrame:
    """One row: the newest market time over all symbols, truncated to the minute."""
    return silver.agg(truncate_minute(F.max("market_timestamp")).alias("max_time"))


def avg_price(silver: DataFrame) -> DataFrame:
    """Mean price and row count per symbol and UTC trading date."""
    return silver.groupBy("symbol", utc_date("market_timestamp").alias("trade_date")).agg(
        F.avg("current_price").alias("avg_price"), F.count(F.lit(1)).alias("quotes")
    )


def price_stddev(silver: DataFrame) -> DataFrame:
    """Population standard deviation of price per symbol over all history."""
    return silver.groupBy("symbol").agg(F.stddev_pop("current_price").alias("volatility"))


def relative_volatility(silver: DataFrame) -> DataFrame:
    """Population deviation over mean per symbol; NULL when the mean is 0."""
    return silver.groupBy("symbol").agg(
        F.try_divide(F.stddev_pop("current_price"), F.avg("current_price")).alias("relative_volatility")
    )


def price_extremes(silver: DataFrame) -> DataFrame:
    """Lowest and highest price per symbol."""
    return silver.groupBy("symbol").agg(
        F.min("current_price").alias("min_price"), F.max("current_price").alias("max_price")
    )


def bucket_aggregate(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Per symbol and ``minutes`` bucket: lowest day low, highest day high, mean price, rows."""
    return (
        silver.where(F.col("market_timestamp").isNotNull())
        .groupBy("symbol", bucket_start("market_timestamp", minutes).alias("bucket_start"))
        .agg(
            F.min("day_low").alias("candle_low"),
            F.max("day_high").alias("candle_high"),
            F.avg("current_price").alias("trend_line"),
            F.count(F.lit(1)).alias("quotes"),
        )
    )


def group_any_value(silver: DataFrame) -> DataFrame:
    """One ``day_open`` per symbol and trading date, carried through the aggregate."""
    return silver.groupBy("symbol", utc_date("market_timestamp").alias("trade_date")).agg(
        F.any_value("day_open").alias("day_open")
    )


def candle_history(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Every non-empty ``minutes`` candle of every symbol.

    Low and high come from the day fields; open and close are the first and
    last price in event order (``min_by`` / ``max_by`` on the ordering
    struct, combined before the shuffle); the trend line is the mean price.
    """
    key = order_key(EVENT_ORDER)
    return (
        silver.where(F.col("market_timestamp").isNotNull())
        .groupBy("symbol", bucket_start("market_timestamp", minutes).alias("candle_time"))
        .agg(
            F.min("day_low").alias("candle_low"),
            F.max("day_high").alias("candle_high"),
            F.min_by("current_price", key).alias("candle_open"),
            F.max_by("current_price", key).alias("candle_close"),
            F.avg("current_price").alias("trend_line"),
        )
    )


def latest_row_per_key(df: DataFrame, key: str = "symbol", order=INGEST_ORDER, columns: list[str] | None = None) -> DataFrame:
    """The row of each ``key`` that is last in ``order``.

    Planned as an aggregate (``max_by`` over the ordering struct), so only
    one candidate per key leaves each map task.
    """
    columns = columns if columns is not None else [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), order_key(order)).alias("_row")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])
