"""The five dashboard tables, candle history and the one-row-per-symbol snapshot.

Each takes silver and returns a DataFrame; writing is left to the jobs in
``tickerlake.plans``. The formulas are kept exactly as the dashboard expects:

* candles take low and high from the day fields, not from prices;
* the ten-minute range is ``(max - min) / min * 100``, never negative for
  positive prices, over a window with no upper bound;
* the ten-minute average uses one anchor for all symbols (the newest minute)
  while both volatility columns cover all history;
* RSI uses simple means over eleven rows, and is 100 when the mean loss is 0.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.numeric import range_percent, round_half_up
from tickerlake.functions.time import shift_minutes
from tickerlake.operators import aggregates as A
from tickerlake.operators import layers
from tickerlake.operators import windows as W

# Evaluation time used when none is given: the close of the last trading day
# in the stored data, minus five minutes.
DEFAULT_AS_OF = "2026-03-06T20:55:00Z"


def instant(as_of) -> Column:
    """The evaluation time: ``as_of`` as a TIMESTAMP (ISO text with offset, or
    a datetime, naive meaning UTC), or the current time when ``as_of`` is None."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=_dt.timezone.utc)
        return F.lit(as_of)
    return F.lit(str(as_of)).cast("timestamp")


def last_quotes(silver: DataFrame) -> DataFrame:
    """Most recently fetched quote per symbol (by fetch time, then market time, then seq)."""
    return A.latest_row_per_key(
        silver, "symbol", A.INGEST_ORDER, ["current_price", "change_amount", "change_percent"]
    )


def candle_history(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Every non-empty ten-minute candle of every symbol, without a limit."""
    return A.candle_history(silver, minutes)


def candlestick_10min(silver: DataFrame, minutes: int = 10, keep: int = 12) -> DataFrame:
    """Each symbol's ``keep`` newest non-empty candles; gaps are not filled."""
    return W.top_k_per_symbol(A.candle_history(silver, minutes), keep)


def sort_output(df: DataFrame, columns=("symbol", "candle_time")) -> DataFrame:
    """Present rows ascending by ``columns`` (NULL first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])


def heatmap_change_10min(silver: DataFrame, as_of=DEFAULT_AS_OF, minutes: int = 10) -> DataFrame:
    """Price range over the rows at or after ``as_of - minutes``, as a percent of the low.

    The window has no upper bound, so rows after ``as_of`` count. The filter
    is a plain comparison with a literal, pushed into the Parquet scan; on
    silver stored by day it also prunes the earlier days.
    """
    lower = shift_minutes(instant(as_of), -minutes)
    return (
        layers.since(silver, lower)
        .groupBy("symbol")
        .agg(F.min("current_price").alias("_lo"), F.max("current_price").alias("_hi"))
        .select("symbol", round_half_up(range_percent("_hi", "_lo"), 2).alias("change_percent_10min"))
    )


def avg_volatility_10min(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Recent mean price beside all-time volatility, per non-NULL symbol.

    One aggregate computes both: the recent mean averages only rows inside
    ``[anchor - minutes, anchor]``; the anchor is a scalar subquery (the
    newest market time, truncated to the minute) evaluated once.
    """
    anchor = A.latest_minute_anchor(silver).scalar()
    inside = F.col("market_timestamp").between(shift_minutes(anchor, -minutes), anchor)
    return (
        silver.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.avg(F.when(inside, F.col("current_price"))).alias("avg_price_10min"),
            F.count_if(inside).alias("_recent"),
            F.stddev_pop("current_price").alias("volatility"),
            F.try_divide(F.stddev_pop("current_price"), F.avg("current_price")).alias("relative_volatility"),
        )
        .where(F.col("_recent") > 0)
        .select("symbol", "avg_price_10min", "volatility", "relative_volatility")
    )


def rsi_index(silver: DataFrame, preceding: int = 10) -> DataFrame:
    """RSI for every silver row, repeats included."""
    return W.rsi(silver, preceding).select("symbol", "market_timestamp", "seq", "rsi")


def latest_rsi(silver: DataFrame, preceding: int = 10) -> DataFrame:
    """RSI of each symbol's last row in event order.

    That value depends only on the last ``preceding + 2`` prices, so those
    rows are kept with a per-group limit and the RSI is computed on them.
    """
    tail = W.last_rows(silver, preceding + 2, A.EVENT_ORDER)
    w = Window.partitionBy("symbol").orderBy(*A.EVENT_ORDER)
    return W.rsi_columns(tail, w, preceding).where(F.col("_back") == 1).select("symbol", "rsi")


def symbol_summary(silver: DataFrame, as_of=DEFAULT_AS_OF, minutes: int = 10) -> DataFrame:
    """Last quote, ten-minute range and recent average with volatility, per symbol.

    The same figures as ``last_quotes``, ``heatmap_change_10min`` and
    ``avg_volatility_10min``, computed by one aggregate over one scan with
    conditional aggregates, instead of three scans and three shuffles.
    Figures a symbol has no rows for are NULL.
    """
    price = F.col("current_price")
    recent = F.col("market_timestamp") >= shift_minutes(instant(as_of), -minutes)
    anchor = A.latest_minute_anchor(silver).scalar()
    inside = F.col("market_timestamp").between(shift_minutes(anchor, -minutes), anchor)
    summary = silver.groupBy("symbol").agg(
        F.max_by(F.struct("current_price", "change_percent"), A.order_key(A.INGEST_ORDER)).alias("_last"),
        F.min(F.when(recent, price)).alias("_lo"),
        F.max(F.when(recent, price)).alias("_hi"),
        F.count_if(recent).alias("_recent"),
        F.avg(F.when(inside, price)).alias("_avg"),
        F.count_if(inside).alias("_inside"),
        F.stddev_pop(price).alias("_vol"),
    )
    has_window = F.col("symbol").isNotNull() & (F.col("_inside") > 0)
    return summary.select(
        "symbol",
        F.col("_last.current_price").alias("current_price"),
        F.col("_last.change_percent").alias("change_percent"),
        F.when(F.col("_recent") > 0, round_half_up(range_percent("_hi", "_lo"), 2)).alias("change_percent_10min"),
        F.when(has_window, F.col("_avg")).alias("avg_price_10min"),
        F.when(has_window, F.col("_vol")).alias("volatility"),
    )


def dashboard_snapshot(silver: DataFrame, as_of=DEFAULT_AS_OF, minutes: int = 10, keep: int = 12) -> DataFrame:
    """One row per symbol: last quote, ten-minute range, recent average,
    volatility, the RSI of its last quote and its number of candles.

    The per-symbol figures come from one aggregate (``symbol_summary``); the
    RSI needs only each symbol's last rows and the candle count only the
    top candles, and both are joined on the symbol (NULL matching NULL).
    """
    parts = [
        latest_rsi(silver),
        candlestick_10min(silver, minutes, keep).groupBy("symbol").agg(F.count(F.lit(1)).alias("candles")),
    ]
    out = symbol_summary(silver, as_of, minutes)
    for i, part in enumerate(parts):
        k = f"_k{i}"
        p = part.withColumnRenamed("symbol", k)
        out = out.join(p, out["symbol"].eqNullSafe(p[k]), "left").drop(k)
    return out.select(
        "symbol",
        "current_price",
        "change_percent",
        "change_percent_10min",
        "avg_price_10min",
        "volatility",
        "rsi",
        F.coalesce(F.col("candles"), F.lit(0)).cast("bigint").alias("candles"),
    )
