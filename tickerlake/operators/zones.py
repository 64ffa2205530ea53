"""Overbought and oversold episodes: runs of quotes whose RSI lies in one zone.

A run may last for days, and a symbol may hold much of the table, so runs are
found within each day. Every quote that enters a zone starts an episode; the
quotes of a day before its first start carry on the last episode of the days
before. The number of starts per day then gives each piece the number of the
episode that it belongs to, and the pieces are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlake.operators.aggregates import EVENT_ORDER, order_key
from tickerlake.operators.frames import row_frames
from tickerlake.operators.windows import rsi_columns

OVERBOUGHT, OVERSOLD = "overbought", "oversold"


def rsi_zones(silver: DataFrame, high: float = 70.0, low: float = 30.0, preceding: int = 10) -> DataFrame:
    """Each symbol's episodes, numbered in event order.

    The RSI is rounded to six decimals to tell the zone; NaN is in none. An
    episode holds its first and last market time, its quotes, its most extreme
    RSI and whether it holds the symbol's last quote.
    """
    level = F.round("rsi", 6)
    zone = F.when(F.isnan("rsi"), None).when(level >= high, F.lit(OVERBOUGHT)).when(level <= low, F.lit(OVERSOLD))

    def compute(rows: DataFrame, w: WindowSpec) -> DataFrame:
        # Rows carried over from earlier days tell the zone before the day's first quote, and start nothing.
        zoned = rsi_columns(rows, w, preceding).withColumn("zone", zone)
        enters = F.col("zone").isNotNull() & ~F.col("zone").eqNullSafe(F.lag("zone").over(w)) & ~F.col("_carried")
        return (
            zoned.withColumn("starts", enters.cast("long"))
            .withColumn("is_last", F.lead("seq").over(w).isNull() & F.lead("_carried").over(w).isNull())
            .withColumn("piece", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("day", F.col("_day"))
        )

    known = silver.where(F.col("symbol").isNotNull()).select("symbol", *EVENT_ORDER, "current_price")
    rows = row_frames(known, compute, "symbol", EVENT_ORDER, preceding + 2)
    at = order_key(EVENT_ORDER)
    pieces = rows.groupBy("symbol", "day", "piece").agg(
        F.max("zone").alias("zone"),
        F.min(F.when(F.col("zone").isNotNull(), at)).alias("first"),
        F.max(F.when(F.col("zone").isNotNull(), at)).alias("last"),
        F.count("zone").alias("quotes"),
        F.min(F.when(F.col("zone").isNotNull(), F.col("rsi"))).alias("lowest"),
        F.max(F.when(F.col("zone").isNotNull(), F.col("rsi"))).alias("highest"),
        F.sum("starts").alias("starts"),
        F.max(F.when(F.col("is_last"), F.col("zone").isNotNull())).alias("ends_in_zone"),
    )
    # One row per symbol and day from here on.
    days = pieces.groupBy("symbol", "day").agg(F.sum("starts").alias("starts"))
    by_day = Window.partitionBy("symbol").orderBy(F.col("day").asc_nulls_first())
    days = days.select(
        "symbol", "day", (F.sum("starts").over(by_day) - F.col("starts")).alias("before"), F.lead("starts").over(by_day).isNull().alias("last_day"))
    episodes = (
        pieces.where("quotes > 0").join(days, ["symbol", "day"])
        .groupBy("symbol", (F.col("before") + F.col("piece")).alias("episode"))
        .agg(
            F.max("zone").alias("zone"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("quotes").alias("quotes"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.max(F.coalesce(F.col("last_day") & F.col("ends_in_zone"), F.lit(False))).alias("ongoing"),
        )
    )
    return episodes.select(
        "symbol", "episode", "zone",
        F.col("first.market_timestamp").alias("started_at"), F.col("last.market_timestamp").alias("ended_at"),
        "quotes", F.when(F.col("zone") == OVERBOUGHT, F.col("highest")).otherwise(F.col("lowest")).alias("extreme_rsi"), "ongoing")
