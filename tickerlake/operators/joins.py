"""Joins: the one-row time anchor and per-symbol statistics.

The anchor is a global aggregate, exactly one value, so the range join to it
is planned as a filter on a scalar subquery: the subquery runs once and the
range condition is evaluated beside the scan, with no join operator and no
shuffle. Symbol statistics are one row per symbol on each side, so their
equi-join never meets a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.time import shift_minutes
from tickerlake.operators.aggregates import latest_minute_anchor


def anchor_range_join(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Rows with ``anchor - minutes <= market_timestamp <= anchor``.

    ``anchor`` is the newest market time over all rows, truncated to the
    minute, so quotes after second 0 of the newest minute are out.
    """
    anchor = latest_minute_anchor(silver).scalar()
    return silver.where(F.col("market_timestamp").between(shift_minutes(anchor, -minutes), anchor))


def symbol_stats_join(silver: DataFrame, minutes: int = 10) -> DataFrame:
    """Recent mean price per symbol beside its all-time mean and volatility.

    Symbols missing from either side drop out; NULL symbols never match.
    """
    recent = anchor_range_join(silver, minutes).groupBy("symbol").agg(F.avg("current_price").alias("avg_price_10min"))
    stats = silver.groupBy("symbol").agg(
        F.avg("current_price").alias("all_time_avg"), F.stddev_pop("current_price").alias("volatility")
    )
    return recent.join(stats, "symbol", "inner").select("symbol", "avg_price_10min", "all_time_avg", "volatility")
