"""Comparing the poller's symbol list with what the API answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.operators.activity import canonical_symbol
from tickerlake.sources.responses import is_successful


def watchlist_audit(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Per ticker of either table: its list entries and its failed, unknown and answered polls.

    For a symbol that the API doesn't know, it answers with a quote whose
    time ``t`` is missing, null or zero. Both tables are counted per ticker
    before the join, so a ticker polled very often costs one row per task.
    """
    listed = watchlist.groupBy(canonical_symbol("symbol").alias("ticker")).agg(F.count(F.lit(1)).alias("list_items"))
    body = F.when(is_successful("status"), J.strict_object("body"))
    parsed = responses.select(canonical_symbol("symbol").alias("ticker"), "fetched_at", body.alias("_v"))
    quoted_at, _ = J.number_field(F.col("_v"), "t")
    failed = F.col("_v").isNull()
    unknown = ~failed & (J.field_text(F.col("_v"), "t").isNull() | F.coalesce(quoted_at == 0, F.lit(False)))
    polled = (
        parsed.select("ticker", "fetched_at", failed.alias("_failed"), unknown.alias("_unknown"))
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_if("_failed").alias("failed"),
            F.count_if("_unknown").alias("unknown"),
            F.count_if(~F.col("_failed") & ~F.col("_unknown")).alias("answered"),
            F.max(F.when(~F.col("_failed") & ~F.col("_unknown"), F.col("fetched_at"))).alias("last_answered_at"),
        )
    )
    counts = ["list_items", "polls", "failed", "unknown", "answered"]
    both = listed.join(polled, "ticker", "full").where(F.col("ticker") != "")
    return both.fillna(0, counts).select("ticker", *counts, "last_answered_at")
