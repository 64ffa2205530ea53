"""Quote API responses: keeping successful fetches and stamping messages.

The polling client sends one request per symbol and keeps whatever comes
back. Here that log of responses is a table, so filtering failed fetches and
stamping the bodies run as one distributed projection instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.functions.time import epoch_seconds


def is_successful(status) -> F.Column:
    """HTTP statuses below 400 count as a successful fetch."""
    return F.col(status) < 400


def drop_failed_fetches(responses: DataFrame) -> DataFrame:
    """Responses with status below 400 whose body is one strict JSON object.

    Error objects sent with status 200 are kept; there is no retry and no
    deduplication.
    """
    return responses.where(is_successful("status") & J.strict_object("body").isNotNull())


def _stamped(responses: DataFrame) -> DataFrame:
    seconds = epoch_seconds("fetched_at")
    parsed = responses.select(
        "request_id", "symbol", "status", seconds.alias("fetched_at"), J.strict_object("body").alias("_v")
    )
    return parsed.where(F.col("_v").isNotNull()).select(
        "request_id",
        "symbol",
        "status",
        "fetched_at",
        J.stamp_message(F.col("_v"), F.col("symbol"), F.col("fetched_at")).alias("message"),
    )


def quote_envelope(responses: DataFrame) -> DataFrame:
    """Each JSON-object body stamped with its symbol and whole-second fetch time.

    Same-named keys in the body are replaced; other members are kept.
    Rows whose body is not one strict JSON object give no row; the status is
    not looked at.
    """
    return _stamped(responses).select("request_id", "message", "fetched_at")


def quote_messages(responses: DataFrame) -> DataFrame:
    """Stamped messages of the successful fetches: what the poller publishes.

    Columns: request_id, symbol (as polled), fetched_at (epoch seconds) and
    value (the JSON text to publish). One projection, no shuffle.
    """
    return (
        _stamped(responses)
        .where(is_successful("status"))
        .select("request_id", "symbol", "fetched_at", F.col("message").alias("value"))
    )
