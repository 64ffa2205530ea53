"""Polling reports on small cases worked out by hand."""

from pyspark.sql import functions as F

from tickerlake.operators import activity
from tickerlake.operators.watchlist import watchlist_audit

MINUTE = 60


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "seq long, symbol string, current_price double, t long, f long").select(
        "seq", "symbol", "current_price",
        F.timestamp_seconds("t").alias("market_timestamp"), F.timestamp_seconds("f").alias("fetched_at"),
    )


def test_copies_count_once_and_polls_without_a_price_count(spark):
    # Made-up polls: the first is stored twice, the second has no price, and none came from 00:20 to 00:30.
    quotes = _quotes(spark, [
        (1, "ONE", 5.0, 0, 10), (1, "ONE", 5.0, 0, 10), (2, "ONE", None, 10 * MINUTE, 10 * MINUTE + 20),
        (3, "ONE", 6.0, 30 * MINUTE, 30 * MINUTE), (4, "ONE", 6.0, 30 * MINUTE, 31 * MINUTE),
    ])
    latency = activity.poll_latency(quotes).first()
    assert (latency.quotes, latency.avg_lag_seconds, latency.max_lag_seconds) == (4, 22.5, 60.0)
    assert [r.bucket_start.minute for r in activity.candle_gaps(quotes).collect()] == [20]
    assert [tuple(r)[2:] for r in activity.unchanged_polls(quotes).collect()] == [(4, 1)]


def test_watchlist_audit(spark):
    # Made-up list and answers.
    listed = spark.createDataFrame([(1, "one"), (2, " ONE "), (3, "IDLE"), (4, " "), (5, None)], "item_id long, symbol string")
    answers = [("One", 200, '{"c":1,"t":7}', 5), ("ONE", 200, '{"c":1,"t":7}', 3), ("ONE", 500, '{"t":7}', 9), ("ONE", 200, "<html>", 9),
               ("NEW", 200, '{"c":0,"t":0}', 9), ("NEW", 200, '{"t":"0"}', 9), ("NEW", 200, '{"t":null}', 9), ("NEW", 200, "{}", 9)]
    responses = spark.createDataFrame(answers, "symbol string, status int, body string, f long").withColumn("fetched_at", F.timestamp_seconds("f"))
    found = watchlist_audit(listed, responses).withColumn("last_answered_at", F.unix_seconds("last_answered_at"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("IDLE", 1, 0, 0, 0, 0, None), ("NEW", 0, 4, 0, 4, 0, None), ("ONE", 2, 4, 2, 0, 2, 5)]
