"""Trading-day views of silver and polling reports over all stored quotes.

* ``intraday_returns``: each symbol's first and last price of every UTC
  trading day, its range and the day's return.
* ``poll_latency``: how far behind the market time each symbol's polls
  arrive, to spot a lagging feed.
* ``candle_gaps``: ten-minute buckets inside a symbol's trading day that
  have no poll, where polling missed.
* ``stale_symbols``: symbols whose newest quote lags the newest quote of
  the whole feed by more than a threshold.
* ``symbol_aliases``: stored spellings of one ticker that differ only by
  case or surrounding spaces.
* ``repeated_loads``: per symbol, how many stored quotes are extra copies of
  a quote already stored.
* ``unchanged_polls``: per symbol and day, how many polls returned the same
  quote as the poll before, to size the polling interval.
* ``overnight_repeats``: per symbol, the polls made while the market was
  closed and how many of them brought nothing new.

All are aggregates or joins keyed by symbol and day or bucket, so a hot
symbol is combined on the map side or split by day and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.numeric import percent_change
from tickerlake.functions.time import MICROS_PER_SECOND, bucket_start, utc_date
from tickerlake.operators.aggregates import EVENT_ORDER, INGEST_ORDER, order_key
from tickerlake.operators.frames import row_frames

LATE_SECONDS = 600


def intraday_returns(silver: DataFrame) -> DataFrame:
    """Per symbol and UTC trading day: open, close, low and high price, rows, return %."""
    key = order_key(EVENT_ORDER)
    days = (
        silver.where(F.col("market_timestamp").isNotNull())
        .groupBy("symbol", utc_date("market_timestamp").alias("trade_date"))
        .agg(
            F.min_by("current_price", key).alias("open_price"),
            F.max_by("current_price", key).alias("close_price"),
            F.min("current_price").alias("low_price"),
            F.max("current_price").alias("high_price"),
            F.count(F.lit(1)).alias("quotes"),
        )
    )
    return days.withColumn("return_pct", percent_change("close_price", "open_price"))


def polls(quotes: DataFrame) -> DataFrame:
    """Every poll once: stored copies share ``seq`` and count as one, and polls without a price stay."""
    return quotes.select("seq", "symbol", "market_timestamp", "fetched_at", "current_price").distinct()


def poll_latency(quotes: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per symbol: polls with both times, mean and largest delay from market time
    to fetch in seconds, and polls more than ``late_seconds`` behind."""
    lag = (F.unix_micros("fetched_at") - F.unix_micros("market_timestamp")) / F.lit(float(MICROS_PER_SECOND))
    timed = polls(quotes).where(F.col("market_timestamp").isNotNull() & F.col("fetched_at").isNotNull())
    return timed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
        F.count_if(lag > late_seconds).alias("late_quotes"),
    )


def candle_gaps(quotes: DataFrame, minutes: int = 10) -> DataFrame:
    """``minutes`` buckets without a poll between each symbol's first and last bucket of a UTC day.

    The grid of expected buckets is built per symbol and day (at most one
    day's worth of buckets each) and anti-joined with the buckets that have
    polls, with or without a price.
    """
    timed = quotes.where(F.col("market_timestamp").isNotNull()).select(
        "symbol",
        utc_date("market_timestamp").alias("trade_date"),
        bucket_start("market_timestamp", minutes).alias("bucket_start"),
    )
    present = timed.groupBy("symbol", "trade_date", "bucket_start").agg(F.count(F.lit(1)).alias("_n"))
    span = present.groupBy("symbol", "trade_date").agg(F.min("bucket_start").alias("_first"), F.max("bucket_start").alias("_last"))
    step = F.make_dt_interval(mins=F.lit(minutes))
    grid = span.select("symbol", "trade_date", F.explode(F.sequence("_first", "_last", step)).alias("bucket_start"))
    have = present.select(F.col("symbol").alias("_s"), F.col("bucket_start").alias("_b"))
    on = grid["symbol"].eqNullSafe(have["_s"]) & (grid["bucket_start"] == have["_b"])
    return grid.join(have, on, "left_anti")


def stale_symbols(silver: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Symbols whose newest market time is more than ``minutes`` behind the feed's newest.

    The feed's newest market time is a scalar subquery; each symbol's newest
    is an aggregate combined on the map side. Symbols without any market
    time are not listed. A poll without a price doesn't refresh the dashboard, so
    it doesn't make its symbol fresh.
    """
    newest = silver.agg(F.max("market_timestamp")).scalar()
    per_symbol = silver.groupBy("symbol").agg(F.max("market_timestamp").alias("last_market_time"))
    lag = (F.unix_micros(newest) - F.unix_micros("last_market_time")) / F.lit(60.0 * MICROS_PER_SECOND)
    return per_symbol.select("symbol", "last_market_time", lag.alias("lag_minutes")).where(F.col("lag_minutes") > minutes)


def canonical_symbol(symbol) -> Column:
    """The ticker a stored symbol stands for: trimmed of spaces and upper-cased."""
    return F.upper(F.trim(F.col(symbol) if isinstance(symbol, str) else symbol))


def symbol_aliases(quotes: DataFrame) -> DataFrame:
    """Stored spellings of tickers that are spelled more than one way, with their quote counts.

    One row per (ticker, spelling) for tickers with two or more spellings.
    """
    spellings = quotes.where(F.col("symbol").isNotNull()).groupBy(
        canonical_symbol("symbol").alias("ticker"), "symbol"
    ).agg(F.count(F.lit(1)).alias("quotes"))
    spelled = spellings.groupBy("ticker").agg(F.count(F.lit(1)).alias("_spellings"))
    return spellings.join(spelled.where(F.col("_spellings") > 1), "ticker").select("ticker", "symbol", "quotes")


def repeated_loads(quotes: DataFrame) -> DataFrame:
    """Per symbol: stored quotes, distinct quotes (by ``seq``) and the extra copies.

    Copies share ``seq``, so the rows are first counted per ``(symbol, seq)``
    (combined on the map side, so one quote stored a huge number of times
    costs one partial row per task), then per symbol.
    """
    per_quote = quotes.groupBy("symbol", "seq").agg(F.count(F.lit(1)).alias("_n"))
    return per_quote.groupBy("symbol").agg(
        F.sum("_n").alias("quotes"),
        F.count(F.lit(1)).alias("distinct_quotes"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated"),
    )


def _compared_polls(polls: DataFrame) -> DataFrame:
    """Adds ``_same``: whether market time and price equal those of the symbol's previous poll.

    Polls follow each other by fetch time, market time and seq; two missing
    values are equal, and a symbol's first poll repeats nothing.
    """

    def compute(df: DataFrame, w) -> DataFrame:
        answer = F.struct("market_timestamp", "current_price")
        return df.withColumn("_same", answer.eqNullSafe(F.lag(answer).over(w)))

    return row_frames(polls, compute, "symbol", INGEST_ORDER, 1)


def unchanged_polls(quotes: DataFrame) -> DataFrame:
    """Per symbol and UTC trading day: polls, and polls that repeated the previous one."""
    return _compared_polls(polls(quotes)).groupBy("symbol", utc_date("market_timestamp").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if("_same").alias("unchanged")
    )


def sessions(calendar: DataFrame) -> DataFrame:
    """Trading sessions that hold: the newest entry of each date, if it opens before it closes."""
    newest = calendar.groupBy("session_date").agg(
        F.max_by(F.struct("opens_at", "closes_at"), F.struct("published_at", "entry_id")).alias("_entry")
    )
    return newest.select("session_date", "_entry.*").where(F.col("opens_at") < F.col("closes_at"))


def overnight_repeats(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per symbol: all polls, those fetched in no session, and how many of these repeated the poll before.

    The sessions are gathered per UTC day they touch, so a poll is looked up
    by its day instead of being compared with every session.
    """
    days = F.explode(F.sequence(utc_date("opens_at"), utc_date("closes_at")))
    by_day = sessions(calendar).select("opens_at", "closes_at", days.alias("_day")).groupBy("_day").agg(
        F.collect_list(F.struct("opens_at", "closes_at")).alias("_sessions")
    )
    fetched = polls(quotes).where(F.col("symbol").isNotNull() & F.col("fetched_at").isNotNull())
    dated = _compared_polls(fetched).withColumn("_day", utc_date("fetched_at")).join(by_day, "_day", "left")
    is_open = F.exists("_sessions", lambda s: (s.opens_at <= F.col("fetched_at")) & (F.col("fetched_at") < s.closes_at))
    closed = ~F.coalesce(is_open, F.lit(False))
    return dated.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(closed).alias("closed_polls"),
        F.count_if(closed & F.col("_same")).alias("repeats"),
    )
