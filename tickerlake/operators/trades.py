"""One clean trade history per ticker, and reports on trading sessions built on it.

* ``ticks``: all polls merged into one row per ticker and market time.
* ``close_reconciliation``: each session's last price beside the previous
  close that the API reports in the next session.
* ``market_breadth``: how many tickers stand above or below their previous
  close, every ten minutes of a session.
* ``range_forecast``: how far each ticker's price will range in the newest
  session, learned from the sessions before it.

Sessions are looked up by the UTC days they touch, so a tick meets the one or
two sessions of its day and not the whole calendar. Ticks are reduced per ticker
and session, or ticker and ten minutes, before anything else is done with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.numeric import percent_change
from tickerlake.functions.time import MICROS_PER_MINUTE, utc_date
from tickerlake.operators import layers
from tickerlake.operators.activity import canonical_symbol, sessions

LATEST = ("current_price", "day_high", "day_low", "day_open", "prev_close", "fetched_at")


def trades(quotes: DataFrame) -> DataFrame:
    """Cleaned quotes that tell of a trade, with their ``ticker``: those with a market time and a price above 0."""
    silver = layers.silver_from_quotes(quotes).withColumn("ticker", canonical_symbol("symbol"))
    price = F.col("current_price")
    known = (F.col("ticker") != "") & F.col("market_timestamp").isNotNull() & (price > 0) & ~F.isnan(price)
    return silver.where(known).select("ticker", "market_timestamp", "seq", *LATEST)


def merged(found: DataFrame) -> DataFrame:
    """``trades`` as one row per ticker and market time, from the quote fetched last; ``polls`` counts its quotes."""
    newest = F.max(F.struct("fetched_at", "seq", *[c for c in LATEST if c != "fetched_at"])).alias("_q")
    rows = found.groupBy("ticker", "market_timestamp").agg(newest, F.countDistinct("seq").alias("polls"))
    return rows.select("ticker", "market_timestamp", *[F.col(f"_q.{c}") for c in LATEST], "polls")


def ticks(quotes: DataFrame) -> DataFrame:
    """The trade history of ``quotes``."""
    return merged(trades(quotes))


def in_sessions(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ticks with the ``session_date``, ``opens_at`` and ``closes_at`` of the session they belong to, both ends included."""
    days = F.explode(F.sequence(utc_date("opens_at"), utc_date("closes_at"))).alias("_day")
    open_days = sessions(calendar).select("session_date", "opens_at", "closes_at", days)
    dated = history.withColumn("_day", utc_date("market_timestamp")).join(open_days, "_day")
    return dated.where(F.col("market_timestamp").between(F.col("opens_at"), F.col("closes_at"))).drop("_day")


def close_reconciliation(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker and session: its last price, the close reported for it in the next session, and the gap in percent."""
    at = F.col("market_timestamp")
    daily = in_sessions(history, calendar).groupBy("ticker", "session_date").agg(
        F.max(F.struct(at.alias("closed_at"), F.col("current_price").alias("close_price"))).alias("_close"),
        F.max_by("prev_close", F.when(F.col("prev_close").isNotNull(), at)).alias("reported_close"),
    )
    # One row per trading day: the calendar's order is a window over few rows.
    following = sessions(calendar).select("session_date", F.lead("session_date").over(Window.orderBy("session_date")).alias("_next"))
    closes = daily.select("ticker", "session_date", "_close.*").join(following, "session_date")
    reported = daily.where(F.col("reported_close").isNotNull()).select("ticker", F.col("session_date").alias("_next"), "reported_close")
    return closes.join(reported, ["ticker", "_next"]).select(
        "ticker", "session_date", "closed_at", "close_price", "reported_close",
        percent_change("reported_close", "close_price").alias("gap_percent"),
    )


def market_breadth(history: DataFrame, calendar: DataFrame, minutes: int = 10) -> DataFrame:
    """Every ``minutes`` of a session: tickers above, below and at their previous close, and their mean change in percent.

    A ticker stands at its last tick of the session so far. Only changes are
    counted: a ticker's newest tick before a point takes the place of the one
    before it, and running sums over a session's points give what stands.
    """
    step = minutes * MICROS_PER_MINUTE
    opened = F.unix_micros("opens_at")
    point = opened + F.greatest(F.lit(1), F.ceil((F.unix_micros("market_timestamp") - opened) / step)) * step
    change = percent_change("current_price", "prev_close")
    states = (
        in_sessions(history.where((F.col("prev_close") > 0) & ~F.isnan("prev_close")), calendar)
        .groupBy("session_date", "ticker", point.alias("_point"))
        .agg(F.max_by(F.struct(change.alias("change"), F.signum(F.col("current_price") - F.col("prev_close")).alias("side")), "market_timestamp").alias("now"))
    )
    before = F.lag("now").over(Window.partitionBy("session_date", "ticker").orderBy("_point"))

    def moved(side: int) -> F.Column:
        return F.sum((F.col("now.side") == side).cast("long") - F.coalesce(F.col("before.side") == side, F.lit(False)).cast("long"))

    moves = states.withColumn("before", before).groupBy("session_date", "_point").agg(
        moved(1).alias("advancing"), moved(-1).alias("declining"), moved(0).alias("unchanged"),
        F.sum(F.col("now.change") - F.coalesce("before.change", F.lit(0.0))).alias("changes"))
    last = F.unix_micros("closes_at")
    grid = sessions(calendar).where(last - opened >= step).select(
        "session_date", F.explode(F.sequence(opened + step, last, F.lit(step))).alias("_point"))
    so_far = Window.partitionBy("session_date").orderBy("_point")
    counts = ["advancing", "declining", "unchanged"]
    standing = grid.join(moves, ["session_date", "_point"], "left").select(
        "session_date", F.timestamp_micros("_point").alias("as_of"), *[F.sum(c).over(so_far).alias(c) for c in [*counts, "changes"]])
    tickers = F.col("advancing") + F.col("declining") + F.col("unchanged")
    return standing.where(tickers > 0).select("session_date", "as_of", *counts, (F.col("changes") / tickers).alias("mean_change_percent"))


def session_ranges(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker and session, how far apart the day's highest and lowest price were, as a percent of the lowest."""
    spans = in_sessions(history, calendar).groupBy("ticker", "session_date").agg(F.max("day_high").alias("_high"), F.min("day_low").alias("_low"))
    return spans.where(F.col("_high").isNotNull() & (F.col("_low") > 0)).select(
        "ticker", "session_date", percent_change("_high", "_low").alias("range_percent"))


def range_forecast(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each ticker's range in the newest session that has any, beside a forecast learned from the sessions before it.

    A ticker is expected to do what it usually does: its median range, pulled
    towards the median of all tickers. The pull is as strong as so many more
    sessions of an ordinary ticker, learned from how much a ticker differs from
    day to day compared with how much tickers differ from each other.
    """
    ranges = session_ranges(history, calendar)
    target = ranges.agg(F.max("session_date")).scalar()
    past = ranges.where(F.col("session_date") < target)
    level = F.log1p(F.greatest("range_percent", F.lit(0.0)))
    usual = past.groupBy("ticker").agg(
        F.median("range_percent").alias("usual"), F.count("*").alias("days"), F.avg(level).alias("_level"), F.var_samp(level).alias("_daily"))
    market = past.agg(F.median("range_percent")).scalar()
    within, between = usual.agg(F.avg("_daily")).scalar(), usual.agg(F.var_samp("_level")).scalar()
    pull = F.coalesce(F.try_divide(within, F.greatest(between - within / usual.agg(F.avg("days")).scalar(), between / 100)), F.lit(1.0))
    forecast = (F.col("days") * F.col("usual") + pull * market) / (F.col("days") + pull)
    return ranges.where(F.col("session_date") == target).join(usual, "ticker").select(
        "ticker", "session_date", F.col("range_percent").alias("actual_range"), F.greatest(forecast, F.lit(0.0)).alias("forecast_range"))
