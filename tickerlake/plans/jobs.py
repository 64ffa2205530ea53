"""Runnable jobs: each reads the stored tables under ``data_dir`` and returns its result.

Every function here has the signature ``(spark, data_dir, ...)`` and is a
complete job: it reads the tables it needs, runs on Spark, writes the tables
its step produces (under the session's warehouse folder, one folder per job
and input) and returns the result as a DataFrame. Streaming jobs run once
over all available input (``availableNow``) with their checkpoint beside the
tables they write, so rerunning one adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.functions import numeric as N
from tickerlake.functions import time as TM
from tickerlake.operators import aggregates as A
from tickerlake.operators import activity, gold, joins, layers, quality, replay, trades, watchlist, zones
from tickerlake.operators import windows as W
from tickerlake.plans import history, models, refine
from tickerlake.plans.store import read_or_empty, write_table, write_text_folders
from tickerlake.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from tickerlake.session import input_key, table_path, use_utc, warehouse_root
from tickerlake.sources import landing, responses, topic
from tickerlake.sources.tables import read_table, stream_table
from tickerlake.streaming import gold as SG
from tickerlake.streaming import ingest as SI
from tickerlake.streaming.rsi import live_rsi


SILVER_DDL = (
    "symbol string, current_price double, day_high double, day_low double, day_open double, prev_close double, "
    "change_amount double, change_percent double, market_timestamp timestamp, fetched_at timestamp"
)
RAW_DDL = "source_file string, line int, v string, archive_key string"
RAW_TOPIC_DDL = "partition int, offset bigint, symbol string, v string"
LAST_QUOTES_DDL = "symbol string, current_price double, change_amount double, change_percent double"


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder for the tables ``job`` writes when run on ``data_dir``."""
    return f"{warehouse_root(spark)}/{job}/{input_key(data_dir)}"


def job_checkpoint(spark: SparkSession, job: str, data_dir: str) -> str:
    """Checkpoint folder of streaming ``job`` run on ``data_dir``.

    It lies beside the tables the job writes, so the record of what was
    consumed and the tables it went into are always kept, moved or removed
    together; a stream never skips input whose output is gone.
    """
    return f"{job_root(spark, job, data_dir)}/_checkpoint"


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed quotes table, with the session on UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, "quotes")


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built from the typed quotes."""
    return layers.silver_from_quotes(_quotes(spark, data_dir))


# --- scalar expressions over quotes ---------------------------------------


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each silver quote against its previous close; NULL where the close is 0 or NULL."""
    s = _silver(spark, data_dir)
    return s.select("seq", N.percent_change("current_price", "prev_close").alias("change_pct"))


def case_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver quote: the day's spread as a percent of the low (NULL for a
    zero or NULL low), the absolute change and its direction."""
    s = _silver(spark, data_dir)
    return s.select(
        "seq",
        N.range_percent("day_high", "day_low").alias("spread_pct"),
        F.abs("change_amount").alias("abs_change"),
        N.direction("change_amount").alias("direction"),
    )


def try_cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver price read as a DOUBLE (NULL when unreadable; the identity on stored doubles)."""
    return _silver(spark, data_dir).select("seq", N.try_cast_double("current_price").alias("current_price_dbl"))


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day fields of every quote rounded to cents and the percent change to four decimals, halves away from zero."""
    q = _quotes(spark, data_dir)
    return layers.round_quote_fields(q).select("seq", "day_high", "day_low", "day_open", "prev_close", "change_percent")


def epoch_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market and fetch times of every quote as whole epoch seconds, rounded down."""
    q = _quotes(spark, data_dir)
    return q.select(
        "seq",
        TM.epoch_seconds("market_timestamp").alias("market_epoch"),
        TM.epoch_seconds("fetched_at").alias("fetched_epoch"),
    )


def to_local_timestamp(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Market time of every quote as the wall-clock time in ``zone`` (daylight saving applied)."""
    q = _quotes(spark, data_dir)
    return q.select("seq", TM.wall_clock("market_timestamp", zone).alias("local_time"))


def truncate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market time of every quote truncated to the minute and to the hour (UTC)."""
    q = _quotes(spark, data_dir)
    return q.select(
        "seq",
        TM.truncate_minute("market_timestamp").alias("minute_mark"),
        TM.truncate_hour("market_timestamp").alias("hour_mark"),
    )


def time_bucket(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """The ten-minute bucket of every quote within its UTC hour: index and start."""
    q = _quotes(spark, data_dir)
    return q.select(
        "seq",
        TM.minute_bucket("market_timestamp", minutes).alias("minute_bucket"),
        TM.bucket_start("market_timestamp", minutes).alias("bucket_start"),
    )


def shift_time(spark: SparkSession, data_dir: str, n: int = -10) -> DataFrame:
    """Market time of every quote shifted by ``n`` minutes."""
    q = _quotes(spark, data_dir)
    return q.select("seq", TM.shift_minutes("market_timestamp", n).alias("shifted"))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote serialized as a JSON message in the API's short keys, NULL and NaN written as null."""
    q = _quotes(spark, data_dir)
    return q.select("seq", J.quote_message({c: F.col(c) for c in BRONZE_COLUMNS}).alias("message"))


# --- filters and layers ---------------------------------------------------


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes that have a price, all columns unchanged."""
    return layers.filter_not_null(_quotes(spark, data_dir))


def filter_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose price reads as a double: symbol, price and market time."""
    s = _silver(spark, data_dir)
    dbl = N.try_cast_double("current_price")
    return s.where(dbl.isNotNull()).select(
        "seq", "symbol", dbl.alias("current_price_dbl"), F.col("market_timestamp").alias("ts")
    )


def filter_trailing(spark: SparkSession, data_dir: str, as_of=gold.DEFAULT_AS_OF, minutes: int = 10) -> DataFrame:
    """Silver rows at or after ``as_of - minutes``, with no upper bound."""
    s = _silver(spark, data_dir)
    lower = TM.shift_minutes(gold.instant(as_of), -minutes)
    return layers.since(s, lower).select("seq", "symbol", "current_price", "market_timestamp")


def silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the typed quotes into silver and write it."""
    root = job_root(spark, "silver_quotes", data_dir)
    return write_table(_silver(spark, data_dir), root, "silver").select("seq", *SILVER_COLUMNS)


def json_field_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, times and symbol read from every raw JSON value; a member that does not convert is NULL."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "raw_quotes")
    v = J.strict_object("v")
    price, _ = J.number_field(F.col("_v"), "c")
    market, _ = J.epoch_field(F.col("_v"), "t")
    fetched, _ = J.epoch_field(F.col("_v"), "fetched_at")
    return raw.select("source_file", "loaded_at", v.alias("_v")).select(
        "source_file",
        "loaded_at",
        price.alias("current_price"),
        market.alias("market_timestamp"),
        J.string_field(F.col("_v"), "symbol").alias("symbol"),
        fetched.alias("fetched_at"),
    )


def bronze_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw table into bronze, setting unreadable rows aside."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "raw_quotes")
    return refine.bronze_quotes(raw, job_root(spark, "bronze_quotes", data_dir))


def refine_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw JSON quotes into bronze and clean them into silver, setting unreadable rows aside."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "raw_quotes")
    return refine.refine_raw_to_silver(raw, job_root(spark, "refine_raw_to_silver", data_dir))


# --- aggregates, joins and windows ---------------------------------------


def latest_minute_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest market time over all silver rows, truncated to the minute."""
    return A.latest_minute_anchor(_silver(spark, data_dir))


def avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and number of quotes per symbol and UTC trading date."""
    return A.avg_price(_silver(spark, data_dir))


def price_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of each symbol's prices over all history."""
    return A.price_stddev(_silver(spark, data_dir))


def relative_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's population standard deviation of price over its mean (NULL for a zero mean)."""
    return A.relative_volatility(_silver(spark, data_dir))


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest price per symbol."""
    return A.price_extremes(_silver(spark, data_dir))


def bucket_aggregate(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Per symbol and ten-minute bucket: lowest day low, highest day high, mean price and rows."""
    return A.bucket_aggregate(_silver(spark, data_dir), minutes)


def group_any_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day-open value per symbol and UTC trading date."""
    return A.group_any_value(_silver(spark, data_dir))


def anchor_range_join(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Silver rows in the ten minutes up to the data's newest minute, both ends included."""
    s = _silver(spark, data_dir)
    return joins.anchor_range_join(s, minutes).select("seq", "symbol", "current_price", "market_timestamp")


def symbol_stats_join(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Each symbol's recent mean price beside its all-time mean and volatility."""
    return joins.symbol_stats_join(_silver(spark, data_dir), minutes)


def latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole most recently fetched silver row of each symbol."""
    s = _silver(spark, data_dir)
    return A.latest_row_per_key(s, "symbol", A.INGEST_ORDER).select("seq", *SILVER_COLUMNS)


def bucket_first_value(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Every timed silver row with the first price of its symbol's ten-minute bucket."""
    return W.bucket_first_value(_silver(spark, data_dir), minutes).select("seq", "bucket_start", "candle_open")


def bucket_last_value(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Every timed silver row with the last price of its symbol's whole ten-minute bucket."""
    return W.bucket_last_value(_silver(spark, data_dir), minutes).select("seq", "bucket_start", "candle_close")


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver price minus the symbol's previous price in event order."""
    return W.price_diff(_silver(spark, data_dir)).select("seq", "symbol", "market_timestamp", "diff")


def gain_loss_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver quote's price change split into non-negative gain and loss."""
    return W.gain_loss_split(_silver(spark, data_dir)).select("seq", "symbol", "gain", "loss")


def rolling_mean(spark: SparkSession, data_dir: str, preceding: int = 10) -> DataFrame:
    """Mean price over each silver quote and the ``preceding`` quotes before it."""
    return W.rolling_mean(_silver(spark, data_dir), "current_price", preceding).select("seq", "symbol", "mean_price")


def candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle of every symbol, written as the candle history table."""
    root = job_root(spark, "candle_history", data_dir)
    return write_table(gold.candle_history(_silver(spark, data_dir)), root, "candle_history")


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's candles numbered from newest to oldest."""
    return W.recency_rank(gold.candle_history(_silver(spark, data_dir))).select("symbol", "candle_time", "rn")


def top_k_per_symbol(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Each symbol's ``k`` newest ten-minute candles."""
    return W.top_k_per_symbol(gold.candle_history(_silver(spark, data_dir)), k)


# --- dashboard tables -----------------------------------------------------


def _gold_job(spark, data_dir, name: str, df: DataFrame) -> DataFrame:
    """Write a dashboard table and return it as stored."""
    return write_table(df, job_root(spark, name, data_dir), name)


def last_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last-quotes table: each symbol's most recently fetched quote."""
    return _gold_job(spark, data_dir, "last_quotes", gold.last_quotes(_silver(spark, data_dir)))


def candlestick_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candlestick table: each symbol's twelve newest ten-minute candles."""
    return _gold_job(spark, data_dir, "candlestick_10min", gold.candlestick_10min(_silver(spark, data_dir)))


def heatmap_change_10min(spark: SparkSession, data_dir: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """Write the heatmap table: each symbol's price range since ``as_of - 10 minutes`` as a percent of the low."""
    heatmap = gold.heatmap_change_10min(_silver(spark, data_dir), as_of)
    return _gold_job(spark, data_dir, "heatmap_change_10min", heatmap)


def avg_volatility_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the average-and-volatility table: recent mean price beside all-time volatility."""
    return _gold_job(spark, data_dir, "avg_volatility_10min", gold.avg_volatility_10min(_silver(spark, data_dir)))


def rsi_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the RSI table: the relative strength index of every silver quote."""
    return _gold_job(spark, data_dir, "rsi_index", gold.rsi_index(_silver(spark, data_dir)))


def sort_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candlestick table in order of symbol, then candle time."""
    return gold.sort_output(gold.candlestick_10min(_silver(spark, data_dir)))


def dashboard_snapshot(spark: SparkSession, data_dir: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """One dashboard row per symbol: last quote, ten-minute range, recent
    average, volatility, latest RSI and candle count."""
    return gold.dashboard_snapshot(_silver(spark, data_dir), as_of)


def intraday_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC trading day: open, close, low and high price, quotes and return percent."""
    return activity.intraday_returns(_silver(spark, data_dir))


def poll_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: how far behind the market time its polls arrive."""
    return activity.poll_latency(_quotes(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str, minutes: float = 30.0) -> DataFrame:
    """Symbols whose newest priced quote is more than ``minutes`` behind the feed's newest quote."""
    return activity.stale_symbols(_silver(spark, data_dir), minutes)


def symbol_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers stored under more than one spelling (case or spaces), each spelling with its quotes."""
    return activity.symbol_aliases(_quotes(spark, data_dir))


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: stored quotes, distinct quotes and extra copies of quotes stored more than once."""
    return activity.repeated_loads(_quotes(spark, data_dir))


def unchanged_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC trading day: polls, and polls that repeated the previous quote unchanged."""
    return activity.unchanged_polls(_quotes(spark, data_dir))


def overnight_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: polls made while the market was closed, and those of them that brought nothing new."""
    return activity.overnight_repeats(_quotes(spark, data_dir), read_table(spark, data_dir, "trading_calendar"))


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: how often it is listed for polling and how its polls were answered."""
    use_utc(spark)
    return watchlist.watchlist_audit(read_table(spark, data_dir, "watchlist"), read_table(spark, data_dir, "api_responses"))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute buckets without a poll inside each symbol's trading day."""
    return activity.candle_gaps(_quotes(spark, data_dir))


# --- data quality ---------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with a NULL in a required column, one row per row and column."""
    return quality.check_not_null(_silver(spark, data_dir))


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose price is zero or negative."""
    return quality.check_positive(_silver(spark, data_dir))


def check_not_future(spark: SparkSession, data_dir: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """Silver rows whose market or fetch time lies after ``as_of``, one row per row and column."""
    return quality.check_not_future(_silver(spark, data_dir), gold.instant(as_of))


def check_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose day low, high, open and previous close are inconsistent."""
    return quality.check_day_range(_silver(spark, data_dir))


def check_candle_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles whose open or close lies outside their low-high range."""
    return quality.check_candle_order(gold.candlestick_10min(_silver(spark, data_dir)))


def build_and_test_models(spark: SparkSession, data_dir: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """Write silver and the five dashboard tables, then report the failures of all 27 data checks."""
    root = job_root(spark, "build_and_test_models", data_dir)
    return models.build_and_test_models(_quotes(spark, data_dir), root, as_of)


def quality_quarantine(spark: SparkSession, data_dir: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """Write the silver rows that break a silver check, with the checks they break, to a quarantine table."""
    root = job_root(spark, "quality_quarantine", data_dir)
    return models.quality_quarantine(_quotes(spark, data_dir), root, as_of)


def publish_layers(
    spark: SparkSession, data_dir: str, as_of=gold.DEFAULT_AS_OF, database: str = "tickerlake"
) -> DataFrame:
    """Write bronze, silver and the five dashboard tables, register them for SQL clients and count their rows."""
    root = job_root(spark, "publish_layers", data_dir)
    return models.publish_layers(spark, _quotes(spark, data_dir), root, database, as_of)


# --- trade history and trading sessions -----------------------------------


def merge_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all polls into the stored trade history: one row per ticker and market time, from the quote fetched last."""
    return history.merge_quotes(_quotes(spark, data_dir), job_root(spark, "merge_ticks", data_dir))


def close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's last price per ticker beside the previous close that the API reports in the next session."""
    return trades.close_reconciliation(trades.ticks(_quotes(spark, data_dir)), read_table(spark, data_dir, "trading_calendar"))


def market_breadth(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Every ten minutes of each session: tickers above, below and at their previous close, and their mean change."""
    return trades.market_breadth(trades.ticks(_quotes(spark, data_dir)), read_table(spark, data_dir, "trading_calendar"), minutes)


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's price range in the newest session beside a forecast learned from earlier sessions."""
    return trades.range_forecast(trades.ticks(_quotes(spark, data_dir)), read_table(spark, data_dir, "trading_calendar"))


def rsi_zones(spark: SparkSession, data_dir: str, high: float = 70.0, low: float = 30.0) -> DataFrame:
    """Each symbol's overbought and oversold episodes: runs of quotes whose RSI is at least 70, or at most 30."""
    return zones.rsi_zones(_silver(spark, data_dir), high, low)


# --- capture: responses, topic and landing --------------------------------


def drop_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """API responses that succeeded with a JSON-object body."""
    use_utc(spark)
    return responses.drop_failed_fetches(read_table(spark, data_dir, "api_responses"))


def quote_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON-object response body stamped with its symbol and whole-second fetch time."""
    use_utc(spark)
    return responses.quote_envelope(read_table(spark, data_dir, "api_responses"))


def poll_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp the successful responses and publish them to the quote topic."""
    use_utc(spark)
    root = job_root(spark, "poll_and_publish", data_dir)
    polled = read_table(spark, data_dir, "api_responses")
    messages = write_table(responses.quote_messages(polled), root, "messages")
    sink = topic.Topic(fmt="parquet", path=table_path(root, "topic"))
    topic.publish(topic.as_records(messages), sink, mode="overwrite")
    return messages


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each topic record holds one strict JSON object, and its sorted top-level keys."""
    return topic.json_decode(read_table(spark, data_dir, "topic_records"))


def symbol_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol, file name and archive key of every landing object key."""
    return landing.symbol_from_path(read_table(spark, data_dir, "landing_objects"))


def consume_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the landing area, one folder per symbol."""
    use_utc(spark)
    root = job_root(spark, "consume_to_landing", data_dir)
    records = stream_table(spark, data_dir, "topic_records")
    SI.await_all(SI.consume_topic(records, root, job_checkpoint(spark, "consume_to_landing", data_dir)))
    raw = read_or_empty(spark, root, "raw", f"{RAW_TOPIC_DDL}, {SI.PART} string").where(F.col(SI.PART) == SI.READABLE)
    return raw.select("partition", "offset", "symbol", F.col("v").alias("payload"))


def stream_topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry topic records through landing, raw and bronze into silver as one streaming job."""
    use_utc(spark)
    root = job_root(spark, "stream_topic_to_silver", data_dir)
    records = stream_table(spark, data_dir, "topic_records")
    checkpoint = job_checkpoint(spark, "stream_topic_to_silver", data_dir)
    SI.await_all(SI.consume_topic(records, root, checkpoint, through_silver=True))
    return read_or_empty(spark, root, "silver", "partition int, offset bigint, " + SILVER_DDL).select(
        "partition", "offset", *BRONZE_COLUMNS
    )


def load_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything landed under to_load/ into raw and archive it."""
    use_utc(spark)
    root = job_root(spark, "load_landing_to_raw", data_dir)
    SI.load_waiting(read_table(spark, data_dir, "landing_objects"), root, through_silver=False)
    return SI.loaded_rows(spark, root, "raw", RAW_DDL).select("source_file", "line", "v", "archive_key")


def scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing area in runs every three minutes and return the log of the runs that found something."""
    use_utc(spark)
    root = job_root(spark, "scheduled_load", data_dir)
    SI.load_waiting(read_table(spark, data_dir, "landing_objects"), root)
    return SI.load_log(spark, root)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take newly landed objects through raw, bronze and silver (one run over all that wait)."""
    use_utc(spark)
    root = job_root(spark, "stream_ingest", data_dir)
    SI.load_waiting(read_table(spark, data_dir, "landing_objects"), root, through_silver=True)
    return SI.loaded_rows(spark, root, "silver", "source_file string, line int, " + SILVER_DDL).select(
        "source_file", "line", *SILVER_COLUMNS
    )


def replay_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published messages that were never loaded and land them again, in a folder per symbol under ``to_load``."""
    use_utc(spark)
    root = job_root(spark, "replay_lost_messages", data_dir)
    lost = write_table(replay.lost_messages(read_table(spark, data_dir, "topic_records"), read_table(spark, data_dir, "loaded_messages")), root, "lost_messages")
    write_text_folders(lost, root, "to_load", "payload", "symbol")
    return lost


# --- streaming dashboard tables ------------------------------------------


def stream_last_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last-quotes table current from a stream of quotes; returns the table."""
    use_utc(spark)
    root = job_root(spark, "stream_last_quotes", data_dir)
    quotes = stream_table(spark, data_dir, "quotes")
    SI.await_all(SG.last_quotes_stream(quotes, root, job_checkpoint(spark, "stream_last_quotes", data_dir)))
    return read_or_empty(spark, root, "last_quotes", LAST_QUOTES_DDL)


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all ten-minute candles current from a stream of quotes, marking those that are final."""
    use_utc(spark)
    root = job_root(spark, "stream_candles", data_dir)
    quotes = stream_table(spark, data_dir, "quotes")
    SI.await_all(SG.candles_stream(quotes, root, job_checkpoint(spark, "stream_candles", data_dir)))
    return SG.live_candles(spark, root)


def stream_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the RSI of each streamed quote and correct it when a late quote changes it; returns the values that hold."""
    use_utc(spark)
    root = job_root(spark, "stream_rsi", data_dir)
    quotes = stream_table(spark, data_dir, "quotes")
    SI.await_all(SG.rsi_stream(quotes, root, job_checkpoint(spark, "stream_rsi", data_dir)))
    return live_rsi(spark, root)


def stream_gold_refresh(spark: SparkSession, data_dir: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """After each streamed batch, append silver and bring the five dashboard tables up to date; returns their row counts."""
    use_utc(spark)
    root = job_root(spark, "stream_gold_refresh", data_dir)
    quotes = stream_table(spark, data_dir, "quotes")
    SI.await_all(SG.gold_refresh_stream(quotes, root, job_checkpoint(spark, "stream_gold_refresh", data_dir), as_of))
    return SG.gold_row_counts(spark, root)
