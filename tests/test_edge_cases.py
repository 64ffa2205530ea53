"""Edge cases of the dashboard tables, on small made-up quote series."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tickerlake.functions.time import utc_date
from tickerlake.operators import gold, layers
from tickerlake.plans import jobs
from tickerlake.sources.tables import read_table

T0 = int(dt.datetime(2024, 1, 2, 10, 0, tzinfo=dt.timezone.utc).timestamp())
SCHEMA = (
    "seq long, symbol string, current_price double, day_high double, day_low double, day_open double, "
    "prev_close double, change_amount double, change_percent double, t long, f long"
)


def silver(spark, rows):
    """Silver rows from (seq, symbol, price, market offset s, fetch offset s); made up for the tests."""
    data = [(seq, sym, p, p + 1, p - 1, p, p, 0.0, 0.0, None if t is None else T0 + t, None if f is None else T0 + f)
            for seq, sym, p, t, f in rows]
    df = spark.createDataFrame(data, SCHEMA)
    return df.select(
        *[c for c in df.columns if c not in ("t", "f")],
        F.timestamp_seconds("t").alias("market_timestamp"),
        F.timestamp_seconds("f").alias("fetched_at"),
    )


def test_rsi_frame_is_eleven_rows(spark):
    prices = [10, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20]
    s = silver(spark, [(i, "AAA", float(p), 60 * i, 60 * i) for i, p in enumerate(prices)])
    rsi = [r.rsi for r in gold.rsi_index(s).orderBy("market_timestamp").collect()]
    assert round(rsi[11], 6) == 90.909091
    assert rsi[12] == 100.0


def test_flat_series(spark):
    s = silver(spark, [(i, "FLT", 5.0, 30 * i, 30 * i) for i in range(8)])
    assert {r.rsi for r in gold.rsi_index(s).collect()} == {100.0}
    vol = gold.avg_volatility_10min(s).first()
    assert vol.volatility == 0.0 and vol.relative_volatility == 0.0
    assert gold.heatmap_change_10min(s, "2024-01-02T10:00:00Z").first().change_percent_10min == 0.0


def test_twelve_newest_candles_with_gaps(spark):
    buckets = [0, 1, 2, 4, 5, 7, 8, 9, 11, 12, 13, 15, 16, 18]
    s = silver(spark, [(b, "GAP", 10.0 + b, 600 * b + 5, 600 * b + 6) for b in buckets])
    starts = sorted(r.candle_time for r in gold.candlestick_10min(s).collect())
    expected = [dt.datetime(2024, 1, 2, 10, 0) + dt.timedelta(minutes=10 * b) for b in buckets[-12:]]
    assert starts == expected


def test_newer_poll_wins_over_newer_market_time(spark):
    s = silver(spark, [(1, "TWO", 1.0, 500, 501), (2, "TWO", 2.0, 100, 900)])
    assert gold.last_quotes(s).first().current_price == 2.0


def test_lone_quote_after_second_zero_leaves_average_empty(spark):
    s = silver(spark, [(1, "ONE", 3.0, 30, 31)])
    assert gold.avg_volatility_10min(s).count() == 0


def test_null_symbol_is_its_own_group_except_in_average(spark):
    s = silver(spark, [(1, None, 3.0, 0, 1), (2, None, 4.0, 60, 61), (3, "SYM", 5.0, 0, 1)])
    assert {r.symbol for r in gold.last_quotes(s).collect()} == {None, "SYM"}
    assert {r.symbol for r in gold.candlestick_10min(s).collect()} == {None, "SYM"}
    assert {r.symbol for r in gold.rsi_index(s).collect()} == {None, "SYM"}
    assert {r.symbol for r in gold.avg_volatility_10min(s).collect()} == {"SYM"}


def test_all_zero_prices(spark):
    s = silver(spark, [(i, "ZRO", 0.0, 10 * i, 10 * i) for i in range(4)])
    assert gold.heatmap_change_10min(s, "2024-01-02T10:00:00Z").first().change_percent_10min is None
    assert gold.avg_volatility_10min(s).first().relative_volatility is None


def test_future_quote_counts_in_range(spark):
    s = silver(spark, [(1, "FUT", 10.0, 0, 1), (2, "FUT", 11.0, 3600, 3601)])
    assert gold.heatmap_change_10min(s, "2024-01-02T10:05:00Z").first().change_percent_10min == 10.0


def test_copies_keep_their_own_rsi_rows(spark):
    s = silver(spark, [(1, "CPY", 10.0, 0, 1)] * 3 + [(2, "CPY", 9.0, 60, 61)])
    got = sorted(r.rsi for r in gold.rsi_index(s).collect())
    assert got == [0.0, 100.0, 100.0, 100.0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_group_any_value_picks_a_value_of_its_group(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    s = layers.silver_from_quotes(read_table(spark, data_dir, "quotes")).withColumn("trade_date", utc_date("market_timestamp"))
    groups = {}
    for r in s.select("symbol", "trade_date", "day_open").collect():
        groups.setdefault((r.symbol, r.trade_date), []).append(r.day_open)
    got = jobs.group_any_value(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.symbol, r.trade_date)]
        if r.day_open is None:
            assert None in values
        elif r.day_open != r.day_open:
            assert any(v is not None and v != v for v in values)
        else:
            assert r.day_open in values
