"""Properties over generated quotes: bounds, limits and invariance to row order.

Quotes are generated small, with repeats, NULL times and symbols, and
zero prices, so each example stays quick on a local session.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import diff_rows, spark_rows
from tickerlake.operators import gold
from tickerlake.operators.windows import rsi_columns

BASE = int(dt.datetime(2026, 3, 2, 14, 30, tzinfo=dt.timezone.utc).timestamp())

quote = st.tuples(
    st.sampled_from(["AAA", "BBB", "aaa ", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=4 * 3600)),
    st.integers(min_value=0, max_value=90),
    st.sampled_from([0.0, 10.0, 10.5, 11.25, 9.75, 12.0, 100.0]),
)
quotes = st.lists(quote, min_size=1, max_size=60).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), min_size=len(rows), max_size=len(rows) + 20)
)


def _silver(spark, rows):
    # Equal seq means a copy of the same quote, as in stored data.
    data = [
        (hash((sym, off, lag, price)), sym, price, price + 1, price - 1, price, price, 0.0, 0.0,
         None if off is None else BASE + off, None if off is None else BASE + off + lag)
        for sym, off, lag, price in rows
    ]
    df = spark.createDataFrame(
        data,
        "seq long, symbol string, current_price double, day_high double, day_low double, day_open double, "
        "prev_close double, change_amount double, change_percent double, t long, f long",
    )
    return df.select(
        *[c for c in df.columns if c not in ("t", "f")],
        F.timestamp_seconds("t").alias("market_timestamp"),
        F.timestamp_seconds("f").alias("fetched_at"),
    )


PROFILE = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@PROFILE
@given(rows=quotes)
def test_rsi_bounds_and_one_row_per_quote(spark, rows):
    silver = _silver(spark, rows)
    rsi = gold.rsi_index(silver).collect()
    assert len(rsi) == len(rows)
    assert all(0.0 <= r.rsi <= 100.0 for r in rsi)


@PROFILE
@given(rows=quotes)
def test_at_most_twelve_candles_and_order_free(spark, rows):
    silver = _silver(spark, rows)
    candles = spark_rows(gold.candlestick_10min(silver))
    per_symbol = {}
    for c in candles:
        per_symbol[c[0]] = per_symbol.get(c[0], 0) + 1
    assert all(n <= 12 for n in per_symbol.values())
    shuffled = silver.repartition(5).orderBy(F.rand(7))
    assert not diff_rows(spark_rows(gold.candlestick_10min(shuffled)), candles)
    assert not diff_rows(spark_rows(gold.last_quotes(shuffled)), spark_rows(gold.last_quotes(silver)))


@PROFILE
@given(rows=quotes)
def test_rsi_equals_plain_window(spark, rows):
    silver = _silver(spark, rows)
    window = Window.partitionBy("symbol").orderBy("market_timestamp", "fetched_at", "seq")
    plain = spark_rows(rsi_columns(silver, window).select("symbol", "market_timestamp", "seq", "rsi"))
    assert not diff_rows(spark_rows(gold.rsi_index(silver)), plain)
