"""A worked example: twelve hand-written messages and the tables they must give.

The messages are made up for the test. Times are 2024-01-02 UTC; 1704189600
is 10:00:00. Line 12 has no price and is dropped from silver; line 3's day
high and low round to 103 and 98.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import gold, layers, quality
from tickerlake.plans import models

MESSAGES = [
    '{"symbol":"AAA","t":1704189600,"fetched_at":1704189601,"c":100,"d":0,"dp":0,"h":101,"l":99,"o":100,"pc":100}',
    '{"symbol":"AAA","t":1704189720,"fetched_at":1704189721,"c":102,"d":2,"dp":2,"h":103,"l":99,"o":100,"pc":100}',
    '{"symbol":"AAA","t":1704190199,"fetched_at":1704190200,"c":101,"d":1,"dp":1,"h":103.004,"l":97.996,"o":100,"pc":100}',
    '{"symbol":"AAA","t":1704190200,"fetched_at":1704190206,"c":104,"d":4,"dp":4,"h":105,"l":98,"o":100,"pc":100}',
    '{"symbol":"AAA","t":1704190350,"fetched_at":1704190351,"c":103,"d":3,"dp":3,"h":105,"l":98,"o":100,"pc":100}',
    '{"symbol":"BBB","t":1704189900,"fetched_at":1704189901,"c":50,"d":-5,"dp":-9.090909,"h":51,"l":49,"o":50,"pc":55}',
    '{"symbol":"BBB","t":1704190320,"fetched_at":1704190321,"c":40,"d":-15,"dp":-27.272727,"h":51,"l":40,"o":50,"pc":55}',
    '{"symbol":"BBB","t":1704190320,"fetched_at":1704190327,"c":40,"d":-15,"dp":-27.272727,"h":51,"l":40,"o":50,"pc":55}',
    '{"symbol":"CCC","t":1704187800,"fetched_at":1704190328,"c":20,"d":0,"dp":null,"h":20,"l":20,"o":20,"pc":20}',
    '{"symbol":"DDD","t":1704190260,"fetched_at":1704190261,"c":0,"d":-10,"dp":-100,"h":11,"l":9,"o":10,"pc":10}',
    '{"symbol":"DDD","t":1704190290,"fetched_at":1704190800,"c":10,"d":0,"dp":0,"h":11,"l":9,"o":10,"pc":10}',
    '{"symbol":"AAA","t":1704190380,"fetched_at":1704190380,"c":null}',
]
AS_OF = "2024-01-02T10:13:00Z"


def at(h, m, s=0):
    return dt.datetime(2024, 1, 2, h, m, s)


@pytest.fixture(scope="module")
def silver(spark):
    raw = spark.createDataFrame([(m, i + 1) for i, m in enumerate(MESSAGES)], "v string, seq long")
    bronze = layers.bronze_from_raw(raw, "v", ["seq"])
    return layers.silver_quotes(bronze, ["seq"]).cache()


def approx(rows, digits=6):
    return sorted(tuple(round(x, digits) if isinstance(x, float) else x for x in r) for r in rows)


def test_silver(silver):
    assert silver.count() == 11
    line3 = silver.where(F.col("seq") == 3).first()
    assert (line3.day_high, line3.day_low) == (103.0, 98.0)


def test_last_quotes(silver):
    got = approx(gold.last_quotes(silver).collect())
    assert got == [("AAA", 103.0, 3.0, 3.0), ("BBB", 40.0, -15.0, -27.2727), ("CCC", 20.0, 0.0, None), ("DDD", 10.0, 0.0, 0.0)]


def test_candlestick(silver):
    got = approx(gold.candlestick_10min(silver).collect())
    assert got == [
        ("AAA", at(10, 0), 98.0, 103.0, 100.0, 101.0, 101.0),
        ("AAA", at(10, 10), 98.0, 105.0, 104.0, 103.0, 103.5),
        ("BBB", at(10, 0), 49.0, 51.0, 50.0, 50.0, 50.0),
        ("BBB", at(10, 10), 40.0, 51.0, 40.0, 40.0, 40.0),
        ("CCC", at(9, 30), 20.0, 20.0, 20.0, 20.0, 20.0),
        ("DDD", at(10, 10), 9.0, 11.0, 0.0, 10.0, 5.0),
    ]


def test_heatmap(silver):
    got = approx(gold.heatmap_change_10min(silver, AS_OF).collect())
    assert got == [("AAA", 2.97), ("BBB", 25.0), ("DDD", None)]


def test_avg_volatility(silver):
    got = approx(gold.avg_volatility_10min(silver).collect())
    assert got == [
        ("AAA", 102.333333, 1.414214, 0.013865),
        ("BBB", 43.333333, 4.714045, 0.108786),
        ("DDD", 5.0, 5.0, 1.0),
    ]


def test_rsi(spark, silver):
    got = approx(gold.rsi_index(silver).select("symbol", "market_timestamp", "rsi").collect())
    assert got == [
        ("AAA", at(10, 0), 100.0),
        ("AAA", at(10, 2), 100.0),
        ("AAA", at(10, 9, 59), 66.666667),
        ("AAA", at(10, 10), 83.333333),
        ("AAA", at(10, 12, 30), 71.428571),
        ("BBB", at(10, 5), 100.0),
        ("BBB", at(10, 12), 0.0),
        ("BBB", at(10, 12), 0.0),
        ("CCC", at(9, 30), 100.0),
        ("DDD", at(10, 11), 100.0),
        ("DDD", at(10, 11, 30), 100.0),
    ]


def test_checks(spark, silver):
    tables = {"silver": silver, **models.gold_frames(silver, AS_OF)}
    report = models.test_models(tables, AS_OF).collect()
    assert len(report) == 27
    failing = sorted((r.model, r.check_name, r.column_name, r.failures) for r in report if not r.passed)
    assert failing == [
        ("candlestick_10min", "valid_price_order", None, 1),
        ("heatmap_change_10min", "not_null", "change_percent_10min", 1),
        ("last_quotes", "not_null", "change_percent", 1),
        ("silver", "non_future_timestamps", "fetched_at", 1),
        ("silver", "positive_values", "current_price", 1),
        ("silver", "silver_price_order", None, 3),
    ]
    assert sorted(r.seq for r in quality.check_day_range(silver).collect()) == [6, 7, 8]


def test_dashboard(silver):
    got = {r.symbol: r for r in gold.dashboard_snapshot(silver, AS_OF).collect()}
    assert set(got) == {"AAA", "BBB", "CCC", "DDD"}
    assert got["AAA"].candles == 2 and round(got["AAA"].rsi, 6) == 71.428571
    assert got["CCC"].change_percent_10min is None and got["CCC"].avg_price_10min is None
    assert got["BBB"].rsi == 0.0
