"""Declared schemas of every layer. Nothing below bronze is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
TS = T.TimestampType()
S = T.StringType()
L = T.LongType()

# The API's short JSON keys and the bronze columns they become, in bronze order.
QUOTE_FIELDS = [
    ("c", "current_price"),
    ("d", "change_amount"),
    ("dp", "change_percent"),
    ("h", "day_high"),
    ("l", "day_low"),
    ("o", "day_open"),
    ("pc", "prev_close"),
]
PRICE_KEYS = [k for k, _ in QUOTE_FIELDS]
TIME_FIELDS = [("t", "market_timestamp"), ("fetched_at", "fetched_at")]

BRONZE_COLUMNS = [
    "current_price",
    "change_amount",
    "change_percent",
    "day_high",
    "day_low",
    "day_open",
    "prev_close",
    "market_timestamp",
    "symbol",
    "fetched_at",
]

SILVER_COLUMNS = [
    "symbol",
    "current_price",
    "day_high",
    "day_low",
    "day_open",
    "prev_close",
    "change_amount",
    "change_percent",
    "market_timestamp",
    "fetched_at",
]


def quote_column_type(name: str) -> T.DataType:
    """Type of a bronze or silver column: times are TIMESTAMP, the symbol STRING, prices DOUBLE."""
    if name in ("market_timestamp", "fetched_at"):
        return TS
    return S if name == "symbol" else D


QUOTES = T.StructType([T.StructField("seq", L)] + [T.StructField(c, quote_column_type(c)) for c in BRONZE_COLUMNS])

SILVER = T.StructType([T.StructField("seq", L)] + [T.StructField(c, quote_column_type(c)) for c in SILVER_COLUMNS])

API_RESPONSES = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("symbol", S),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", S),
        T.StructField("fetched_at", TS),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", L),
        T.StructField("timestamp", TS),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LANDING_OBJECTS = T.StructType(
    [
        T.StructField("object_key", S),
        T.StructField("body", S),
        T.StructField("size_bytes", L),
        T.StructField("last_modified", TS),
    ]
)

RAW_QUOTES = T.StructType(
    [
        T.StructField("v", S),
        T.StructField("source_file", S),
        T.StructField("loaded_at", TS),
    ]
)

CANDLES = T.StructType(
    [
        T.StructField("symbol", S),
        T.StructField("candle_time", TS),
        T.StructField("candle_low", D),
        T.StructField("candle_high", D),
        T.StructField("candle_open", D),
        T.StructField("candle_close", D),
        T.StructField("trend_line", D),
    ]
)
