"""Bronze and silver: typing raw JSON quotes and cleaning them.

Bronze keeps every readable message, typed into ten columns. Silver drops
rows without a price and rounds the day fields to cents and the percent
change to four decimals; zero, negative, NaN and repeated rows stay, so the
data checks can report them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import json as J
from tickerlake.functions.numeric import round_half_up
from tickerlake.functions.time import utc_date
from tickerlake.schema import BRONZE_COLUMNS, QUOTE_FIELDS, SILVER_COLUMNS, TIME_FIELDS

READABLE = "readable"


def typed_quote_columns(v: Column) -> tuple[list[Column], Column]:
    """Bronze columns read from a parsed message, and a flag for bad members.

    A member that is present and not JSON null but does not convert (text
    that is not a number, a boolean, an object) sets the flag.
    """
    cols, bads = [], []
    for key, name in QUOTE_FIELDS:
        value, bad = J.number_field(v, key)
        cols.append(value.alias(name))
        bads.append(bad)
    times = {}
    for key, name in TIME_FIELDS:
        value, bad = J.epoch_field(v, key)
        times[name] = value.alias(name)
        bads.append(bad)
    cols.append(times["market_timestamp"])
    cols.append(J.string_field(v, "symbol").alias("symbol"))
    cols.append(times["fetched_at"])
    any_bad = reduce(lambda a, b: a | b, bads)
    return cols, any_bad


def type_messages(df: DataFrame, text_col: str = "v", keep: list[str] | None = None) -> DataFrame:
    """Parse JSON text and type it into the bronze columns.

    Adds ``readable``: true when the text is one strict JSON object whose
    quote members all convert. Unreadable rows keep NULL bronze columns and
    are meant to be set aside by the caller. ``keep`` lists input columns to
    carry along.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text_col]
    parsed = df.select(*keep, F.col(text_col), J.strict_object(text_col).alias("_v"))
    cols, any_bad = typed_quote_columns(F.col("_v"))
    readable = F.col("_v").isNotNull() & ~F.coalesce(any_bad, F.lit(False))
    typed = parsed.select(*keep, F.col(text_col), readable.alias(READABLE), *cols)
    # Unreadable rows carry no typed values.
    return typed.select(
        *keep,
        F.col(text_col),
        F.col(READABLE),
        *[F.when(F.col(READABLE), F.col(c)).alias(c) for c in BRONZE_COLUMNS],
    )


def bronze_from_raw(raw: DataFrame, text_col: str = "v", keep: list[str] | None = None) -> DataFrame:
    """Readable raw rows typed into bronze; see ``type_messages``."""
    typed = type_messages(raw, text_col, keep)
    keep = keep if keep is not None else [c for c in raw.columns if c != text_col]
    return typed.where(F.col(READABLE)).select(*BRONZE_COLUMNS, *keep)


def filter_not_null(df: DataFrame, column: str = "current_price") -> DataFrame:
    """Rows whose ``column`` is not NULL; NaN, zero and negative values stay."""
    return df.where(F.col(column).isNotNull())


def round_quote_fields(df: DataFrame) -> DataFrame:
    """Day fields to 2 decimals and the percent change to 4, halves away from zero."""
    return (
        df.withColumn("day_high", round_half_up("day_high", 2))
        .withColumn("day_low", round_half_up("day_low", 2))
        .withColumn("day_open", round_half_up("day_open", 2))
        .withColumn("prev_close", round_half_up("prev_close", 2))
        .withColumn("change_percent", round_half_up("change_percent", 4))
    )


def silver_quotes(bronze: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Clean bronze into silver: priced rows only, rounded day fields.

    ``extra`` columns (for example ``seq``, the tie-breaker) are carried in
    front of the silver columns.
    """
    extra = extra if extra is not None else (["seq"] if "seq" in bronze.columns else [])
    return round_quote_fields(filter_not_null(bronze)).select(*extra, *SILVER_COLUMNS)


def with_trade_date(silver: DataFrame) -> DataFrame:
    """Adds ``trade_date``, the UTC date of the market time, to lay silver out by day.

    Stored silver partitioned by this column lets time filters skip whole
    days at the scan instead of reading every file.
    """
    return silver.withColumn("trade_date", utc_date("market_timestamp"))


def since(df: DataFrame, lower: Column) -> DataFrame:
    """Rows with ``market_timestamp >= lower``.

    On silver stored by ``trade_date`` the matching date predicate is added
    as well, so partition pruning drops the days before ``lower``.
    """
    out = df.where(F.col("market_timestamp") >= lower)
    if "trade_date" in df.columns:
        out = out.where(F.col("trade_date") >= utc_date(lower))
    return out


def silver_from_quotes(quotes: DataFrame) -> DataFrame:
    """Silver built from the typed ``quotes`` table, carrying ``seq``."""
    return silver_quotes(quotes, ["seq"])
