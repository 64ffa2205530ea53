"""Data-quality checks on silver and the dashboard tables.

A check is a predicate that is true on an offending row; a comparison with
NULL never fires, and NaN, being larger than every number in Spark, is not
NULL. ``failing_rows`` returns the offenders; ``quality_report`` counts them
for many checks at once with one aggregate per table, so a model is scanned
once however many checks are bound to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SILVER_REQUIRED = [
    "symbol",
    "current_price",
    "day_high",
    "day_low",
    "day_open",
    "prev_close",
    "market_timestamp",
    "fetched_at",
]


def _fires(c: Column) -> Column:
    """A predicate that counts only when it is true (NULL does not fire)."""
    return F.coalesce(c, F.lit(False))


def not_null(column: str) -> Column:
    """Fires on NULL (NaN is not NULL)."""
    return F.col(column).isNull()


def positive_value(column: str) -> Column:
    """Fires on values ``<= 0``."""
    return _fires(F.col(column) <= 0)


def not_future(column: str, as_of: Column) -> Column:
    """Fires on times strictly after ``as_of``."""
    return _fires(F.col(column) > as_of)


def day_range_order() -> Column:
    """Fires when the day's low, high, open and previous close are inconsistent.

    Genuine overnight gaps (previous close outside today's range) fire too.
    """
    lo, hi, op, pc = (F.col(c) for c in ("day_low", "day_high", "day_open", "prev_close"))
    return _fires((lo > hi) | (op > hi) | (pc > hi) | (lo > op) | (lo > pc))


def candle_order() -> Column:
    """Fires when a candle's open or close lies outside its low-high range."""
    lo, hi, op, cl = (F.col(c) for c in ("candle_low", "candle_high", "candle_open", "candle_close"))
    inside = [lo <= op, op <= hi, lo <= cl, cl <= hi]
    return reduce(lambda a, b: a | b, [_fires(~c) for c in inside])


@dataclass(frozen=True)
class Check:
    model: str
    check_name: str
    column_name: str | None
    predicate: Column


def failing_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """The rows on which ``predicate`` fires."""
    return df.where(predicate)


def check_not_null(silver: DataFrame, columns=tuple(SILVER_REQUIRED)) -> DataFrame:
    """One row per silver row and required column that is NULL in it."""
    flagged = F.filter(F.array(*[F.when(not_null(c), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return (
        silver.where(reduce(lambda a, b: a | b, [not_null(c) for c in columns]))
        .select(F.explode(flagged).alias("column_name"), "seq", "symbol", "fetched_at")
    )


def check_positive(silver: DataFrame, column: str = "current_price") -> DataFrame:
    """Silver rows whose price is zero or negative (NULL and NaN are not flagged)."""
    return failing_rows(silver, positive_value(column)).select("seq", "symbol", column, "market_timestamp")


def check_not_future(silver: DataFrame, as_of: Column, columns=("market_timestamp", "fetched_at")) -> DataFrame:
    """One row per silver row and time column later than ``as_of``."""
    flagged = F.filter(
        F.array(*[F.when(not_future(c, as_of), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in columns]),
        lambda x: x.isNotNull(),
    )
    return (
        silver.where(reduce(lambda a, b: a | b, [not_future(c, as_of) for c in columns]))
        .select(F.explode(flagged).alias("_f"), "seq", "symbol")
        .select(F.col("_f.column_name").alias("column_name"), "seq", "symbol", F.col("_f.value").alias("value"))
    )


def check_day_range(silver: DataFrame) -> DataFrame:
    """Silver rows whose day fields are inconsistent, with those fields."""
    return failing_rows(silver, day_range_order()).select("seq", "symbol", "day_low", "day_high", "day_open", "prev_close")


def check_candle_order(candles: DataFrame) -> DataFrame:
    """Candles whose open or close lies outside their low-high range."""
    return failing_rows(candles, candle_order())


def silver_checks(as_of: Column) -> list[Check]:
    """The twelve checks bound to silver: eight NULL checks, a positive price, two future times, the day range."""
    checks = [Check("silver", "not_null", c, not_null(c)) for c in SILVER_REQUIRED]
    checks.append(Check("silver", "positive_values", "current_price", positive_value("current_price")))
    checks += [Check("silver", "non_future_timestamps", c, not_future(c, as_of)) for c in ("market_timestamp", "fetched_at")]
    checks.append(Check("silver", "silver_price_order", None, day_range_order()))
    return checks


def gold_checks() -> list[Check]:
    """The fifteen checks bound to the five dashboard tables."""
    return [
        Check("last_quotes", "not_null", "symbol", not_null("symbol")),
        Check("last_quotes", "not_null", "current_price", not_null("current_price")),
        Check("last_quotes", "not_null", "change_percent", not_null("change_percent")),
        Check("last_quotes", "positive_values", "current_price", positive_value("current_price")),
        Check("candlestick_10min", "not_null", "symbol", not_null("symbol")),
        Check("candlestick_10min", "not_null", "candle_open", not_null("candle_open")),
        Check("candlestick_10min", "not_null", "candle_close", not_null("candle_close")),
        Check("candlestick_10min", "valid_price_order", None, candle_order()),
        Check("heatmap_change_10min", "not_null", "symbol", not_null("symbol")),
        Check("heatmap_change_10min", "not_null", "change_percent_10min", not_null("change_percent_10min")),
        Check("avg_volatility_10min", "not_null", "symbol", not_null("symbol")),
        Check("avg_volatility_10min", "not_null", "relative_volatility", not_null("relative_volatility")),
        Check("avg_volatility_10min", "positive_values", "avg_price_10min", positive_value("avg_price_10min")),
        Check("rsi_index", "not_null", "symbol", not_null("symbol")),
        Check("rsi_index", "not_null", "rsi", not_null("rsi")),
    ]


def quality_report(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Failure counts: one row per check, ``passed`` when nothing fails.

    Each model is scanned once: all of its checks become ``count_if``
    columns of one global aggregate, which is then unpivoted.
    """
    parts = []
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        if not mine:
            continue
        counts = df.agg(*[F.count_if(c.predicate).alias(f"_c{i}") for i, c in enumerate(mine)])
        labels = F.array(
            *[
                F.struct(
                    F.lit(c.model).alias("model"),
                    F.lit(c.check_name).alias("check_name"),
                    F.lit(c.column_name).cast("string").alias("column_name"),
                    F.col(f"_c{i}").cast("bigint").alias("failures"),
                )
                for i, c in enumerate(mine)
            ]
        )
        parts.append(counts.select(F.inline(labels)))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def quarantine(silver: DataFrame, as_of: Column) -> DataFrame:
    """Silver rows breaking any silver check, with the sorted names of the checks broken."""
    named = [(f"not_null_{c}", not_null(c)) for c in SILVER_REQUIRED]
    named.append(("positive_values", positive_value("current_price")))
    named += [(f"non_future_{c}", not_future(c, as_of)) for c in ("market_timestamp", "fetched_at")]
    named.append(("silver_price_order", day_range_order()))
    names = F.filter(F.array(*[F.when(p, F.lit(n)) for n, p in named]), lambda x: x.isNotNull())
    return (
        silver.where(reduce(lambda a, b: a | b, [p for _, p in named]))
        .select("seq", "symbol", F.array_sort(F.array_distinct(names)).alias("failed_checks"))
    )
