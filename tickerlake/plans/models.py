"""Building silver and the dashboard tables, checking them and publishing them.

``build_models`` writes silver once and derives every gold table from the
stored silver, so the expensive cleaning runs once however many tables read
it. ``test_models`` then runs all data checks on the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import gold, layers, quality
from tickerlake.plans.store import register_table, write_table
from tickerlake.schema import SILVER_COLUMNS

GOLD_TABLES = ("last_quotes", "candlestick_10min", "heatmap_change_10min", "avg_volatility_10min", "rsi_index")


def gold_frames(silver: DataFrame, as_of=gold.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The five dashboard tables computed from ``silver``, by name."""
    return {
        "last_quotes": gold.last_quotes(silver),
        "candlestick_10min": gold.candlestick_10min(silver),
        "heatmap_change_10min": gold.heatmap_change_10min(silver, as_of),
        "avg_volatility_10min": gold.avg_volatility_10min(silver),
        "rsi_index": gold.rsi_index(silver),
    }


def write_gold(silver: DataFrame, root: str, as_of=gold.DEFAULT_AS_OF, names=GOLD_TABLES) -> dict[str, DataFrame]:
    """Write the dashboard tables from ``silver``; returns them as stored."""
    frames = gold_frames(silver, as_of)
    return {name: write_table(frames[name], root, name) for name in names}


def build_models(quotes: DataFrame, root: str, as_of=gold.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Write silver (by trading day) and the five gold tables; returns the stored tables."""
    silver = write_table(layers.with_trade_date(layers.silver_from_quotes(quotes)), root, "silver", ["trade_date"])
    tables = {"silver": silver}
    tables.update(write_gold(silver, root, as_of))
    return tables


def test_models(tables: dict[str, DataFrame], as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """All 27 checks on silver and the gold tables, as failure counts."""
    checks = quality.silver_checks(gold.instant(as_of)) + quality.gold_checks()
    return quality.quality_report(tables, checks)


def build_and_test_models(quotes: DataFrame, root: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """Build, then check; the report is written beside the tables."""
    tables = build_models(quotes, root, as_of)
    return write_table(test_models(tables, as_of), root, "quality_report").select(
        "model", "check_name", "column_name", "failures", "passed"
    )


def quality_quarantine(quotes: DataFrame, root: str, as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """Write the silver rows that break a silver check to a quarantine table.

    Silver itself keeps them; the quarantine lists, per row, the checks it
    breaks.
    """
    silver = layers.silver_from_quotes(quotes)
    flagged = quality.quarantine(silver, gold.instant(as_of))
    return write_table(flagged, root, "silver_quarantine")


def publish_layers(spark: SparkSession, quotes: DataFrame, root: str, database: str = "tickerlake", as_of=gold.DEFAULT_AS_OF) -> DataFrame:
    """Write bronze, silver and the gold tables and register them for SQL clients.

    Returns each relation with the number of rows a SQL client reads from it.
    """
    write_table(quotes, root, "bronze")
    build_models(quotes, root, as_of)
    names = ["bronze", "silver", *GOLD_TABLES]
    counts = []
    for name in names:
        if name == "silver":
            # Stored by day; clients see only the columns of a quote.
            days = register_table(spark, database, "silver_by_day", root, folder="silver")
            full = f"`{database}`.`silver`"
            spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT seq, {', '.join(SILVER_COLUMNS)} FROM {days}")
        else:
            full = register_table(spark, database, name, root)
        counts.append(spark.table(full).select(F.lit(name).alias("relation"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
