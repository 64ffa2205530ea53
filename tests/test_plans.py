"""Shape of the physical plans: pushdown, pruning, partial aggregation, no Python in batch."""

import os

from tests.conftest import data_root
from tickerlake.operators import gold, layers
from tickerlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _silver(spark):
    return layers.silver_from_quotes(read_table(spark, os.path.join(data_root(), "sf0.01"), "quotes"))


def test_heatmap_pushes_time_filter_and_prunes_columns(spark):
    plan = _plan(gold.heatmap_change_10min(_silver(spark)))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(market_timestamp" in pushed and "IsNotNull(current_price)" in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<current_price:double,market_timestamp:timestamp,symbol:string>"


def test_candles_limit_before_shuffle(spark):
    plan = _plan(gold.candlestick_10min(_silver(spark)))
    assert "WindowGroupLimit" in plan
    assert "partial_min_by" in plan or "partial_min" in plan


def test_last_quotes_combines_before_shuffle(spark):
    plan = _plan(gold.last_quotes(_silver(spark)))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_batch_gold_runs_without_python(spark):
    silver = _silver(spark)
    for df in (
        gold.last_quotes(silver),
        gold.candlestick_10min(silver),
        gold.heatmap_change_10min(silver),
        gold.avg_volatility_10min(silver),
        gold.rsi_index(silver),
        gold.dashboard_snapshot(silver),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_rsi_windows_are_cut_by_day(spark):
    plan = _plan(gold.rsi_index(_silver(spark)))
    # The tails by day, their numbering by symbol, and one exchange for all windows of the result.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "WindowGroupLimit" in plan


def test_stored_silver_prunes_days(spark, scratch_dir):
    from tickerlake.plans import models

    quotes = read_table(spark, os.path.join(data_root(), "sf0.01"), "quotes")
    tables = models.build_models(quotes, os.path.join(scratch_dir, "prune"))
    plan = _plan(gold.heatmap_change_10min(tables["silver"]))
    assert "PartitionFilters: [isnotnull(trade_date" in plan and "trade_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_no_window_without_partition_key(spark):
    from tickerlake.operators import windows as W

    silver = _silver(spark)
    for df in (
        gold.rsi_index(silver),
        gold.candlestick_10min(silver),
        gold.dashboard_snapshot(silver),
        W.price_diff(silver),
        W.rolling_mean(silver),
        W.recency_rank(gold.candle_history(silver)),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for line in plan.split("\n"):
            if line.strip().startswith(("Window [", "+- Window [", ":- Window [")) or " Window [" in line:
                assert "], [], [" not in line, line
