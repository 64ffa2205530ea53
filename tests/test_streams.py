"""Streaming jobs equal their batch counterparts over several batches and a restart."""

import os
import tempfile

import pandas as pd
import pytest

from tests.compare import diff_rows, spark_rows
from tests.conftest import data_root
from tickerlake.operators import gold, layers
from tickerlake.plans import jobs, models
from tickerlake.sources.tables import read_table
from tickerlake.streaming import partials
from tickerlake.streaming.gold import CANDLE_PARTS, candle_parts, live_candles, merge_candle_parts, refreshed_tables
from tickerlake.streaming.partials import add_partials


def _split_quotes(folder: str, parts: int, first: int, shuffled: bool = False) -> tuple[str, list[pd.DataFrame]]:
    """A scratch data folder holding the first ``first`` of ``parts`` files of quotes,
    cut in event order so each symbol's quotes arrive in order, or ``shuffled``."""
    quotes = pd.read_parquet(os.path.join(data_root(), folder, "quotes.parquet"))
    quotes = quotes.sort_values(["market_timestamp", "fetched_at", "seq"], na_position="first", kind="mergesort")
    if shuffled:
        quotes = quotes.sample(frac=1, random_state=1)
    size = -(-len(quotes) // parts)
    chunks = [quotes.iloc[i * size : (i + 1) * size] for i in range(parts)]
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(os.path.join(target, "quotes.parquet"))
    _add(target, chunks, 0, first)
    return target, chunks


def _add(target: str, chunks, start: int, stop: int):
    for i in range(start, stop):
        chunks[i].to_parquet(os.path.join(target, "quotes.parquet", f"part-{i}.parquet"), index=False)


def _batch_silver(spark, folder):
    return layers.silver_from_quotes(read_table(spark, os.path.join(data_root(), folder), "quotes"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_last_quotes_equals_batch_after_restart(spark, folder):
    target, chunks = _split_quotes(folder, 3, 2)
    jobs.stream_last_quotes(spark, target)
    _add(target, chunks, 2, 3)
    got = spark_rows(jobs.stream_last_quotes(spark, target))
    want = spark_rows(gold.last_quotes(_batch_silver(spark, folder)))
    assert not diff_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_rsi_equals_batch_for_ordered_arrival(spark, folder):
    target, chunks = _split_quotes(folder, 3, 1)
    jobs.stream_rsi(spark, target)
    _add(target, chunks, 1, 3)
    got = spark_rows(jobs.stream_rsi(spark, target))
    want = spark_rows(gold.rsi_index(_batch_silver(spark, folder)))
    assert not diff_rows(got, want)


def test_stream_candles_equal_batch_candles_after_every_load(spark):
    target, chunks = _split_quotes("sf0.01", 4, 0)
    # Made-up quote dated far ahead, in the first load; the third part, loaded last, is late.
    ahead = chunks[1].iloc[[0]].assign(seq=10**9, market_timestamp=pd.Timestamp("2090-01-01", tz="UTC"))
    chunks[0] = pd.concat([chunks[0], ahead.astype(chunks[0].dtypes)])
    for i in (0, 1, 3, 2):
        _add(target, chunks, i, i + 1)
        got = jobs.stream_candles(spark, target)
        want = gold.candle_history(layers.silver_from_quotes(read_table(spark, target, "quotes")))
        assert not diff_rows(spark_rows(got.drop("is_final")), spark_rows(want))
    final = {r.is_final: r["count"] for r in got.groupBy("is_final").count().collect()}
    assert final[True] > final[False] > 0


def test_merged_partials_replace_their_parts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quotes = read_table(spark, os.path.join(data_root(), "odd"), "quotes")
    for i in range(5):
        parts = candle_parts(layers.silver_from_quotes(quotes.where(f"pmod(seq, 5) = {i}")))
        add_partials(parts, i, root, "candle_parts", CANDLE_PARTS, merge_candle_parts, merge_every=2)
    want = gold.candle_history(layers.silver_from_quotes(quotes))
    assert not diff_rows(spark_rows(live_candles(spark, root).drop("is_final")), spark_rows(want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_rsi_equals_batch_for_any_arrival(spark, folder, monkeypatch):
    monkeypatch.setattr(partials, "MERGE_EVERY", 2)
    target, chunks = _split_quotes(folder, 4, 0, shuffled=True)
    # The last part is a single late quote and a copy of it.
    chunks[3] = chunks[3].iloc[[0, 0]]
    for i in range(4):
        _add(target, chunks, i, i + 1)
        got = jobs.stream_rsi(spark, target)
    want = gold.rsi_index(layers.silver_from_quotes(read_table(spark, target, "quotes")))
    assert not diff_rows(spark_rows(got), spark_rows(want))
    changed = spark.read.parquet(os.path.join(jobs.job_root(spark, "stream_rsi", target), "rsi_changes")).where("batch = 3").count()
    assert 0 < changed <= 13


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_gold_refresh_equals_batch_after_every_load(spark, folder):
    target, chunks = _split_quotes(folder, 3, 0, shuffled=True)
    for i in range(3):
        _add(target, chunks, i, i + 1)
        counts = {r.relation: r.row_count for r in jobs.stream_gold_refresh(spark, target).collect()}
        silver = layers.silver_from_quotes(read_table(spark, target, "quotes"))
        want = {"silver": silver, **models.gold_frames(silver)}
        found = refreshed_tables(spark, jobs.job_root(spark, "stream_gold_refresh", target))
        for name, table in want.items():
            rows = spark_rows(table)
            assert counts[name] == len(rows)
            assert name == "silver" or not diff_rows(spark_rows(found[name].select(table.columns)), rows), name
