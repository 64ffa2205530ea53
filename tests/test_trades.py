"""Trade history, session reports, RSI zones and lost messages against plain-Python versions."""

import datetime as dt
import json
import math
import os
import statistics
import tempfile
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import diff_rows, spark_rows
from tests.conftest import data_root
from tickerlake.operators import replay, trades, zones
from tickerlake.plans import history, jobs
from tickerlake.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]
MICROS = 1_000_000


def _path(folder):
    return os.path.join(data_root(), folder)


def _micros(t):
    return None if t is None or t is pd.NaT or pd.isna(t) else pd.Timestamp(t).value // 1000


def _number(x):
    return None if x is None or pd.isna(x) else float(x)


def _ticks(folder):
    """{ticker: {market time: (price, high, low, open, previous close, fetched at, polls)}}"""
    table = brute.read(os.path.join(_path(folder), "quotes.parquet"))
    best, polls = {}, defaultdict(set)
    for q in table.itertuples():
        price, at = _number(q.current_price), _micros(q.market_timestamp)
        ticker = q.symbol.strip(" ").upper() if isinstance(q.symbol, str) else ""
        if not ticker or at is None or price is None or not price > 0:
            continue
        fetched = _micros(q.fetched_at)
        order = (fetched is not None, fetched or 0, q.seq)
        polls[ticker, at].add(q.seq)
        if (ticker, at) not in best or order > best[ticker, at][0]:
            day = [None if _number(x) is None else brute.round_half_up(_number(x), 2) for x in (q.day_high, q.day_low, q.day_open, q.prev_close)]
            best[ticker, at] = (order, (price, *day, fetched))
    out = defaultdict(dict)
    for (ticker, at), (_, row) in best.items():
        out[ticker][at] = (*row, len(polls[ticker, at]))
    return out


def _sessions(folder):
    """[(date, opens at, closes at)] in order, times in microseconds."""
    entries = {}
    for e in brute.read(os.path.join(_path(folder), "trading_calendar.parquet")).itertuples():
        order = (_micros(e.published_at), e.entry_id)
        if order > entries.get(e.session_date, ((0, 0),))[0]:
            entries[e.session_date] = (order, _micros(e.opens_at), _micros(e.closes_at))
    return sorted((d, o, c) for d, (_, o, c) in entries.items() if o is not None and c is not None and o < c)


def _date(d):
    return pd.Timestamp(d).value // 1000


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_ticks(spark, folder):
    want = [(t, at, *row) for t, rows in _ticks(folder).items() for at, row in rows.items()]
    assert not diff_rows(spark_rows(jobs.merge_ticks(spark, _path(folder))), want)


def test_history_depends_neither_on_order_nor_on_how_quotes_are_loaded(spark, monkeypatch):
    quotes = read_table(spark, _path("odd"), "quotes")
    want = spark_rows(trades.ticks(quotes))
    for parts, order in ((3, (2, 0, 1)), (4, (1, 1, 3, 0, 2, 3))):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i in order:
            history.merge_quotes(quotes.where(F.pmod("seq", F.lit(parts)) == i), root)
        assert not diff_rows(spark_rows(history.read_history(spark, root)), want)
    # A merge that stops before its entry in the list of versions changes nothing, and the next one makes up for it.
    write = history._write_days
    for stop_at in ("polls", "trade_history"):

        def stopping(rows, where, name, *rest, stop_at=stop_at):
            if name == stop_at:
                raise RuntimeError("stopped")
            return write(rows, where, name, *rest)

        monkeypatch.setattr(history, "_write_days", stopping)
        with pytest.raises(RuntimeError):
            history.merge_quotes(quotes.withColumn("current_price", F.lit(1.0)).withColumn("seq", -F.col("seq")), root)
        assert not diff_rows(spark_rows(history.read_history(spark, root)), want)
    monkeypatch.setattr(history, "_write_days", write)
    assert not diff_rows(spark_rows(history.merge_quotes(quotes, root)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_close_reconciliation(spark, folder):
    sessions, want = _sessions(folder), []
    for ticker, rows in _ticks(folder).items():
        for (day, opens, closes), (_, next_opens, next_closes) in zip(sessions, sessions[1:]):
            held = [at for at in rows if opens <= at <= closes]
            later = [at for at in rows if next_opens <= at <= next_closes and rows[at][4] is not None]
            if held and later:
                price, reported = rows[max(held)][0], rows[max(later)][4]
                want.append((ticker, _date(day), max(held), price, reported, (reported - price) / price * 100))
    assert len(want) > 100
    assert not diff_rows(spark_rows(jobs.close_reconciliation(spark, _path(folder))), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_market_breadth(spark, folder):
    ticks, want = _ticks(folder), []
    for day, opens, closes in _sessions(folder):
        for point in range(opens + 600 * MICROS, closes + 1, 600 * MICROS):
            standing = []
            for rows in ticks.values():
                held = [at for at in rows if opens <= at <= point and (rows[at][4] or 0) > 0]
                if held:
                    standing.append(rows[max(held)])
            if standing:
                moves = [(r[0] - r[4]) / r[4] * 100 for r in standing]
                sides = [(r[0] > r[4]) - (r[0] < r[4]) for r in standing]
                want.append((_date(day), point, sides.count(1), sides.count(-1), sides.count(0), statistics.fmean(moves)))
    assert len(want) > 100
    assert not diff_rows(spark_rows(jobs.market_breadth(spark, _path(folder))), want)


def test_sessions_skip_holidays_and_not_quiet_days(spark):
    # Made-up hours: a holiday, a revised half day and a session without ticks.
    day = lambda d, h=0, m=0: dt.datetime(2026, 6, d, h, m)
    entries = [(1, day(1).date(), day(1, 14), day(1, 21), day(1)), (2, day(2).date(), None, None, day(1)), (3, day(3).date(), day(3, 14), day(3, 21), day(1)),
               (4, day(3).date(), day(3, 14), day(3, 18), day(2)), (5, day(4).date(), day(4, 14), day(4, 21), day(1)), (6, day(5).date(), day(5, 14), day(5, 21), day(1))]
    calendar = spark.createDataFrame(entries, "entry_id long, session_date date, opens_at timestamp, closes_at timestamp, published_at timestamp")
    rows = [("A", day(1, 21), 10.0, 9.0), ("A", day(1, 21, 1), 99.0, 9.0), ("A", day(3, 15), 11.0, 10.5), ("A", day(3, 18, 30), 77.0, 70.0), ("A", day(5, 15), 12.0, 11.0)]
    ticks = spark.createDataFrame(rows, "ticker string, market_timestamp timestamp, current_price double, prev_close double")
    found = trades.close_reconciliation(ticks, calendar).collect()
    assert [(r.session_date.day, r.close_price, r.reported_close, round(r.gap_percent, 6)) for r in found] == [(1, 10.0, 10.5, 5.0)]
    breadth = trades.market_breadth(ticks, calendar).where("session_date = '2026-06-03'").orderBy("as_of").collect()
    assert (breadth[0].as_of, breadth[-1].as_of, len(breadth)) == (day(3, 15), day(3, 18), 19)


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_range_forecast_beats_the_median_and_ignores_the_target(spark, folder):
    quotes, calendar = read_table(spark, _path(folder), "quotes"), read_table(spark, _path(folder), "trading_calendar")
    ranges = defaultdict(dict)
    for ticker, rows in _ticks(folder).items():
        for day, opens, closes in _sessions(folder):
            highs = [r[1] for at, r in rows.items() if opens <= at <= closes and r[1] is not None]
            lows = [r[2] for at, r in rows.items() if opens <= at <= closes and r[2] is not None]
            if highs and lows and min(lows) > 0:
                ranges[day][ticker] = (max(highs) - min(lows)) / min(lows) * 100
    target = max(ranges)
    earlier = [x for day in ranges if day < target for x in ranges[day].values()]
    known = {t for day in ranges if day < target for t in ranges[day]} & set(ranges[target])
    found = {r.ticker: r for r in jobs.range_forecast(spark, _path(folder)).collect()}
    assert set(found) == known and len(known) >= 30
    assert all(r.actual_range == pytest.approx(ranges[target][t]) and r.forecast_range >= 0 for t, r in found.items())
    error = statistics.fmean(abs(r.forecast_range - r.actual_range) for r in found.values())
    assert error < 0.8 * statistics.fmean(abs(statistics.median(earlier) - r.actual_range) for r in found.values())
    if folder == "odd":
        wilder = F.when(F.to_date("market_timestamp") >= F.lit(target), F.col("day_high") * 3).otherwise(F.col("day_high"))
        changed = trades.range_forecast(trades.ticks(quotes.withColumn("day_high", wilder)), calendar).collect()
        assert {r.ticker: r.forecast_range for r in changed} == pytest.approx({t: r.forecast_range for t, r in found.items()})


def _zones(rows):
    """Episodes of one symbol's (order, price) rows, in order."""
    diffs = [0.0] + [b[1] - a[1] for a, b in zip(rows, rows[1:])]
    out, last = [], None
    for i, (order, _) in enumerate(rows):
        frame = diffs[max(0, i - 10) : i + 1]
        gain, loss = sum(d for d in frame if d > 0) / len(frame), sum(-d for d in frame if d < 0) / len(frame)
        rsi = 100.0 if loss == 0 else 100 - 100 / (1 + gain / loss)
        zone = "overbought" if round(rsi, 6) >= 70 else "oversold" if round(rsi, 6) <= 30 else None
        if zone and zone != last:
            out.append([zone, order[1] if order[0] else None, None, 0, rsi, False])
        if zone:
            pick = max if zone == "overbought" else min
            out[-1][2:] = [order[1] if order[0] else None, out[-1][3] + 1, pick(out[-1][4], rsi), i == len(rows) - 1]
        last = zone
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_rsi_zones(spark, folder):
    rows = defaultdict(list)
    for q in brute.read(os.path.join(_path(folder), "quotes.parquet")).itertuples():
        if isinstance(q.symbol, str) and _number(q.current_price) is not None:
            at, fetched = _micros(q.market_timestamp), _micros(q.fetched_at)
            rows[q.symbol].append(((at is not None, at or 0, fetched is not None, fetched or 0, q.seq), q.current_price))
    want = [(symbol, i, *e) for symbol, found in rows.items() for i, e in enumerate(_zones(sorted(found)), 1)]
    assert len(want) > 500
    assert not diff_rows(spark_rows(jobs.rsi_zones(spark, _path(folder))), want)


def test_an_episode_over_several_days_is_one_row(spark):
    # Made-up prices that rise for three days, then fall.
    start = dt.datetime(2026, 6, 1, 20)
    rows = [("A", start + dt.timedelta(hours=i), start, i, float(min(i, 100 - i))) for i in range(80)]
    silver = spark.createDataFrame(rows, "symbol string, market_timestamp timestamp, fetched_at timestamp, seq long, current_price double")
    found = [(r.episode, r.zone, r.started_at, r.ended_at, r.quotes, r.ongoing) for r in zones.rsi_zones(silver).orderBy("episode").collect()]
    at = lambda i: start + dt.timedelta(hours=i)
    assert found == [(1, "overbought", at(0), at(53), 54, False), (2, "oversold", at(58), at(79), 22, True)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_lost_messages(spark, folder):
    def typed(text):
        found = brute.type_message(brute.strict_object(text))
        return None if found is None else tuple(repr(found[k]) for k in sorted(found))

    arrived = {typed(v) for v in brute.read(os.path.join(_path(folder), "loaded_messages.parquet")).v}
    first = {}
    for r in brute.read(os.path.join(_path(folder), "topic_records.parquet")).itertuples():
        text = brute.utf8(r.value)
        key = typed(text)
        place = (_micros(r.timestamp), r.partition, r.offset)
        if key is not None and key not in arrived and place < first.get(key, ((math.inf,),))[0]:
            first[key] = (place, text)
    want = sorted((p[1], p[2], p[0], json.dumps(json.loads(text), sort_keys=True)) for p, text in first.values())
    found = jobs.replay_lost_messages(spark, _path(folder)).collect()
    assert len(want) > 50
    assert sorted((r.partition, r.offset, _micros(r.published_at), json.dumps(json.loads(r.payload), sort_keys=True)) for r in found) == want
    # Once the payloads that were landed again have been loaded, nothing is lost.
    landed = spark.read.text(os.path.join(jobs.job_root(spark, "replay_lost_messages", _path(folder)), "to_load")).select(F.col("value").alias("v"))
    loaded = read_table(spark, _path(folder), "loaded_messages").select("v").unionByName(landed)
    assert replay.lost_messages(read_table(spark, _path(folder), "topic_records"), loaded).isEmpty()
