"""JSON jobs against the plain-Python versions in ``tests.brute``."""

import json
import math
import os

import pytest

from tests import brute
from tests.compare import _norm, diff_rows, spark_rows
from tests.conftest import data_root
from tickerlake.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(data_root(), folder)


def _canon(text):
    return json.dumps(json.loads(text), sort_keys=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_drop_failed_fetches(spark, folder):
    df = brute.read(os.path.join(_dir(folder), "api_responses.parquet"))
    want = {
        r.request_id
        for r in df.itertuples()
        if r.status < 400 and brute.strict_object(r.body) is not None
    }
    got = {r.request_id for r in jobs.drop_failed_fetches(spark, _dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quote_envelope_and_publish(spark, folder):
    df = brute.read(os.path.join(_dir(folder), "api_responses.parquet"))
    want = {}
    for r in df.itertuples():
        obj = brute.strict_object(r.body)
        if obj is None:
            continue
        seconds = math.floor(r.fetched_at.timestamp())
        obj = dict(obj)
        obj["symbol"] = r.symbol
        obj["fetched_at"] = seconds
        want[r.request_id] = (json.dumps(obj, sort_keys=True), seconds, r.status < 400, r.symbol)
    got = {r.request_id: (_canon(r.message), r.fetched_at) for r in jobs.quote_envelope(spark, _dir(folder)).collect()}
    assert got == {k: v[:2] for k, v in want.items()}
    published = {r.request_id: (_canon(r.value), r.fetched_at, r.symbol) for r in jobs.poll_and_publish(spark, _dir(folder)).collect()}
    assert published == {k: (v[0], v[1], v[3]) for k, v in want.items() if v[2]}


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_decode(spark, folder):
    df = brute.read(os.path.join(_dir(folder), "topic_records.parquet"))
    want = []
    for r in df.itertuples():
        obj = brute.strict_object(brute.utf8(r.value))
        want.append((r.partition, r.offset, obj is not None, tuple(sorted(obj)) if obj is not None else None))
    got = spark_rows(jobs.json_decode(spark, _dir(folder)))
    assert not diff_rows(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_field_cast(spark, folder):
    df = brute.read(os.path.join(_dir(folder), "raw_quotes.parquet"))
    want = []
    for r in df.itertuples():
        obj = brute.strict_object(r.v) or {}
        price, _ = brute.number(obj.get("c"))
        market, _ = brute.epoch(obj.get("t"))
        fetched, _ = brute.epoch(obj.get("fetched_at"))
        want.append((r.source_file, r.loaded_at, price, market, brute.text_member(obj.get("symbol")), fetched))
    want = [tuple(brute_norm(x) for x in row) for row in want]
    got = spark_rows(jobs.json_field_cast(spark, _dir(folder)))
    assert not diff_rows(got, want)


def brute_norm(x):
    return _norm(x)


def _bronze_rows(df):
    rows = []
    for r in df.itertuples():
        typed = brute.type_message(brute.strict_object(r.v))
        if typed is not None:
            rows.append((typed, r.source_file, r.v))
    return rows


BRONZE_ORDER = brute.PRICE_COLS + ["market_timestamp", "symbol", "fetched_at"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_bronze_quotes(spark, folder):
    df = brute.read(os.path.join(_dir(folder), "raw_quotes.parquet"))
    want = [tuple(brute_norm(t[c]) for c in BRONZE_ORDER) + (src,) for t, src, _ in _bronze_rows(df)]
    got = spark_rows(jobs.bronze_quotes(spark, _dir(folder)))
    assert not diff_rows(got, want)


SILVER_ORDER = ["symbol", "current_price", "day_high", "day_low", "day_open", "prev_close", "change_amount",
                "change_percent", "market_timestamp", "fetched_at"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_refine_raw_to_silver(spark, folder):
    df = brute.read(os.path.join(_dir(folder), "raw_quotes.parquet"))
    want = []
    for typed, src, v in _bronze_rows(df):
        s = brute.silver_values(typed)
        if s is not None:
            want.append(tuple(brute_norm(s[c]) for c in SILVER_ORDER) + ((src, v),))
    got_df = jobs.refine_raw_to_silver(spark, _dir(folder))
    got = spark_rows(got_df.drop("seq"))
    assert not diff_rows(got, [w[:-1] for w in want])
    # seq is equal exactly for rows with equal (source_file, v)
    pairs = {}
    for row in got_df.select("seq").collect():
        pairs[row.seq] = pairs.get(row.seq, 0) + 1
    distinct_sources = len({w[-1] for w in want})
    assert len(pairs) == distinct_sources


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_encode_round_trip(spark, folder):
    df = brute.read(os.path.join(_dir(folder), "quotes.parquet"))
    by_seq = {}
    for r in df.itertuples():
        by_seq[r.seq] = r
    for row in jobs.json_encode(spark, _dir(folder)).collect():
        msg = json.loads(row.message)
        src = by_seq[row.seq]
        assert set(msg) == {"c", "d", "dp", "h", "l", "o", "pc", "t", "symbol", "fetched_at"}
        for key, col in zip(brute.PRICE_KEYS, brute.PRICE_COLS):
            value = getattr(src, col)
            if value is None or value != value:
                assert msg[key] is None
            else:
                assert msg[key] == value
        for key, col in (("t", "market_timestamp"), ("fetched_at", "fetched_at")):
            value = getattr(src, col)
            assert msg[key] == (None if value is None or value != value else math.floor(value.timestamp()))
        assert msg["symbol"] == src.symbol
