"""Landing and topic ingest jobs against plain-Python versions; reruns add nothing."""

import json
import os
import tempfile

import pandas as pd
import pytest

from tests import brute
from tests.compare import _norm, diff_rows, spark_rows
from tests.conftest import data_root
from tickerlake.plans import jobs

FOLDERS = ["sf0.01", "odd"]
SILVER_ORDER = ["symbol", "current_price", "day_high", "day_low", "day_open", "prev_close", "change_amount",
                "change_percent", "market_timestamp", "fetched_at"]
BRONZE_ORDER = brute.PRICE_COLS + ["market_timestamp", "symbol", "fetched_at"]


def _dir(folder):
    return os.path.join(data_root(), folder)


def _canon(text):
    return json.dumps(json.loads(text), sort_keys=True)


def _landing_want(folder):
    objects = brute.read(os.path.join(_dir(folder), "landing_objects.parquet"))
    return list(brute.landing_lines(objects))


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_landing_to_raw(spark, folder):
    archive_keys = {r.object_key: r.archive_key for r in jobs.symbol_from_path(spark, _dir(folder)).collect()}
    want = [(k, i, _canon(line), archive_keys[k]) for k, i, line, _p, ok in _landing_want(folder) if ok]
    got_df = jobs.load_landing_to_raw(spark, _dir(folder))
    got = [(r.source_file, r.line, _canon(r.v), r.archive_key) for r in got_df.collect()]
    assert not diff_rows(got, want)
    # A rerun over the same landing area adds no rows.
    again = jobs.load_landing_to_raw(spark, _dir(folder))
    assert again.count() == len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_ingest(spark, folder):
    want = []
    for k, i, line, parsed, ok in _landing_want(folder):
        if not ok:
            continue
        typed = brute.type_message(parsed if isinstance(parsed, dict) else None)
        s = brute.silver_values(typed)
        if s is not None:
            want.append((k, i) + tuple(_norm(s[c]) for c in SILVER_ORDER))
    got = spark_rows(jobs.stream_ingest(spark, _dir(folder)))
    assert not diff_rows(got, want)


def test_empty_landing_area_adds_nothing(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame = pd.DataFrame({"object_key": pd.Series([], dtype="str"), "body": pd.Series([], dtype="str"),
                          "size_bytes": pd.Series([], dtype="int64"),
                          "last_modified": pd.Series([], dtype="datetime64[us, UTC]")})
    frame.to_parquet(os.path.join(empty, "landing_objects.parquet"))
    assert jobs.load_landing_to_raw(spark, empty).count() == 0
    assert jobs.load_landing_to_raw(spark, empty).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_topic_to_silver(spark, folder):
    records = brute.read(os.path.join(_dir(folder), "topic_records.parquet"))
    want = []
    for r in records.itertuples():
        s = brute.silver_values(brute.type_message(brute.strict_object(brute.utf8(r.value))))
        if s is not None:
            want.append((r.partition, r.offset) + tuple(_norm(s[c]) for c in BRONZE_ORDER))
    got = spark_rows(jobs.stream_topic_to_silver(spark, _dir(folder)))
    assert not diff_rows(got, want)


def _split_table(folder: str, name: str, parts: int, first: int, sort_by: str):
    table = pd.read_parquet(os.path.join(_dir(folder), f"{name}.parquet")).sort_values(sort_by, kind="mergesort")
    size = -(-len(table) // parts)
    chunks = [table.iloc[i * size : (i + 1) * size] for i in range(parts)]
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(os.path.join(target, f"{name}.parquet"))
    for i in range(first):
        chunks[i].to_parquet(os.path.join(target, f"{name}.parquet", f"part-{i}.parquet"), index=False)
    return target, chunks


def test_topic_landing_does_not_depend_on_batches_or_restarts(spark):
    target, chunks = _split_table("odd", "topic_records", 3, 1, "timestamp")
    jobs.consume_to_landing(spark, target)
    for i in (1, 2):
        chunks[i].to_parquet(os.path.join(target, "topic_records.parquet", f"part-{i}.parquet"), index=False)
    got = [(r.partition, r.offset, r.symbol, _canon(r.payload)) for r in jobs.consume_to_landing(spark, target).collect()]
    again = jobs.consume_to_landing(spark, target).count()
    records = brute.read(os.path.join(_dir("odd"), "topic_records.parquet"))
    want = []
    for r in records.itertuples():
        obj = brute.strict_object(brute.utf8(r.value))
        if obj is not None:
            symbol = obj.get("symbol") if isinstance(obj.get("symbol"), str) else None
            want.append((r.partition, r.offset, symbol, json.dumps(obj, sort_keys=True)))
    assert not diff_rows(got, want)
    assert again == len(want)


def test_landing_ingest_across_triggers(spark):
    target, chunks = _split_table("odd", "landing_objects", 2, 1, "last_modified")
    jobs.stream_ingest(spark, target)
    chunks[1].to_parquet(os.path.join(target, "landing_objects.parquet", "part-1.parquet"), index=False)
    got = spark_rows(jobs.stream_ingest(spark, target))
    want = []
    for k, i, line, parsed, ok in _landing_want("odd"):
        s = brute.silver_values(brute.type_message(parsed if isinstance(parsed, dict) else None)) if ok else None
        if s is not None:
            want.append((k, i) + tuple(_norm(s[c]) for c in SILVER_ORDER))
    assert not diff_rows(got, want)


@pytest.mark.parametrize("job,name", [(jobs.consume_to_landing, "topic_records"), (jobs.load_landing_to_raw, "landing_objects")])
def test_a_folder_of_parts_gives_the_rows_of_one_file(spark, job, name):
    target, _ = _split_table("sf0.001", name, 3, 3, "timestamp" if name == "topic_records" else "last_modified")
    assert not diff_rows(spark_rows(job(spark, target)), spark_rows(job(spark, _dir("sf0.001"))))


def test_a_grown_listing_loads_only_its_new_objects(spark):
    objects = pd.read_parquet(os.path.join(_dir("sf0.001"), "landing_objects.parquet"))
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in (len(objects) // 2, len(objects)):
        objects.iloc[:rows].to_parquet(os.path.join(target, "landing_objects.parquet"), index=False)
        got = jobs.load_landing_to_raw(spark, target)
    assert not diff_rows(spark_rows(got), spark_rows(jobs.load_landing_to_raw(spark, _dir("sf0.001"))))
    assert spark.read.parquet(os.path.join(jobs.job_root(spark, "load_landing_to_raw", target), "to_load")).isEmpty()
