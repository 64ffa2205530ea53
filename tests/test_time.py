"""Time expressions: UTC-aligned buckets whatever the session zone, and local wall clocks."""

import datetime as dt

from pyspark.sql import functions as F

from tickerlake.functions import time as TM


def _one(spark, ts: dt.datetime, *cols):
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    return df.select(*cols).first()


def test_wall_clock_follows_daylight_saving(spark):
    winter = dt.datetime(2026, 3, 6, 15, 0, tzinfo=dt.timezone.utc)
    summer = dt.datetime(2026, 3, 9, 15, 0, tzinfo=dt.timezone.utc)
    assert _one(spark, winter, TM.wall_clock("ts", "America/New_York").alias("x")).x == dt.datetime(2026, 3, 6, 10, 0)
    assert _one(spark, summer, TM.wall_clock("ts", "America/New_York").alias("x")).x == dt.datetime(2026, 3, 9, 11, 0)
    assert _one(spark, winter, TM.wall_clock("ts").alias("x")).x == dt.datetime(2026, 3, 6, 15, 0)


def test_buckets_stay_on_utc_hours_in_any_session_zone(spark):
    ts = dt.datetime(2026, 3, 6, 15, 39, 59, 999999, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = _one(
            spark, ts,
            F.unix_seconds(TM.bucket_start("ts")).alias("b"),
            TM.minute_bucket("ts").alias("m"),
            F.unix_seconds(TM.truncate_hour("ts")).alias("h"),
            TM.utc_date("ts").alias("d"),
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2026, 3, 6, 15, 0, tzinfo=dt.timezone.utc).timestamp())
    assert (row.b, row.m, row.h, row.d) == (base + 30 * 60, 3, base, dt.date(2026, 3, 6))


def test_epoch_rounds_down_and_shift_is_exact(spark):
    ts = dt.datetime(2026, 3, 6, 15, 0, 0, 900000, tzinfo=dt.timezone.utc)
    row = _one(spark, ts, TM.epoch_seconds("ts").alias("e"), F.unix_micros(TM.shift_minutes("ts", -10)).alias("s"))
    assert row.e == int(dt.datetime(2026, 3, 6, 15, 0, tzinfo=dt.timezone.utc).timestamp())
    assert row.s == int(ts.timestamp() * 1_000_000) - 600_000_000
