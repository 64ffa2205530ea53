"""Windows cut by day give exactly what one window per symbol gives."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import diff_rows, spark_rows
from tests.conftest import data_root
from tickerlake.operators.aggregates import EVENT_ORDER, INGEST_ORDER
from tickerlake.operators.frames import row_frames
from tickerlake.sources.tables import read_table


def _compute(df, w):
    price = F.col("current_price")
    return df.select(*df.columns, F.lag(price).over(w).alias("before"), F.sum(price).over(w.rowsBetween(-10, 0)).alias("sum"))


def _check(df, order):
    plain = _compute(df, Window.partitionBy("symbol").orderBy(*order))
    assert not diff_rows(spark_rows(row_frames(df, _compute, "symbol", order, 10)), spark_rows(plain))


@pytest.mark.parametrize("order", [EVENT_ORDER, INGEST_ORDER])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_plain_window(spark, folder, order):
    quotes = read_table(spark, os.path.join(data_root(), folder), "quotes")
    _check(quotes.select("seq", "symbol", "market_timestamp", "fetched_at", "current_price"), order)


def test_days_with_few_rows_copies_and_missing_times(spark):
    # Made-up quotes: some days hold fewer rows than the frame, one quote is stored
    # 40 times, and times and symbols are missing.
    day = 86_400
    rows = [(i, s, 10.0 + i % 7, i * day // 3, i * day // 3 + 5) for i in range(60) for s in ("ONE", None)]
    rows += [(100, "ONE", 3.0, 5 * day, 5 * day)] * 40
    rows += [(200 + i, "ONE", 1.0 + i, None, i * day) for i in range(20)] + [(300, "ONE", 2.0, None, None)]
    df = spark.createDataFrame(rows, "seq long, symbol string, current_price double, t long, f long").select(
        "seq", "symbol", "current_price",
        F.timestamp_seconds("t").alias("market_timestamp"), F.timestamp_seconds("f").alias("fetched_at"),
    )
    _check(df, EVENT_ORDER)
    _check(df, INGEST_ORDER)
