"""What SQL clients read from the published relations."""

import os

from tests.compare import diff_rows, spark_rows
from tests.conftest import data_root
from tickerlake.plans import jobs


def test_published_relations_have_the_columns_and_rows_of_their_jobs(spark):
    folder = os.path.join(data_root(), "sf0.001")
    jobs.publish_layers(spark, folder)
    expected = {
        "bronze": spark.read.parquet(os.path.join(folder, "quotes.parquet")),
        "silver": jobs.silver_quotes(spark, folder),
        "last_quotes": jobs.last_quotes(spark, folder),
        "candlestick_10min": jobs.candlestick_10min(spark, folder),
        "heatmap_change_10min": jobs.heatmap_change_10min(spark, folder),
        "avg_volatility_10min": jobs.avg_volatility_10min(spark, folder),
        "rsi_index": jobs.rsi_index(spark, folder),
    }
    for name, frame in expected.items():
        published = spark.table(f"tickerlake.{name}")
        assert published.columns == frame.columns, name
        assert not diff_rows(spark_rows(published), spark_rows(frame)), name
