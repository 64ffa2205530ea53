"""Row-frame windows per symbol (lag, rolling means) that no symbol's size can hold up.

A window partitioned by symbol sends all of a symbol's rows to one task. Here
the window is partitioned by symbol and day instead, so the work of a long
history spreads over its days. Each day first receives the last rows of the
days before it, as many as the frame reaches back, which makes the result
equal to that of the plain window.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlake.functions.time import utc_date


def row_frames(
    df: DataFrame,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    key: str,
    order: tuple[str, ...],
    lookback: int,
) -> DataFrame:
    """Apply ``compute(df, window)`` with ``window`` ordered by ``order`` per ``key``.

    ``compute`` may only use row frames reaching at most ``lookback`` rows
    back (``lag`` counts as one). The first two columns of ``order`` are
    times: rows are cut by the UTC day of the first, and rows without it,
    which sort before all others, by the day of the second.
    """
    first, second = order[:2]
    day = F.struct(
        utc_date(first).alias("day"),
        F.when(F.col(first).isNull(), utc_date(second)).alias("untimed_day"),
    )
    daily = df.withColumn("_day", day)

    newest_first = Window.partitionBy(key, "_day").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    tails = daily.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= lookback)
    # A day needs a row of an earlier day if one of its own is among the next ``lookback`` tail rows.
    following = Window.partitionBy(key).orderBy(*order, F.col("_back").desc()).rowsBetween(1, lookback)
    carried = (
        tails.withColumn("_days", F.collect_set("_day").over(following))
        .withColumn("_for_day", F.explode("_days"))
        .where(F.col("_for_day") != F.col("_day"))
        .select(*df.columns, F.col("_for_day").alias("_day"), F.lit(True).alias("_carried"))
    )
    rows = daily.withColumn("_carried", F.lit(False)).unionByName(carried)
    out = compute(rows, Window.partitionBy(key, "_day").orderBy(*order))
    return out.where(~F.col("_carried")).drop("_day", "_carried")
