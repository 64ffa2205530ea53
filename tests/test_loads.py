"""The log of landing loads: interrupted runs, missed runs and several batches."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from tests import brute
from tests.conftest import data_root
from tickerlake.plans import jobs

THREE_MINUTES = 180


def _listing(spark, minutes):
    # Made-up quotes, one good and one broken line an object; several objects share an archive key.
    rows = [(f"to_load/{'deep/' if i % 2 else ''}{i // 2}.json", f'{{"c": {i}.5, "symbol": "AAA"}}\n{{"c":', 40, dt.datetime(2026, 3, 2, 15) + dt.timedelta(minutes=m))
            for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, "object_key string, body string, size_bytes bigint, last_modified timestamp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scheduled_load(spark, folder):
    path = os.path.join(data_root(), folder)
    objects = brute.read(os.path.join(path, "landing_objects.parquet"))
    taken, lines = Counter(), Counter()
    run = {r.object_key: -(-r.last_modified.value // (THREE_MINUTES * 10**9)) * THREE_MINUTES for r in objects.itertuples()}
    taken.update(run[k] for k in objects.object_key if k.startswith("to_load/") and not k.endswith("/"))
    lines.update((run[key], ok) for key, _, _, _, ok in brute.landing_lines(objects))
    got = {int(r.run_at.timestamp()): tuple(r)[1:] for r in jobs.scheduled_load(spark, path).collect()}
    assert got == {at: (n, lines[at, True], lines[at, False]) for at, n in taken.items()}
    assert jobs.scheduled_load(spark, path).count() == len(taken)
