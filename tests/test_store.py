"""Writing tables in many folders."""

import tempfile
from collections import Counter
from pathlib import Path

from tickerlake.plans import store


def test_many_small_folders_are_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(store, "TASK_FOLDERS", 10)
    monkeypatch.setattr(store, "TASK_ROWS", 100)
    rows = [(f"S{i}", f"line {i}") for i in range(60)] + [("LARGE", f"line {i:03}") for i in range(900)] + [(None, "no symbol")]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store.write_text_folders(spark.createDataFrame(rows, "symbol string, payload string").coalesce(1), root, "out", "payload", "symbol")
    files = [(f.parent.name, f.name.split("-")[1], f.read_text().splitlines()) for f in Path(root).rglob("*.txt") if f.stat().st_size]
    names = {None: "__HIVE_DEFAULT_PARTITION__"}
    assert Counter((folder, line) for folder, _, lines in files for line in lines) == Counter((f"symbol={names.get(s, s)}", line) for s, line in rows)
    assert len({task for _, task, _ in files}) > 5
    assert len(files) < 62 + 20
    assert max(len(lines) for _, _, lines in files) < 400
