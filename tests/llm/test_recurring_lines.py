"""Lines that recur across documents, against a plain version and on odd rows."""

import random
from collections import defaultdict

import pytest

from tickerlake.llm import lines

SPACE = " \t\n\x0b\f\r"


def brute(rows, min_docs, min_chars):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if doc_id is None or len(holders[key(x)]) < min_docs or doc_id == max(holders[key(x)])]
        out.append((doc_id, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(out, key=repr)


def generated(seed, count=150):
    rng = random.Random(seed)
    pool = [f"line {i} " + "É" * rng.randrange(25) for i in range(60)]
    odd = ["", " ", "\t\r", "Exactly twenty chars", "exactly TWENTY chars\r", "\x0b exactly twenty chars "]
    texts = ["\n".join(rng.choices(pool + odd, k=rng.randrange(12))) for _ in range(count)]
    ids = rng.sample(range(-50, 10_000), count - 1) + [1 << 60]
    return [*zip(ids, texts, strict=True), (None, "exactly twenty chars"), (77_777, None), (88_888, "")]


@pytest.mark.parametrize("batches, fan_in", [(1, 2), (4, 2), (7, 3)])
def test_against_plain_version(spark, monkeypatch, batches, fan_in):
    rows = generated(batches)
    monkeypatch.setattr(lines, "HOT_LINES", 100)
    real = lines.recurring_lines
    monkeypatch.setattr(lines, "recurring_lines", lambda found, min_docs: real(found, min_docs, batches, fan_in))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, newest string")
    found = lines.without_recurring_lines(docs, min_docs=3, min_chars=20).collect()
    assert sorted((tuple(r) for r in found), key=repr) == brute(rows, 3, 20)


def test_long_text_repeated_rows_and_empty_table(spark):
    shared = "this line is in every document"
    rows = [(1, f"{shared}\n" * 50_000), (2, shared), (2, shared), (3, f"a\n{shared}\n{shared}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.without_recurring_lines(docs).collect()}
    assert found == {1: ("", 50_001, 50_000), 2: ("", 1, 1), 3: (f"a\n{shared}\n{shared}", 3, 0)}
    assert lines.without_recurring_lines(docs.limit(0)).count() == 0


def test_runs_are_merged_by_level(spark):
    runs = lines.Runs(fan_in=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(i, -i)], "high long, low long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(r.high for r in runs.all().collect()) == [0, 1, 2, 3, 4]
