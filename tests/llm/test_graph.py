"""Connected components against a plain union of sets."""

import random

import pytest

from tickerlake.llm import graph


@pytest.mark.parametrize("task_edges", [40, 1_000_000])
def test_components(spark, monkeypatch, task_edges):
    monkeypatch.setattr(graph, "TASK_EDGES", task_edges)
    rng = random.Random(4)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(70)] + [(i, i + 1) for i in range(1000, 1040)] + [(7, 7)]
    group = {n: {n} for e in edges for n in e}
    for a, b in edges:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    expected = {(n, min(g)) for n, g in group.items() if n != min(g)}
    found = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_edges(spark):
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0
