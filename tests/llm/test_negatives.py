"""Hard negatives against every inner product."""

import math

import numpy as np
import pytest

from tickerlake.llm import negatives


def brute(ids, labels, points, anchors):
    out = []
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        scores = points @ points[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at]
        for p in [i for i in order if labels[i] == labels[at]][:5]:
            fits = [i for i in order if labels[i] != labels[at] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(int(a), int(ids[p]), r, int(ids[i]), int(scores[p]), int(scores[i])) for r, i in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_vectors, block_anchors", [(20_000, 2_000), (60, 7)])
def test_against_every_product(spark, monkeypatch, block_vectors, block_anchors):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", block_vectors)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block_anchors)
    monkeypatch.setattr(negatives, "SAMPLE", 200)
    monkeypatch.setattr(negatives, "LEAF", 16)
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 4, 900)
    points = np.floor(20 * rng.normal(size=(4, 12))[labels] + 15 * rng.normal(size=(900, 12))).astype(int)
    points[100:160] = points[100]  # repeated vectors, so that scores tie
    points[200:210] = 0
    rows = [(i, int(label), p.tolist()) for i, (label, p) in enumerate(zip(labels, points, strict=True))]
    odd = [(5000, None, [1] * 12), (5001, 1, None), (5002, 1, [None] * 12), (None, 1, [1] * 12)]
    doubled = [(i, label, None if p is None else [None if x is None else float(x) for x in p], 0) for i, label, p in rows + odd + rows[:50]]
    doubled.append((5003, 1, [math.nan] * 12, 0))
    vectors = spark.createDataFrame(doubled, "vec_id long, label int, point array<double>, node long")
    found = negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    expected = brute(np.arange(900), labels, points, range(0, 900, 10))
    assert len(expected) > 300
    assert sorted(tuple(r) for r in found) == expected


def test_few_rows_and_empty_table(spark):
    rows = [(0, 1, [10.0]), (1, 1, [10.0, 0.0]), (2, 2, [9.0]), (3, 2, [99.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, point array<double>")
    found = negatives.hard_negatives(vectors, vectors.where("vec_id = 0")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 100, 90)]
    assert negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_nodes_cover_their_rows():
    points = np.random.default_rng(1).normal(size=(3_000, 5))
    tree = negatives.CoverTree(points)
    assert sorted(tree.order) == list(range(3_000))
    for node, (a, b) in enumerate(tree.span):
        assert np.linalg.norm(points[tree.order[a:b]] - tree.centres[node], axis=1).max() <= tree.radius[node] + 1e-12
        assert all(a <= tree.span[c][0] and tree.span[c][1] <= b for c in tree.children[node])


def test_each_table_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [(i, i % 2, [float(i), 1.0]) for i in range(40)]
    schema = "vec_id long, label int, point array<double>"
    vectors = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    assert negatives.hard_negatives(vectors, vectors.where("vec_id < 5")).count() > 0
    assert seen.value == 2 * len(rows)


def test_search_keeps_the_smallest_rows_among_ties():
    points = np.random.default_rng(2).normal(size=(2_000, 3))
    tree, scores = negatives.CoverTree(points), np.floor(points @ [3.0, 0, 0])
    leaves = np.array([node for node, children in enumerate(tree.children) if not children])
    # The second window has room for two rows only, the third for none.
    fits = np.stack([scores < 5, np.isin(np.arange(2_000), [7, 1_900]), scores > 1e9])
    found, best = tree.search(leaves, np.full((3, len(leaves)), 1e9), 4, lambda windows, held: np.where(fits[windows][:, held], scores[held], -np.inf))
    for window, which in enumerate(fits):
        rows = [i for i in np.lexsort((np.arange(2_000), -scores)) if which[i]][:4]
        assert found[window].tolist() == rows + [-1] * (4 - len(rows))
        assert best[window, : len(rows)].tolist() == scores[rows].tolist()
