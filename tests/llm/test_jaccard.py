"""Near-copy groups against brute force over every pair."""

import random
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from tickerlake.llm import jaccard
from tickerlake.session import checkpoint_root


def brute(rows, words, percent):
    def grams(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        return runs or ({tuple(found)} if found else set())

    sets = [grams(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((d, len(sets[i]), smallest[find(i)]) for i, (d, _) in enumerate(rows))


def edited_texts(seed, groups=12, copies=14):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = ["", None, "  ", "One", "one", "one two", "ONE  two", "ß ẞ K k"]
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 12, 25, 60, 150, 400]))
        for _ in range(rng.randrange(1, copies)):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 15)):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], ["new" + str(rng.random())], [words[at], "x"]])
            texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words,percent,seed", [(3, 90, 1), (5, 80, 2), (2, 80, 3)])
def test_components_match_brute_force(spark, words, percent, seed):
    rows = edited_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = jaccard.ngram_jaccard_components(docs, words, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == brute(rows, words, percent)


def test_large_neighbourhoods_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TASK_TEXTS", 5)
    rows = edited_texts(7, groups=4, copies=30)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard.ngram_jaccard_components(docs, 3, 80).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == brute(rows, 3, 80)


def test_a_passage_that_most_texts_share_brings_none_together(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TASK_NGRAMS", 100)  # so that each cluster has several fragments
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [passage + " " + " ".join(rng.choices([f"w{i}" for i in range(5000)], k=60)) for _ in range(60)]
    rows = list(enumerate([*texts, *(t + " more" for t in texts[:20]), passage]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = jaccard.global_order(docs, 5)
    assert jaccard.clusters(docs, order, 5, 80).count() == 40
    got = jaccard.ngram_jaccard_components(docs, 5, 80).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == brute(rows, 5, 80)


def test_overlaps_of_fragments_sum_to_that_of_the_sets():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 900, 300).astype(np.uint64) << np.uint64(54)) for _ in range(120)]
    counts = np.zeros(1 << jaccard.COUNT_BITS, np.int64)
    for s in sets:
        np.add.at(counts, s >> np.uint64(64 - jaccard.COUNT_BITS), 1)
    order = jaccard.GlobalOrder(counts)
    parts = [order.fragments(s, 3) for s in sets]
    assert all(len(p) > 20 for part in parts for p in part)
    found = sum(jaccard.overlaps([part[i] for part in parts]) for i in range(3))
    assert found.tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_sketches_rule_out_no_link():
    rng = np.random.default_rng(6)
    sets = []
    for size in (1, 2, 9, 10, 63, 66, 500, 530, 4000, 4200):
        base = rng.integers(0, 1 << 63, size).astype(np.uint64)
        sets += [np.unique(np.concatenate([base[lost:], rng.integers(0, 1 << 63, lost).astype(np.uint64)])) for lost in (0, 0, size // 20, size // 8, size)]
    sets += [np.unique(np.concatenate([sets[-5], rng.integers(0, 1 << 63, 300).astype(np.uint64)]))]  # a sketch twice as long
    possible = jaccard.may_link([jaccard.sketch(s) for s in sets], np.array([len(s) for s in sets]), 80)
    links = np.array([[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets])
    assert links.sum() > 100
    assert not (links & ~possible).any()
    assert possible.sum() < 1.5 * links.sum()


def test_texts_that_share_many_short_passages_take_little_room(spark):
    rng = random.Random(8)
    passages = [" ".join(f"p{i}x{j}" for j in range(40)) for i in range(500)]
    texts = [" ".join(rng.sample(passages, 20)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def stored() -> int:
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))

    before = stored()
    assert jaccard.ngram_jaccard_components(docs, 3, 90).where("doc_id <> component_id").count() == 0
    assert stored() - before < sum(map(len, texts)) / 5


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "b"), (1, text, "a"), (1, text, "a"), (2, "other words entirely here now", None), (4, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = jaccard.one_of_each_group(docs).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 4]
    assert jaccard.one_of_each_group(docs.limit(0)).count() == 0
