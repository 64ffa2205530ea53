"""Word collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from tickerlake.llm import phrases


def brute(rows, longest, min_count, keep):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    rows = []
    for (lang, *words), a in found.items():
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        longer = [n for (other, *w), n in found.items() if other == lang and len(w) > len(words)
                  and any(w[i : i + len(words)] == words for i in range(len(w)))]
        if not any(100 * n >= 50 * a for n in longer):
            rows.append((lang, -score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]], totals[lang]))
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= keep:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize("seed, longest, sample_one_in", [(1, 3, 4), (2, 3, 50), (3, 4, 8), (4, 2, 1)])
def test_against_plain_count(spark, seed, longest, sample_one_in):
    rng = random.Random(seed)
    vocabulary = [f"{c}{i}" for i in range(8) for c in "aéZ"]
    texts = []
    for _ in range(300):
        words = rng.choices(vocabulary, weights=range(1, 25), k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            words += ["New", "york", "city"] if rng.random() < 0.7 else ["new", "YORK"]
        texts.append("".join(w + rng.choice([" ", "  ", "\t", " ", ". ", "\n", ","]) for w in words))
    rows = [(rng.choice(["en", "en", "de", None, "und"]), t) for t in texts] + [("fr", None), ("fr", ""), ("en", " .\n"), ("en", texts[0]), ("en", texts[0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long")
    found = phrases.collocations(docs, longest, min_count=6, keep=25, sample_one_in=sample_one_in).collect()
    assert sorted(tuple(r) for r in found) == sorted(brute(rows, longest, 6, 25))


def test_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([("en", "tick tock " * 400_000)], "lang string, text string")
    found = [tuple(r) for r in phrases.collocations(docs, longest=2).collect()]
    assert found == [("en", 1, "tick tock", 400_000, 400_000, 400_000, 800_000, 1_000_000),
                     ("en", 2, "tock tick", 399_999, 400_000, 400_000, 800_000, 999_995)]
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("proposed_words", [["tick", "tock"], ["tick"], []])
def test_passes_count_only_what_was_not_proposed(spark, proposed_words):
    texts = spark.createDataFrame([("en", "tick tock tick tock boom")], "lang string, text string")

    def codes(text):
        return {r.code for r in phrases.phrase_codes(spark.createDataFrame([("en", text)], "lang string, text string"), 3).collect()}

    words = [c for word in proposed_words for c in codes(word)]
    proposed = phrases.bitmap_of(spark.createDataFrame([(c,) for c in words], "code long"))
    counted = {r.code for r in phrases.phrase_codes(texts, 3, proposed).collect()}
    assert not counted & set(words)
    assert counted >= codes("boom")
    # If all of these are frequent, a second pass counts all the rest, whatever its length.
    known = {*words, *counted}
    later = {r.code for r in phrases.phrase_codes(texts, 3, phrases.bitmap_of(spark.createDataFrame([(c,) for c in known], "code long")), proposed).collect()}
    assert not later & known
    assert later | known == codes("tick tock tick tock boom")
