"""The secret scan: long texts, and the patterns against plain loops. All credentials are made up for the tests."""

import random
import time

from tickerlake.llm import mixing, quality, secrets


def scan(text):
    known = secrets.pattern_spans(text)
    return sorted(known + secrets.NoveltyMeter().spans(text, known))


def test_time_grows_with_the_text_alone():
    for unit in ("the token of it ", "a.", "token-a.", "password=", "auth: x1.", "secret=abcdefgh12345678 "):
        start = time.process_time()
        scan(unit * (1_000_000 // len(unit)))
        assert time.process_time() - start < 20, unit


def test_random_strings_behind_telling_words_are_found_anywhere_in_a_long_text():
    rng = random.Random(3)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    filler = "nothing of note happens on this line\n" * 5_000
    text = f"{filler}Authorization: Bearer {key}\n{filler}credential {key[::-1]}, and the token some.module.name2.value"
    assert [text[s.start : s.end] for s in scan(text)] == [key, key[::-1]]


def plain_spans(text):
    """The three patterns, one character at a time."""
    value = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
    out, at = [], 0

    def run(start, allowed):
        end = start
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    while at < len(text):
        end = None
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(word)].lower() == word and text[at : at + len(word)].isascii():
                p = at + len(word)
                p += text[p : p + 1] in ("'", '"')
                p = run(p, " ")
                if text[p : p + 1] in (":", "="):
                    p = run(p + 1, " ")
                    p += text[p : p + 1] in ("'", '"') and text[p : p + 1] != ""
                    if run(p, value) > p:
                        end = run(p, value)
                        if end - p >= 8:
                            out.append((at, 0, end))
                        break
        at = end or at + 1
    for kind, first, allowed, least in ((1, "AKIA", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 16), (2, "", set("0123456789abcdef"), 32)):
        at = 0
        while at < len(text):
            end = run(at + len(first), allowed) if text.startswith(first, at) else at
            if end > at + len(first):
                if end - at >= least:
                    out.append((at, kind, end))
                at = end
            else:
                at += 1
    return sorted(out)


def test_patterns_match_a_plain_scan():
    rng = random.Random(8)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", '"', "'", "abc12345", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "\n", "x.y="]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert [tuple(s) for s in secrets.pattern_spans(text)] == plain_spans(text), text


def test_redaction_and_the_stages_around_it_keep_columns_with_names_of_their_own(spark):
    rows = [(i, f"w{i} password=abcdefgh{i:08d}", "a", 7, 9, 0.5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, place int, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert quality.scored(docs, labels, name="_quality").select("score").distinct().collect() == [(0.5,)]
    mixed = mixing.mixed(secrets.redacted(docs), [1], 100)
    assert mixed.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.copies, r.place) for r in mixed.collect()) == [(i, f"w{i} [secret]", 7, 9) for i in range(40)]
