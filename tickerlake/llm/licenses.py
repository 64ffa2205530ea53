"""Finding licence texts and notices in documents, in Spark expressions alone.

Lines, paragraphs, whole texts, and runs of words around telling ones are
reduced to lower-case words and compared to templates by the Dice coefficient of their word pairs: twice the number of
shared pairs over the sum of both numbers. A template is compared only where
the sizes allow the least coefficient asked for.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A licence's SPDX identifier and a text that states it."""

    license: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_GNU = """This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} License as published
by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."""

#: Licences that one line with their SPDX identifier names.
SPDX = ("0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "CC-BY-4.0",
        "CC-BY-SA-4.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only",
        "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib")

#: Public licence texts and the notices by which texts name their licence.
TEMPLATES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Template("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
    "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
    language governing permissions and limitations under the License."""),
    Template("MIT", "Released under the MIT License."),
    Template("MIT", "Licensed under the MIT License."),
    Template("MIT", _MIT),
    Template("MIT", f"{_MIT} {_AS_IS}"),
    Template("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    Template("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    Template("GPL-3.0-or-later", _GNU.format("program", "General Public", "3")),
    Template("GPL-2.0-or-later", _GNU.format("program", "General Public", "2")),
    Template("AGPL-3.0-or-later", _GNU.format("program", "Affero General Public", "3")),
    Template("LGPL-3.0-or-later", _GNU.format("library", "Lesser General Public", "3")),
    Template("LGPL-3.0-or-later", _GNU.format("program", "Lesser General Public", "3")),
    Template("LGPL-2.1-or-later", _GNU.format("library", "Lesser General Public", "2.1")),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_NAMES}"),  # before the shorter text that it contains, as ties go to the earlier one
    Template("BSD-2-Clause", _BSD),
    Template("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    Template("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    Template("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    Template("CC-BY-4.0", "Licensed under CC BY 4.0."),
    Template("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    Template("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    Template("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    Template("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    *(Template(name, f"SPDX-License-Identifier: {name}") for name in SPDX),
)
#: Matches on either side, by where they begin, that a match within a longer text is compared with.
NEIGHBOURS = 40


def word_pairs(text: str) -> list[str]:
    """Distinct pairs of neighbouring words, lower-cased, without punctuation."""
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def telling_words(templates: list[list[str]], least: float) -> list[str]:
    """Words of which a passage holds at least one if it resembles a template by ``least`` or more.

    Such a passage shares at least ``least / (2 - least)`` of the template's
    pairs, so words that stand in more than the rest of them can't all be
    missing. Long words are taken first, being rare in other texts.
    """
    chosen: list[str] = []
    for pairs in sorted(templates, key=len):
        spare = len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9)
        left = [set(p.split()) for p in pairs]
        left = [p for p in left if not p & set(chosen)]
        while left and len(pairs) - len(left) <= spare:
            word = max(set().union(*left), key=lambda w: (len(w) > 5, sum(w in p for p in left), len(w), w))
            chosen.append(word)
            left = [p for p in left if word not in p]
    return chosen


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _pairs(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b)))


def license_findings(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licences stated in the texts of ``docs`` (``doc_id``, ``text``).

    Returns a row for each document and licence found: ``doc_id``,
    ``license``, ``score`` (the best coefficient, ``least`` or more) and
    ``passages``, how many lines, paragraphs or texts state it, or, where none
    does, how many notices within longer ones. A passage
    counts for the template that it resembles most; ties go to the earlier
    template. Null and empty texts give no rows, and repeated rows add their
    passages. Other columns are ignored.
    """
    known = [(t.license, word_pairs(t.text)) for t in templates]
    # 2 * min(a, b) / (a + b) >= least bounds the size of a passage by that of the template.
    bounds = [(len(p) * least / (2 - least), len(p) * (2 - least) / least) for _, p in known]

    telling = telling_words([pairs for _, pairs in known], least)

    def may_match(text: Column) -> Column:
        return _let(text, lambda t: reduce(or_, [t.contains(word) for word in telling]))

    def best_match(pairs: Column) -> Column:
        size = F.size(pairs)
        scores = [
            F.when((size >= low) & (size <= high), 2 * F.size(F.array_intersect(pairs, F.array(*map(F.lit, template)))) / (size + len(template))).otherwise(0.0)
            for (_, template), (low, high) in zip(known, bounds, strict=True)
        ]
        return F.greatest(*[F.struct(s.alias("score"), F.lit(-i).alias("at"), F.lit(known[i][0]).alias("license")) for i, s in enumerate(scores)])

    def passages(plain: Column) -> Column:
        lines = F.split(plain, "\n")
        return F.array_distinct(F.when(F.size(lines) > 1, F.concat(lines, F.split(plain, "\n *\n"), F.array(plain))).otherwise(lines))

    def match(passage: Column) -> Column:
        words = F.array_remove(F.split(F.replace(passage, F.lit("\n"), F.lit(" ")), " "), "")
        # A passage has at least as many distinct pairs as distinct words, less one.
        return F.when(may_match(passage), _let(words, lambda w: F.when((F.size(w) > least_pairs) & (F.size(F.array_distinct(w)) <= most_pairs + 1), _let(_pairs(w), best_match))))

    # Where a template would begin, and how many words it would have, by a telling word found in a text.
    anchors: dict[str, set[tuple[int, int]]] = {}
    for template in templates:
        words = re.sub("[^a-z0-9]+", " ", template.text.lower()).split()
        for word in set(words).intersection(telling):
            anchors.setdefault(word, set()).add((words.index(word), len(words)))

    def runs(words: Column) -> Column:
        """Matches of runs of words as long as a template, without those that overlap a better one."""
        def around(at: Column) -> Column:
            found = F.array().cast("array<bigint>")  # where a run starts, and its number of words in the last 16 bits
            for word, places in anchors.items():
                run = F.array(*[F.shiftleft(F.greatest(at - offset, F.lit(0)).cast("long"), 16) + size for offset, size in sorted(places)])
                found = F.when(F.get(words, at) == word, run).otherwise(found)
            return found

        places = F.filter(F.sequence(F.lit(0), F.size(words)), lambda at: F.get(words, at).isin(list(anchors)))
        each = F.array_distinct(F.flatten(F.transform(places, around)))
        start, size = lambda r: F.shiftright(r, 16).cast("int"), lambda r: r.bitwiseAND(F.lit(65_535)).cast("int")
        scored = F.transform(each, lambda r: F.struct(_let(_pairs(F.slice(words, start(r) + 1, size(r))), best_match).alias("best"), (-start(r)).alias("before"), (-size(r)).alias("short")))
        better = lambda a, b: (F.struct(a.best, a.before, a.short) > F.struct(b.best, b.before, b.short)) & (a.start < b.start - b.short) & (b.start < a.start - a.short)
        near = lambda s, i: F.slice(s, F.greatest(i + 1 - NEIGHBOURS, F.lit(1)), F.lit(2 * NEIGHBOURS + 1))
        in_order = F.sort_array(F.transform(F.filter(scored, lambda r: r.best.score >= least), lambda r: F.struct((-r.before).alias("start"), r.best.alias("best"), r.before.alias("before"), r.short.alias("short"))))
        return _let(in_order, lambda s: F.transform(F.filter(s, lambda r, i: ~F.exists(near(s, i), lambda o: better(o, r))), lambda r: r.best))

    def with_runs(text: Column, found: Column) -> Column:
        words = F.array_remove(F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "), "")
        mark = lambda matches, inner: F.transform(matches, lambda m: F.struct(m.license.alias("license"), m.score.alias("score"), F.lit(inner).alias("inner")))
        return F.concat(mark(found, False), mark(_let(words, runs), True))

    # One expression from text to findings, with each step bound to a name: apart, filters would repeat the steps below them.
    least_pairs, most_pairs = min(low for low, _ in bounds), max(high for _, high in bounds)
    plain = F.regexp_replace(F.lower(F.regexp_replace(F.col("text").cast("string"), "\r\n?", "\n")), "[^a-z0-9\n]+", " ")
    matches = _let(plain, lambda t: _let(F.filter(F.transform(passages(t), match), lambda m: m.score >= least), lambda found: with_runs(t, found)))
    worded = docs.where(may_match(F.lower(F.col("text").cast("string"))))
    found = worded.select("doc_id", F.explode(matches).alias("best"))
    return found.groupBy("doc_id", F.col("best.license").alias("license")).agg(
        F.max("best.score").alias("score"), F.coalesce(F.expr("nullif(count_if(NOT best.inner), 0)"), F.count("*")).alias("passages"))
