"""Licence notices by name, and texts with very many of them."""

import time

import pytest
from pyspark.sql import functions as F

from tickerlake.llm import licenses

GPL = "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
NOTICES = {
    "GPL-2.0-or-later": "This program is free software; " + GPL.format("General Public", "2"),
    "GPL-3.0-or-later": "This program is free software: " + GPL.format("General Public", "3"),
    "LGPL-2.1-or-later": "This library is free software; " + GPL.format("Lesser General Public", "2.1"),
    "LGPL-3.0-or-later": "This program is free software: " + GPL.format("Lesser General Public", "3"),
    "AGPL-3.0-or-later": "This program is free software: " + GPL.format("Affero General Public", "3"),
    "BSD-3-Clause": licenses._BSD + "\n" + licenses._BSD_NAMES,
    "BSD-2-Clause": licenses._BSD,
    "MIT": "// SPDX-License-Identifier: MIT",
    "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
}


def test_notices_name_the_right_licence(spark):
    rows = [(name, f"Some words first.\n\n{text}\n\nAnd code behind.") for name, text in NOTICES.items()]
    found = licenses.license_findings(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((n, n) for n in NOTICES)


@pytest.mark.parametrize("notice", ["Licensed under the MIT License. ", "the license under which this license is licensed "])
def test_repeated_notices_take_seconds(spark, notice):
    text = notice * (30_000 // len(notice))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    found = licenses.license_findings(docs).collect()
    assert time.monotonic() - start < 30
    assert [(r.license, r.score) for r in found] == ([("MIT", 1.0)] if "MIT" in notice else [])


def test_the_best_score_counts_wherever_it_stands(spark):
    text = "Licensed under the MIT License. " * 20
    found = licenses.license_findings(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert [tuple(r) for r in found.select("license", F.round("score", 3)).collect()] == [("MIT", 1.0)]
