"""Licence notices against Dice coefficients computed in Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerflow.llm.licenses import TEMPLATES, admissible_sizes, find_notices, license_texts

# Made-up lines around real licence wordings.
LINES = [
    "Released under the MIT Licence",
    "released under the  MIT license!",
    "This work is licensed under the GNU General Public License, version 3.",
    "This work is licensed under the GNU General Public License, version 2.",
    "We are licensed under nothing at all",
    "Licensed",
    "",
]


def _pairs(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


def _expected(text):
    found = []
    for i, line in enumerate(text.split("\n")):
        own = _pairs(line)
        scores = [
            (-2 * len(own & _pairs(t)) / (len(own) + len(_pairs(t))), name) for name, t in TEMPLATES if own
        ]
        if scores and -min(scores)[0] >= 0.8:
            found.append((i, min(scores)[1], round(-min(scores)[0], 9)))
    return found


def test_notices_match_plain_comparison(spark):
    docs = [(1, "\n".join(LINES)), (2, None), (3, ""), (4, "Licensed under CC BY-NC 4.0.")]
    templates = spark.createDataFrame(TEMPLATES, "license string, template string")
    got = find_notices(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()
    found = sorted((r["doc_id"], r["line"], r["license"], round(r["likeness"], 9)) for r in got)
    assert found == [(d, *e) for d, t in docs for e in _expected(t or "")]
    assert len(found) == 5


def test_admissible_sizes_lose_nothing(spark):
    for row in spark.range(1, 30).select("id", admissible_sizes(F.col("id"), 0.8).alias("sizes")).collect():
        assert row["sizes"] == [b for b in range(1, 60) if 2 * min(row["id"], b) / (row["id"] + b) >= 0.8]


def test_notices_are_found_across_line_breaks_and_inside_paragraphs(spark):
    texts = dict(license_texts())
    # Made-up documents around real licence wordings.
    docs = [
        (1, "Some code.\n\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\nint x;"),
        (2, "We wrote this tool last year. Released under the MIT License. Have fun with it."),
        (3, "Copyright Jane Doe\n" + " ".join(texts["MIT"].split()) + "\nThe end."),
        (4, "Read me first.\n" + texts["AGPL-3.0"]),
        (5, texts["BSD-2-Clause"] + "\nAnd now for something else.\n" + texts["BSD-3-Clause"]),
        (6, "The software was released last year and the license is not known."),
    ]
    templates = spark.createDataFrame(TEMPLATES + license_texts(), "license string, template string")
    got = find_notices(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()
    found = sorted((r["doc_id"], r["line"], r["license"], round(r["likeness"], 9)) for r in got)
    second = texts["BSD-2-Clause"].count("\n") + 2
    assert found == [
        (1, 2, "BSD-3-Clause", 1.0), (2, 0, "MIT", 1.0), (3, 1, "MIT", 1.0), (4, 1, "AGPL-3.0", 1.0),
        (5, 0, "BSD-2-Clause", 1.0), (5, second, "BSD-3-Clause", 1.0),
    ]
    notices = {r["doc_id"]: r["notice"] for r in got}
    assert notices[1] == "\n".join(docs[0][1].split("\n")[2:4])
