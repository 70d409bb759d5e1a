"""Ranked search against scoring every document in Python."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import search as index
from ledgerflow.llm.search import search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _slowly(docs, queries):
    held = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if _terms(text)]
    total, holders = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    rows = []
    for item_id, text in queries:
        scores = []
        for doc_id, times in held:
            m = 25 + 75 * sum(times.values()) * len(held) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * times[t] // (1000 * times[t] + 8 * m)) for t in _terms(text))
            scores.append((-score, doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:10]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(rows)


def test_terms():
    text = "Don't  E-mail É漢字x_2 `a`[b]{c}~\x7f\x85 \u2003End\x00Z9:;@"
    assert [t.decode() for t in terms_of(text)] == _terms(text)


@pytest.mark.parametrize("at_once", [512, 7])
def test_equals_scoring_every_document(spark, monkeypatch, at_once):
    monkeypatch.setattr(index, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(index, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(2)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 3000}"
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 40, 300])))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "!?"), (303, "rare " * 70000), (304, "W1 w1"), (304, "w1, w1"), (305, docs[7][1])]
    queries = [(f"q{i}", " ".join(word() for _ in range(12))) for i in range(18)]
    queries += [("none", None), ("new", "unheard"), ("twice", "rare w1 w1"), ("twice", "w1 w2")]
    rng.shuffle(docs)
    got = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string"))
    assert sorted(tuple(r) for r in got.collect()) == _slowly(docs, queries)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert search(none, asked).count() == 0
    assert search(asked.selectExpr("1L AS doc_id", "text"), asked.limit(0)).count() == 0


def test_terms_of_the_index_stay_in_place(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        blocks = spark.createDataFrame([([b"a", b"b"], [2, 1]), ([b"a"], [3])], "terms array<binary>, holders array<bigint>")
        found = index._holders(blocks, spark.createDataFrame([(b"a",)], "term binary"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [(bytes(r["term"]), r["n"]) for r in found.collect()] == [(b"a", 5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_bounds_of_many_terms_take_little_memory():
    terms = [b"w%d" % i for i in range(20000)]
    ranking = index.Ranking([(0, terms)], dict.fromkeys(terms, 1), 1024, 1024 * 100)
    slices, lengths = np.full(64 * 128, 255, np.uint8).tobytes(), np.full(1024, 100)
    tracemalloc.start()
    bounds = ranking.bounds(slices, 64, lengths)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (bounds > 0).all() and peak < 50_000_000
