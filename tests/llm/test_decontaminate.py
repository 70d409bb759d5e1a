"""Benchmark passages against a search word by word."""

from __future__ import annotations

import random
import re

from ledgerflow.llm import decontaminate
from ledgerflow.llm.decontaminate import contamination, find_passages, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        w = _words(item)
        size = min(len(w), 10)
        for window in {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) == window:
                    hit |= set(range(i, i + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def _compare(spark, docs, items):
    got = contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    rows = sorted(((r["doc"]["doc_id"], r["n_words"], r["n_hit"], list(r["items"])) for r in got), key=str)
    assert rows == sorted(((d, *_brute(t, items)) for d, t in docs), key=str)


def test_random_passages_of_few_words(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["a", "B", "c1", "É"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 5, 7, 9, 10, 12, 15]))) for i in range(12)]
    items = [i for i in items if len(i[1]) > 6]
    docs = [(i, text(60) + "; " + rng.choice(items)[1] + "!\n" + text(9)) for i in range(25)]
    _compare(spark, docs, items)


def test_odd_rows(spark):
    long = "one two three four five six seven eight nine ten eleven"
    items = [(1, long), (2, None), (3, "..."), (4, "Solo"), (11, long.upper()), (None, "un deux")]
    docs = [(1, None), (2, ""), (3, "solo SOLO x"), (4, long), (4, long), (4, "other"), (None, long + " " + long), (5, "y " * 5000 + long)]
    _compare(spark, docs, items)


def test_empty_tables(spark):
    _compare(spark, [], [(1, "a b")])
    _compare(spark, [(1, "a b")], [])


def test_long_windows_are_compared_word_by_word(spark):
    words = [f"w{i}" for i in range(23)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = [" ".join(words)] + [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(23)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, _doc string")
    kept = without_passages(docs, items, window=23)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(1, 24))


def test_places_in_the_corpus_are_never_broadcast(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "two three four five six")], "item_id long, text string")
    found = find_passages(docs, benchmark)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "LeftSemi, BuildRight" not in plan
    assert [(r["start"], r["length"]) for r in found.collect()] == [(1, 5)]


def test_the_corpus_stays_in_place_for_a_small_benchmark(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tokens = spark.createDataFrame([(1, ["a", "b"])], "doc long, tokens array<string>")
        known = spark.createDataFrame([(1, 5), (2, 7)], "size int, hash long")
        plan = decontaminate._shared_places(tokens, known)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_benchmark_too_large_to_send(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SENT_SHINGLES", 2)
    test_odd_rows(spark)
