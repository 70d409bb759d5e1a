"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from ledgerflow.llm.periodic_runs import find_runs, periodic_runs, summarize_runs


def _slowly(words):
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = max(end - q + 1, start + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_equals_trying_everything():
    rng = random.Random(5)
    for _ in range(1500):
        words = []
        while len(words) < rng.choice([3, 20, 60, 200]):
            part = [rng.choice([b"a", b"b", b"c", b"%d" % rng.randrange(30)]) for _ in range(rng.randint(1, 9))]
            words += (part * rng.randint(1, 9))[: rng.randint(1, 60)]
        assert find_runs(words) == _slowly(words)


def test_texts_that_mislead_checksums_and_long_ones():
    word = [b"a"]
    for _ in range(12):
        word += [b"b" if w == b"a" else b"a" for w in word]
    assert find_runs(word) == []
    assert find_runs([b"x"] * 200_000) == [(0, 200_000, 1)]
    period = [b"%d" % i for i in range(5000)]
    assert find_runs(period * 5 + period[:7]) == [(0, 25_007, 5000)]


def test_odd_rows_and_digests(spark):
    # Made-up texts, one of which got stuck.
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "go on\tand  on and on and on and on now", "y"), (4, "a b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in periodic_runs(docs).collect()}
    assert got == {(1, ""): [], (2, ""): [], (3, ""): [], (4, "go on and now"): [(1, 9, 2)], (4, "a b"): []}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {tuple(r) for r in summarize_runs(docs).collect()}
    none = (None,) * 4
    assert found == {
        *((i, 0, *none, sha(""), sha("")) for i in (1, 2, 3)),
        (4, 0, *none, sha(""), sha("a b")),
        (4, 1, 1, 9, 2, 4500, sha("1,9,2\n"), sha("go on and now")),
    }
    assert summarize_runs(docs.limit(0)).count() == 0


def test_strongest_run(spark):
    rng = random.Random(8)
    texts = [" ".join(w for _ in range(5) for w in [rng.choice("abcd")] * rng.choice([1, 6, 7]) + list("xy") * rng.choice([1, 4])) for _ in range(40)]
    got = summarize_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        runs = _slowly(texts[r["doc_id"]].split())
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best)
