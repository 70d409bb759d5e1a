"""Near-duplicate components against all pairs compared in Python."""

from __future__ import annotations

import random

from ledgerflow.llm.near_dedup import near_duplicates, shingle_set, without_near_duplicates


def _set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def _expected(rows):
    sets = [_set(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((d, len(s), least[root(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def test_families_chains_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(4))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "One", "one", "one two", "ONE\ttwo", "x" * 30000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([30, 80, 200]))] + passage
        for _ in range(12):
            if rng.random() < 0.3:
                base = list(base)
            copy = base if rng.random() < 0.3 else list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, 100))
    rng.shuffle(rows)
    rows += rows[:3]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 90, 3).collect()
    found = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got)
    assert found == _expected(rows)
    assert len({c for _, _, c in found}) < len(rows) - 40


def test_hashes_stand_for_shingles():
    for text in ("a b c d", "a b a b a b", "ab c", "a bc", "A\x0bÉ é", "b a", "a b"):
        assert len(shingle_set(text, 3)) == len(_set(text))
    assert shingle_set("a b", 3)[0] != shingle_set("b a", 3)[0] and shingle_set("ab c", 3)[0] != shingle_set("a bc", 3)[0]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_component_stays_whole(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(5, " ".join(words), "a"), (3, " ".join(words[:-1]), "b"), (3, " ".join(words[:-1]), "c"), (4, None, "d"), (6, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 6]
