"""SimHash components against all pairs compared in Python."""

from __future__ import annotations

import random
import re

from xxhash import xxh64_intdigest

from ledgerflow.llm import simhash
from ledgerflow.llm.simhash import fingerprint, simhash_duplicates


def _slow_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(rows, prints):
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((d, least[root(i)]) for i, (d, _) in enumerate(rows))


def test_fingerprints(spark):
    for text in (None, "", " \n", "One", "a b", "a b c", "É a É\x0bA é 漢字 a b", "x y " * 5000, "a\x1cb\u2003c d e f", "z" * 40000):
        assert fingerprint(text) % 2**64 == _slow_print(text)


def test_copies_and_odd_rows(spark):
    rng = random.Random(3)
    texts = [None, "", "One", "one", "one two"]
    for _ in range(8):
        base = [f"w{rng.randrange(5000)}" for _ in range(150)]
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(150)] = "new"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, 10)) + [(12, "One")]
    rng.shuffle(rows)
    got = simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == _components(rows, [_slow_print(t) for _, t in rows])
    assert simhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_crowds_lose_no_link(spark, monkeypatch):
    """Fingerprints close around a few centres, with crowds of two, so that every level splits."""
    monkeypatch.setattr(simhash, "CROWD", 2)
    rng = random.Random(9)
    prints = {0, 1, 7, 2**63, 2**64 - 1}
    for _ in range(3):
        centre = rng.getrandbits(64)
        for _ in range(25):
            flips = rng.sample(range(64), rng.choice([1, 2, 3, 5, 9]))
            prints.add(centre ^ sum(1 << f for f in flips))
    prints = sorted(prints)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    linked = simhash._linked(spark.createDataFrame([(p,) for p in signed], "print long"))
    nodes = spark.createDataFrame([(p,) for p in signed], "node long")
    got = sorted((r["node"], r["component"]) for r in simhash.connected_components(nodes, linked).collect())
    rows = [(s, None) for s in signed]
    assert got == _components(rows, prints)
