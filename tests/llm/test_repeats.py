"""Suffix arrays against sorting, and removed repeats against a search for every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.suffixes import suffix_array


def test_suffix_arrays_match_sorting():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def _expected(rows, length):
    raws = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(r[i : i + length] for _, r in raws for i in range(len(r) - length + 1))
    found = []
    for doc_id, r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        found.append((doc_id, len(r), sum(gone), runs, bytes(b for b, g in zip(r, gone) if not g)))
    return sorted(found)


@pytest.mark.parametrize("most_variants", [1000, 3])
def test_repeats_match_a_search_for_every_string(spark, most_variants):
    rng = random.Random(6)
    letters = lambda n, of="abcdefgé ": "".join(rng.choice(of) for _ in range(n))
    passages = [letters(n) for n in (38, 40, 41, 60, 150)]
    rows = [(i, letters(60) + rng.choice(passages) + letters(30) + rng.choice(passages)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, letters(39)), (103, "ab" * 60), (104, letters(9) + passages[1]), (105, "x" * 41)]
    rows += [rows[0], (106, rows[1][1]), (107, letters(400, "ab"))]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40, most_variants).collect()
    found = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got)
    assert found == _expected(rows, 40)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
