"""Exact duplicates against a plain grouping; digests that clash on purpose."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerflow.llm.exact_dedup import duplicate_groups, without_duplicates

# Made-up texts: copies that differ in white space, empty and NULL texts, a repeated row.
ROWS = [
    (5, "a b c"),
    (3, "abc"),
    (4, "a\tb  c"),
    (9, "a b c"),
    (1, None),
    (2, ""),
    (8, " \n"),
    (7, "x" * 20000),
    (6, "x" * 20000 + "y"),
    (6, "x" * 20000 + "y"),
    (None, "abc"),
]


def _expected():
    groups = {}
    for doc_id, text in ROWS:
        key = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = []
    for key, members in groups.items():
        keep = min(members)[3]
        found += [(m[3], keep, len(members), hashlib.sha256(key.encode()).hexdigest()) for m in members]
    return sorted(found, key=str)


def _docs(spark, rows=ROWS):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_groups_match_plain_grouping(spark):
    got = duplicate_groups(_docs(spark)).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["digest"]) for r in got), key=str) == _expected()
    assert sum(r["kept"] for r in got) == len({r["digest"] for r in got})


def test_equal_digests_of_different_texts_are_told_apart(spark):
    got = duplicate_groups(_docs(spark), digest=lambda text: F.substring(text, 1, 1)).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in got), key=str) == sorted(
        (e[:3] for e in _expected()), key=str
    )
    assert sum(r["kept"] for r in got) == 5


def test_kept_rows_have_all_their_columns(spark):
    docs = _docs(spark).withColumn("digest", F.lit("own")).withColumn("keeper", F.lit(1))
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == 5


def test_empty_table(spark):
    assert duplicate_groups(_docs(spark, [])).count() == 0


def test_columns_with_the_names_of_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "y"), (2, "ab", "z", "w"), (3, "c", None, "v")], "doc_id long, text string, _at string, _AT_ string")
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "a b", "x", "y"), (3, "c", None, "v")]
