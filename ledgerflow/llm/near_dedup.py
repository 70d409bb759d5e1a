"""Near duplicates: an exact Jaccard join over word shingles, by groups of equal prefixes.

A document is the set of its distinct runs of a few words, as 64-bit hashes.
Two documents link when their sets' Jaccard coefficient reaches the threshold.
The join finds the connected documents without comparing all pairs:

1. Documents with equal sets become one class.
2. Shingles are ordered from rare to frequent.  Two similar sets must share a
   shingle among the first few of each, the prefix.  Classes of equal size with
   identical prefixes form one group, and only groups are joined on prefix
   shingles, with bounds on size and position.
3. Groups are expanded to their members, whose bitmaps bound the overlap from
   above; what remains is verified on the whole texts.

Candidates come in two steps, so that a family of very many near copies never
yields all of its pairs.  Every shingle and every group has a hub, and first
each class is compared with one hub only, which links most families.  Then only
pairs across the components found so far are left, and each has a side outside
its shingle's most common component.

Frequencies are counted in a table of fixed width, where rare shingles fill every
cell about equally; what a cell holds beyond that comes from frequent ones.  The
table only sets the order, and any order gives the same links.

Defined results: NULL texts and texts without words have no shingles and link
with nothing.  A text shorter than a shingle is one shingle.  Rows that repeat an
id count as documents of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.scratch import discard, stored
from .locator import chosen_rows, with_locator

SHINGLE = 5
PERCENT = 80
CELLS = 1 << 20
BITMAP_WORDS = 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _word_hashes(text: str | None) -> np.ndarray:
    """A hash per word of the text; words end at ASCII white space, and only A-Z are lower-cased."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64)
    places = np.flatnonzero(inside)
    word_at = np.searchsorted(places, starts)
    lengths = np.diff(np.append(word_at, len(places)))
    within = (np.arange(len(places)) - np.repeat(word_at, lengths)).astype(np.uint64)
    return _mixed(np.add.reduceat(_mixed(_LETTERS[raw[places]] + within * _ODD), word_at) + lengths.astype(np.uint64))


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one run."""
    words = _word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        hashes = _mixed(hashes * _ODD + words[k : len(words) - size + 1 + k])
    return np.unique(hashes)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How far each cell of the frequency table stands out from the usual count, on a logarithmic scale."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(cells, (shingle_set(text, words) % np.uint64(CELLS)).astype(np.int64), 1)
        used = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": used, "n": cells[used]})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells, n = batch["cell"].to_numpy("<i4").tobytes(), batch["n"].to_numpy("<i8").tobytes()
            yield pd.DataFrame({"cells": [cells], "n": [n]})

    counted = docs.select("text").mapInPandas(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    totals = np.zeros(CELLS)
    for row in counted.mapInPandas(packed, "cells binary, n binary").toLocalIterator():
        totals[np.frombuffer(row["cells"], "<i4")] = np.frombuffer(row["n"], "<i8")
    usual = np.median(totals)
    excess = np.maximum(totals - usual, 0) / np.sqrt(usual + 1)
    return (np.log2(excess + 1) * 4).astype(np.uint8)


def _described(text: Column, levels: np.ndarray, percent: int, words: int) -> Column:
    """Struct of a text's set: size, digest, prefix (rare first) with its digest, and parity bitmap."""

    @F.pandas_udf("size int, digest binary, prefix_digest binary, prefix array<bigint>, bits array<bigint>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = shingle_set(text, words)
            n = len(own)
            ranked = levels[(own % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
            ranked |= own >> np.uint64(8)
            prefix = np.sort(ranked)[: n - -(-n * percent // 100) + 1] if n else ranked
            flips = np.bincount((own >> np.uint64(40)).astype(np.int64) % (BITMAP_WORDS * 64), minlength=BITMAP_WORDS * 64)
            bits = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
            digests = (hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in (own, prefix))
            rows.append((n, *digests, prefix.astype(np.int64), bits))
        return pd.DataFrame(rows, columns=["size", "digest", "prefix_digest", "prefix", "bits"])

    return describe(text)


def _similar(percent: int, words: int):
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            a, b = shingle_set(a, words), shingle_set(b, words)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(found, dtype="bool")

    return similar


def _may_overlap(percent: int, a: str, b: str, words: int = BITMAP_WORDS) -> Column:
    """Whether sizes and bitmaps of ``a`` and ``b`` allow the threshold; NULL if a bitmap is.

    Every bit in which two parity bitmaps differ stands for at least one shingle that only one side has.
    """
    flips = (F.get(f"{a}.bits", F.lit(i)).bitwiseXOR(F.get(f"{b}.bits", F.lit(i))) for i in range(words))
    apart = reduce(lambda x, y: x + y, map(F.bit_count, flips))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _folded(bits: str) -> Column:
    """A parity bitmap of half the width, for the same set."""
    half = BITMAP_WORDS // 2
    return F.array(*(F.get(bits, F.lit(i)).bitwiseXOR(F.get(bits, F.lit(i + half))) for i in range(half)))


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs (a, b) of class ids whose texts reach the threshold."""
    named = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id")
    texts, path = stored(
        docs.select("_at", "text").join(named.join(classes.select("id", "_at"), "id"), "_at").select("id", "text"),
        "texts",
    )
    left, right = (texts.select(F.col("id").alias(s), F.col("text").alias(f"{s}_text")) for s in "ab")
    both = pairs.join(left, "a").join(right, "b")
    links, _ = stored(both.filter(_similar(percent, words)("a_text", "b_text")).select("a", "b"), "links")
    discard(docs.sparkSession, path)
    return links


def _links(classes: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Enough links (a, b) between classes to connect all that are connected."""
    groups = classes.groupBy("size", "prefix_digest").agg(F.min("id").alias("group"))
    members, members_path = stored(
        classes.select("id", "size", "bits", "prefix_digest").join(groups, ["size", "prefix_digest"]).drop("prefix_digest"),
        "members",
    )
    led = members.filter("id != group").select("id")
    places = classes.join(led, "id", "left_anti").select(
        F.col("id").alias("group"), "size", F.posexplode("prefix").alias("place", "shingle")
    )
    hubs = places.groupBy("shingle").agg(F.min("group").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    index, index_path = stored(places.join(hubs.drop("n"), "shingle"), "index")

    to_hubs = index.filter("group != hub").select(F.col("hub").alias("a"), F.col("group").alias("b"))
    to_leaders = members.filter("id != group").select(F.col("group").alias("a"), F.col("id").alias("b"))
    a, b = (members.select(F.col("id").alias(s), F.struct("id", "size", "bits").alias(f"{s}_set")) for s in "ab")
    near = to_hubs.union(to_leaders).distinct().join(a, "a").join(b, "b")
    near = near.select(F.col("a_set").alias("a"), F.col("b_set").alias("b")).filter(_may_overlap(percent, "a", "b"))
    nearest, _ = stored(near.groupBy("b.id").agg(F.min("a.id").alias("a")).select("a", F.col("id").alias("b")), "pairs")
    first = _verified(nearest, classes, docs, percent, words)

    components, _ = stored(
        connected_components(classes.select(F.col("id").alias("node")), first.toDF("src", "dst")).toDF("id", "component"),
        "components",
    )
    placed, _ = stored(members.join(components, "id"), "placed")
    whole = placed.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")
    )
    alone = placed.filter("id = group").select("group", _folded("bits").alias("bits"))
    whole = whole.join(alone, "group").select(
        "group",
        F.when(F.col("low") == F.col("high"), F.col("low")).alias("component"),
        F.when(F.col("n") == 1, F.col("bits")).alias("bits"),
    )
    located = index.drop("hub").join(whole, "group")
    common = (
        located.filter("component is not null")
        .groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("component", F.struct("count", "component")).alias("most_common"))
    )
    outside = located.join(common, "shingle", "left").filter(~F.col("component").eqNullSafe(F.col("most_common")) | F.col("component").isNull())
    x, y = outside.alias("x"), located.alias("y")
    low, high = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    reach = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    apart = F.col("x.component").isNull() | F.col("y.component").isNull() | (F.col("x.component") != F.col("y.component"))
    group_pairs = (
        x.join(y, F.col("x.shingle") == F.col("y.shingle"))
        .filter(
            apart
            & (F.col("x.group") != F.col("y.group"))
            & (100 * low >= percent * high)
            & ((100 + percent) * reach >= percent * (low + high))
            & F.coalesce(_may_overlap(percent, "x", "y", BITMAP_WORDS // 2), F.lit(True))
        )
        .select(F.least("x.group", "y.group").alias("g"), F.greatest("x.group", "y.group").alias("h"))
        .union(whole.filter("component is null").select("group", "group"))
        .distinct()
    )
    a = placed.select(F.col("group").alias("g"), F.struct("id", "size", "bits", "component").alias("a"))
    b = placed.select(F.col("group").alias("h"), F.struct("id", "size", "bits", "component").alias("b"))
    across = (
        group_pairs.join(a, "g")
        .join(b, "h")
        .filter((F.col("a.component") != F.col("b.component")) & _may_overlap(percent, "a", "b"))
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        .distinct()
    )
    pairs, _ = stored(across, "pairs")
    discard(docs.sparkSession, members_path, index_path)
    return first.union(_verified(pairs, classes, docs, percent, words))


def _components(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Per row of ``docs``, which has a locator: doc_id, _at, size and ``first``, the first row of its component."""
    described, _ = stored(
        docs.select("doc_id", "_at", _described(F.col("text"), _frequencies(docs, words), percent, words).alias("set")).select(
            F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_at").alias("row"), "set.*"
        ),
        "sets",
    )
    classes, _ = stored(
        described.filter("size > 0")
        .groupBy("digest", "size", "prefix_digest", "prefix", "bits")
        .agg(F.min("row").alias("first"))
        .select("*", "first._at", F.monotonically_increasing_id().alias("id")),
        "classes",
    )
    links = _links(classes, docs, percent, words)
    components = connected_components(classes.select(F.col("id").alias("node")), links.toDF("src", "dst"))
    labelled = classes.select("id", "digest", "first").join(components.withColumnRenamed("node", "id"), "id")
    first = labelled.groupBy("component").agg(F.min("first").alias("first"))
    named = labelled.select("component", "digest").join(first, "component").select("digest", "first")
    return described.select("row", "size", "digest").join(named, "digest", "left").select(
        "row.doc_id", "row._at", "size", F.coalesce("first", "row").alias("first")
    )


def near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach, its own included.
    """
    found = _components(with_locator(docs.select("doc_id", "text")), percent, words)
    return found.select("doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.col("first.doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that come first in their component."""
    return chosen_rows(docs, lambda d: _components(d, percent, words).filter(F.col("_at") == F.col("first._at")).select("_at"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents: sets of three-word shingles that are 90 percent alike.

    One row per row of ``documents``: doc_id, n_shingles, component_id.
    """
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=90, words=3)
