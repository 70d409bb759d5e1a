"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if it is covered by a string of ``LENGTH`` bytes that also starts
anywhere else, in the same or another document.  No machine could hold a suffix
array of the corpus, and none is needed: equal strings must meet, different
ones need not.

1. Every string of ``LENGTH`` bytes has an anchor: of all its substrings of
   half the length, the first with the smallest hash.  Neighbouring strings
   mostly share theirs, so a document is a few fragments, each around one
   anchor.  Equal strings have equal anchors at equal places.
2. Fragments are grouped by the hash of their anchor.  Equal fragments are
   counted before the shuffle; all strings in them are repeated.
3. Anchors with different fragments go through a suffix array of their
   surroundings, in which the anchor is a single symbol.  Two neighbours of
   the array that agree in ``LENGTH`` bytes are a repeat.
4. An anchor with very many different fragments, such as a passage that every
   page quotes, is not sorted in one task.  Its strings are counted by their
   hashes, which partial sums keep small.

Defined results: a NULL text counts as empty and keeps the digest of no bytes.
Fully repeated rows are repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import discard, stored
from .locator import with_locator
from .suffixes import suffix_array

LENGTH = 400
MOST_VARIANTS = 1000

_BLOCK = 1 << 20
_SYMBOLS_AT_ONCE = 100_000
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK + 4096, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _sums(raw: np.ndarray) -> np.ndarray:
    """Sums from which :func:`_hashes` takes the hash of any substring."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[raw] * _UP[: len(raw)], dtype=np.uint64)])


def _hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    x = (sums[ends] - sums[starts]) * _DOWN[: len(sums)][starts]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.pad(x, (0, -len(x) % width), constant_values=np.iinfo(x.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def fragments(text: str | None, length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """(anchor hash, fragment hash, first start, last start, anchor start) of all strings of ``length`` bytes."""
    half = length // 2
    document = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    found = []
    for at in range(0, len(document) - length + 1, _BLOCK):
        raw = document[at : at + _BLOCK + length - 1]
        sums = _sums(raw)
        grams = _hashes(sums, slice(None, len(raw) - half + 1), slice(half, None))
        low = np.uint64((1 << 22) - 1)
        ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_sliding_least(ranked, length - half + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        anchors = anchors[first]
        whole = _hashes(sums, first, last + length) + (anchors - first).astype(np.uint64) * np.uint64(_BASE)
        whole += (last - first).astype(np.uint64)
        columns = grams[anchors].view(np.int64), whole.view(np.int64), first + at, last + at, anchors + at
        found += zip(*(c.tolist() for c in columns))
    return found


def _repeated_starts(rows: list[tuple[int, bytes, bytes]], reach: int) -> list[np.ndarray]:
    """For fragments (anchor, bytes before it, bytes after it): which of their starts have an equal elsewhere.

    ``reach`` is the number of symbols of a whole string, its anchor counting as one.
    """
    numbers: dict[int, int] = {}
    symbols: list[int] = []
    begins = []
    for anchor, before, after in rows:
        begins.append(len(symbols))
        symbols += before
        symbols.append(257 + numbers.setdefault(anchor, len(numbers)))
        symbols += after
        symbols.append(256)
    text = np.array(symbols, np.int32)
    starts = np.zeros(len(text), bool)
    for begin, (_, before, after) in zip(begins, rows):
        starts[begin : begin + max(min(len(before), len(before) + 1 + len(after) - reach) + 1, 0)] = True
    order = np.array(suffix_array(symbols), np.int64)
    order = order[starts[order]]
    repeated = np.zeros(len(text), bool)
    for k in range(0, len(order) - 1, 4096):
        a, b = order[k : k + 4097][:-1], order[k + 1 : k + 4097]
        equal = np.ones(len(a), bool)
        for step in range(0, reach, 16):
            left = np.flatnonzero(equal)
            span = np.arange(step, min(step + 16, reach))
            equal[left] = (text[a[left, None] + span] == text[b[left, None] + span]).all(axis=1)
        repeated[a[equal]] = True
        repeated[b[equal]] = True
    return [repeated[begin : begin + len(before) + 1] for begin, (_, before, _) in zip(begins, rows)]


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last position of every run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist())


def _sorted_repeats(length: int):
    """Repeats among fragments that arrive anchor by anchor."""
    reach = length - length // 2 + 1

    def repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def settle(rows: list) -> pd.DataFrame:
            flags = _repeated_starts([(r.anchor, r.before, r.after) for r in rows], reach)
            found = [(r.doc, r.first + a, r.first + b) for r, f in zip(rows, flags) for a, b in _runs(f)]
            return pd.DataFrame(found, columns=["doc", "first", "last"])

        waiting: list = []
        size = 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if size > _SYMBOLS_AT_ONCE and row.anchor != waiting[-1].anchor:
                    yield settle(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row.before) + len(row.after) + 2
        if waiting:
            yield settle(waiting)

    return repeats


def _cut_out(length: int):
    """Texts and their fragments to the bytes before and after each anchor."""
    half = length // 2

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(batch["doc"], batch["text"], batch["wanted"]):
                raw = text.encode("utf-8", "replace")
                for w in wanted:
                    first, last, at = w["first"], w["last"], w["at"]
                    rows.append((w["anchor"], w["many"], doc, first, raw[first:at], raw[at + half : last + length]))
            yield pd.DataFrame(rows, columns=["anchor", "many", "doc", "first", "before", "after"])

    return cut


def _string_hashes(length: int):
    """Every string of the fragments as (hash, hash, doc, start)."""
    reach = length - length // 2

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                sums = _sums(np.frombuffer(r.before + r.after, np.uint8))
                starts = np.arange(len(sums) - reach)
                starts = starts[starts <= len(r.before)]
                x = _hashes(sums, starts, starts + reach)
                lead = len(r.before) - starts
                yield pd.DataFrame({"anchor": r.anchor, "lead": lead, "string": x.view(np.int64), "doc": r.doc, "start": r.first + starts})

    return strings


def repeated_spans(docs: DataFrame, length: int = LENGTH, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """Starts of repeated strings in ``docs`` (text, locator): locator ``_at`` and ``spans``, an array of (first, last)."""

    @F.pandas_udf("array<struct<anchor:bigint,whole:bigint,first:bigint,last:bigint,at:bigint>>")
    def parts(texts: pd.Series) -> pd.Series:
        names = ("anchor", "whole", "first", "last", "at")
        return pd.Series([[dict(zip(names, f)) for f in fragments(t, length)] for t in texts])

    cut, cut_path = stored(
        docs.select(F.monotonically_increasing_id().alias("doc"), "_at", parts(F.col("text")).alias("parts")), "fragments"
    )
    each = cut.select("doc", F.explode("parts").alias("p")).select("doc", "p.*")
    kinds = each.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("doc").alias("doc"),
        F.min(F.struct("doc", "first", "last", "at")).alias("one"),
    )
    kinds, kinds_path = stored(
        kinds.groupBy("anchor")
        .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("variants"))
        .filter("total > 1")
        .join(kinds.select("anchor", "whole", "n", "one"), "anchor"),
        "kinds",
    )
    copies = each.join(kinds.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("doc", "first", "last")

    wanted = (
        kinds.filter("variants > 1")
        .select("one.*", "anchor", (F.col("variants") > most_variants).alias("many"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("anchor", "many", "first", "last", "at")).alias("wanted"))
    )
    around, around_path = stored(
        docs.select("_at", "text")
        .join(wanted.join(cut.select("doc", "_at"), "doc"), "_at")
        .select("doc", "text", "wanted")
        .mapInPandas(_cut_out(length), "anchor bigint, many boolean, doc bigint, first bigint, before binary, after binary"),
        "surroundings",
    )
    starts = "doc bigint, first bigint, last bigint"
    few = (
        around.filter("not many")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .select("anchor", "doc", "first", "before", "after")
        .mapInPandas(_sorted_repeats(length), starts)
    )
    strings = around.filter("many").mapInPandas(
        _string_hashes(length), "anchor bigint, lead int, string bigint, doc bigint, start bigint"
    )
    again = strings.groupBy("anchor", "lead", "string").count().filter("count > 1")
    many = strings.join(again, ["anchor", "lead", "string"]).select("doc", F.col("start").alias("first"), F.col("start").alias("last"))
    spans, _ = stored(
        copies.union(few)
        .union(many)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
        .join(cut.select("doc", "_at"), "doc")
        .select("_at", "spans"),
        "spans",
    )
    discard(docs.sparkSession, cut_path, kinds_path, around_path)
    return spans


def without_spans(text: str | None, spans: list | None, length: int = LENGTH) -> tuple[bytes, int, int]:
    """(remaining bytes, number of bytes removed, number of removed runs) of a text."""
    raw = (text or "").encode("utf-8", "replace")
    if spans is None or not len(spans):
        return raw, 0, 0
    kept, end, runs = [], 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if first > end or not runs:
            kept.append(raw[end:first])
            runs += 1
        end = max(end, last + length)
    kept.append(raw[end:])
    rest = b"".join(kept)
    return rest, len(raw) - len(rest), runs


def remove_repeats(docs: DataFrame, length: int = LENGTH, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, kept (the remaining bytes), n_bytes, n_removed, n_spans."""
    docs = with_locator(docs.select("doc_id", "text"))

    @F.pandas_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [without_spans(t, s, length) for t, s in zip(texts, spans)]
        return pd.DataFrame(
            [(rest, len(rest) + gone, gone, runs) for rest, gone, runs in rows],
            columns=["kept", "n_bytes", "n_removed", "n_spans"],
        )

    found = repeated_spans(docs, length, most_variants)
    return docs.join(found, "_at", "left").select("doc_id", cleaned("text", "spans").alias("c")).select("doc_id", "c.*")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once long repeated strings are gone.

    One row per row of ``documents``: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
