"""Periodic runs: stretches of words that repeat with a fixed period, such as stuck generators leave.

A run is a maximal stretch of words in which words one period apart are equal,
and which is at least four periods and six words long.  Each of its words thus
occurs at least four times within it.  That gives the search its two steps:

1. Words that occur fewer than four times in a segment cannot be part of a run
   there, so they split it.  The parts are counted anew until none splits;
   ordinary text is gone by then.
2. What is left is scanned lag by lag.  A run of period q covers three whole
   blocks of q words that start at multiples of q, and these are equal.  So each
   lag compares neighbouring blocks by checksum and then, only around three or
   more equal ones, the words themselves.  All lags together cost little more
   than linear time, however long the text is.

Texts are searched whole and apart from each other, where they lie; no row moves.

Defined results: NULL and empty texts have no words, no runs and an empty
collapsed text.  Repeated rows get equal results.  Further columns stay.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = 4
WORDS = 6
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

_PRIME = np.uint64(2**31 - 1)
_BASE = 1_000_003


def _segments(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches [start, end) of word ids that can hold runs: every word in them occurs often enough there."""
    open_segments = [(0, len(ids))]
    while open_segments:
        start, end = open_segments.pop()
        if end - start < WORDS:
            continue
        _, places, counts = np.unique(ids[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[places] < PERIODS)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate([[-1], rare, [end - start]])
        wide = np.flatnonzero(np.diff(edges) > WORDS)
        open_segments.extend((start + int(edges[i]) + 1, start + int(edges[i + 1])) for i in wide)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the checksum's base."""
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        step = np.uint64(pow(_BASE, len(powers), int(_PRIME)))
        powers = np.concatenate([powers, powers * step % _PRIME])
    return powers[:n]


def _scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment, by ascending period."""
    n = len(words)
    sums = np.concatenate([[0], np.cumsum((words + 1).astype(np.uint64) * _powers(n) % _PRIME)]).astype(np.uint64)
    runs: dict[int, tuple[list[int], list[int]]] = {}

    def known(start: int, end: int, lag: int) -> bool:
        """Whether a run found before, whose period divides ``lag``, holds the whole stretch."""
        for period, (starts, ends) in runs.items():
            if lag % period == 0:
                before = bisect_right(starts, start) - 1
                if before >= 0 and ends[before] >= end:
                    return True
        return False

    shift = 1
    for lag in range(1, n // PERIODS + 1):
        shift = shift * _BASE % int(_PRIME)
        blocks = np.diff(sums[::lag]) % _PRIME
        alike = blocks[:-1] * np.uint64(shift) % _PRIME == blocks[1:]
        if not (alike[:-1] & alike[1:]).any():
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], alike, [False]])))
        for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if last - first < 2 or known(first * lag, (last + 1) * lag, lag):
                continue
            low, high = max((first - 1) * lag, 0), min((last + 2) * lag, n)
            same = np.concatenate([[False], words[low : high - lag] == words[low + lag : high], [False]])
            turns = np.flatnonzero(np.diff(same))
            for start, end in zip((turns[::2] + low).tolist(), (turns[1::2] + low + lag).tolist()):
                if end - start >= max(WORDS, PERIODS * lag) and not known(start, end, lag):
                    starts, ends = runs.setdefault(lag, ([], []))
                    starts.append(start)
                    ends.append(end)
    return [(s, e - s, lag) for lag, (starts, ends) in runs.items() for s, e in zip(starts, ends)]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every run of a text as (start, length, period), by start and then period."""
    names = defaultdict(count().__next__)
    ids = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
    return sorted((start + s, length, q) for start, end in _segments(ids) for s, length, q in _scan(ids[start:end]))


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds beyond its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _searched(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        runs = find_runs(words)
        rows.append((runs, b" ".join(_without_repeats(words, runs)).decode()))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (text) with two more columns.

    ``runs`` lists all runs (start, length, period; in words from 0), by start
    and then period.  ``collapsed`` is the text with one period of each run
    left, its words joined by single spaces.  Columns of these names in ``docs``
    are replaced.
    """
    found = F.pandas_udf(_searched, f"runs {RUNS}, collapsed string")(F.col("text"))
    return docs.withColumns({"runs": found["runs"], "collapsed": found["collapsed"]})


def _strongest(runs: Column) -> Column:
    """The run with the most repetitions; of equal ones the first, then that of the shortest period."""

    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), stronger)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its strongest run and digests of all runs and of the collapsed text.

    Columns: doc_id, n_runs, start, length, period, exponent_milli (repetitions
    times 1000, rounded down), runs_sha256 and collapsed_sha256.  Without a run,
    the four columns of the run are NULL.
    """
    found = periodic_runs(docs.select("doc_id", "text")).withColumn("top", _strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
