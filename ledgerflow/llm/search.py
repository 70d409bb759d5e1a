"""Ranked search over an index of bit-sliced signatures.

Documents are indexed in blocks.  A block has one row of bits per slot of a Bloom
filter, with one bit per document: a term sets its document's bit in a few rows.
Where all rows of a term have a document's bit set, the document probably holds
the term; where one is not set, it surely does not.  Terms that occur twice,
four times and so on in a document are entered again for each doubling, so the
rows also bound how often a term occurs.

A query sums the weights of its terms over these rows and gets an upper bound of
every document's score.  The documents with the highest bounds are read and scored
exactly; the last of them that makes the list sets the mark.  Then every document
whose bound reaches the mark is scored exactly, so the result equals scoring
all of them.  Only the texts of such documents are read again.

Scores are BM25 in whole numbers: a term weighs more the fewer documents hold it,
repetitions count less and less, and long documents are held back.

Queries run in blocks of bounded number, whose terms travel with the tasks.

Defined results: NULL texts and texts without terms are never found, a query
without terms finds nothing.  Rows that repeat an id are documents of their own,
and so are queries.  Equal scores rank by ascending doc_id.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.scratch import stored
from .locator import with_locator

BEST = 10
LENGTH_SHARE = 75
HASHES = 3
BITS_PER_ENTRY = 8
BLOCK_DOCUMENTS = 1024
BLOCK_CELLS = 1 << 24
QUERIES_AT_ONCE = 512
TERMS_AT_ONCE = 2048

INDEX = """file string, rows array<bigint>, lengths array<bigint>, slots int, slices binary,
terms array<binary>, holders array<bigint>"""

_LETTERS = string.ascii_letters + string.digits
_FOLD = bytes(b if b > 127 else ord(chr(b).lower() if chr(b) in _LETTERS else " ") for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text: runs of ASCII letters, digits and anything beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _slots(hashes: np.ndarray, level: np.ndarray | int, slots: int) -> np.ndarray:
    """The rows (HASHES, n) of terms that occur at least ``2 ** level`` times."""
    mixed = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(level, np.uint64) * np.uint64(0xD1342543DE82EF95)
    rows = []
    for _ in range(HASHES):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        rows.append((mixed >> np.uint64(33)) % np.uint64(slots))
    return np.array(rows, np.int64)


class _Block:
    """Documents of one file that go into one index block of ``slots`` rows."""

    def __init__(self, file: str, slots: int):
        self.file, self.slots = file, slots
        self.rows, self.lengths, self.entries = [], [], []
        self.holders: Counter[bytes] = Counter()

    def add(self, row: int, terms: dict[bytes, int], levels: np.ndarray) -> None:
        self.rows.append(row)
        self.lengths.append(sum(terms.values()))
        self.entries.append((np.fromiter(map(crc32, terms), np.uint32, len(terms)), levels))
        self.holders.update(terms.keys())

    @property
    def full(self) -> bool:
        return len(self.rows) >= BLOCK_DOCUMENTS or len(self.rows) * self.slots >= BLOCK_CELLS

    def table(self) -> pd.DataFrame:
        bits = np.zeros((self.slots, len(self.rows)), bool)
        for place, (hashes, levels) in enumerate(self.entries):
            steps = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
            bits[_slots(np.repeat(hashes, levels).astype(np.uint64), steps, self.slots).ravel(), place] = True
        slices, terms, holders = np.packbits(bits, axis=1).tobytes(), list(self.holders), list(self.holders.values())
        row = (self.file, self.rows, self.lengths, self.slots, slices, terms, holders)
        return pd.DataFrame([row], columns=["file", "rows", "lengths", "slots", "slices", "terms", "holders"])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index blocks of documents with about equally many terms, so that all rows fill alike."""
    waiting: dict[tuple[str, int], _Block] = {}
    for batch in batches:
        for file, row, text in zip(batch["file"], batch["row"], batch["text"]):
            terms = Counter(terms_of(text))
            if not terms:
                continue
            levels = np.frexp(np.fromiter(terms.values(), float, len(terms)))[1].astype(np.int64)
            slots = BITS_PER_ENTRY << int(levels.sum()).bit_length()
            block = waiting.setdefault((file, slots), _Block(file, slots))
            block.add(row, terms, levels)
            if block.full:
                yield waiting.pop((file, slots)).table()
    for block in waiting.values():
        yield block.table()


def build_index(docs: DataFrame) -> DataFrame:
    """The index blocks of ``docs`` (text, with a locator), written to the shared folder."""
    texts = docs.select(F.col("_at.file").alias("file"), F.col("_at.row").alias("row"), "text")
    return stored(texts.mapInPandas(_blocks, INDEX), "index")[0]


class Ranking:
    """Weights of a block of queries over one corpus; travels with the tasks."""

    def __init__(self, queries: list[tuple[int, list[bytes]]], holders: dict[bytes, int], documents: int, total: int):
        self.documents, self.total = documents, total
        self.terms = sorted({t for _, terms in queries for t in terms if t in holders})
        place = {t: i for i, t in enumerate(self.terms)}
        self.weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) for t in self.terms], np.int64
        )
        self.queries = {number: Counter(place[t] for t in terms if t in place) for number, terms in queries}
        self.hashes = np.fromiter(map(crc32, self.terms), np.uint64, len(self.terms))
        entries = sorted((t, q, n) for q, terms in enumerate(self.queries.values()) for t, n in terms.items())
        term, query, times = np.array(entries, np.int64).reshape(-1, 3).T
        self.entries = query, term, times

    def held_back(self, lengths: np.ndarray) -> np.ndarray:
        return 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // self.total

    @staticmethod
    def share(times, held_back):
        """What a term adds to the score per weight when it occurs so many times."""
        return 1_000_000_000 * times // (1000 * times + 8 * held_back)

    def query_weights(self, first: int, count: int) -> np.ndarray:
        """Weights (query, term) of ``count`` terms from number ``first`` on, times their occurrences in the query."""
        weights = np.zeros((len(self.queries), count))
        query, term, times = self.entries
        part = slice(*np.searchsorted(term, (first, first + count)))
        weights[query[part], term[part] - first] = times[part] * self.weights[term[part]]
        return weights

    def bounds(self, slices: bytes, slots: int, lengths: np.ndarray) -> np.ndarray:
        """Upper bounds (query, document) of the scores in one index block."""
        bits = np.frombuffer(slices, np.uint8).reshape(slots, -1)
        held_back, bounds = self.held_back(lengths), np.zeros((len(self.queries), len(lengths)), np.int64)
        levels = range(int(lengths.max()).bit_length())
        shares = [self.share(np.minimum(2 ** (level + 1) - 1, lengths), held_back) for level in levels]
        for first in range(0, len(self.terms), TERMS_AT_ONCE):
            hashes = self.hashes[first : first + TERMS_AT_ONCE]
            weights = self.query_weights(first, len(hashes))
            present, before, left = np.uint8(255), 0, np.arange(len(hashes))
            for level, share in zip(levels, shares):
                present = present & np.bitwise_and.reduce(bits[_slots(hashes[left], level, slots)], axis=0)
                some = present.any(axis=1)
                left, present = left[some], present[some]
                if not len(left):
                    break
                summed = weights[:, left] @ np.unpackbits(present, axis=1, count=len(lengths)).astype(float)
                bounds += summed.astype(np.int64) * (share - before)
                before = share
        return bounds

    def score(self, text: str | None, queries: list[int]) -> list[int]:
        """Exact scores of one document for some of the queries."""
        words = terms_of(text)
        times = Counter(words)
        held_back = int(self.held_back(np.array([len(words)]))[0])
        scores = []
        for number in queries:
            found = ((i, n, times.get(self.terms[i], 0)) for i, n in self.queries[number].items())
            scores.append(sum(n * int(self.weights[i]) * self.share(t, held_back) for i, n, t in found if t))
        return scores


def _candidates(index: DataFrame, ranking: Ranking, marks: dict[int, int] | None, best: int) -> DataFrame:
    """(query, file, row, bound): the best bounds of each block, or all that reach the queries' ``marks``."""
    numbers = np.array(list(ranking.queries))
    least = np.array([max((marks or {}).get(n, 1), 1) for n in numbers.tolist()])

    def bound(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            for file, rows, lengths, slots, slices in block.itertuples(index=False):
                bounds = ranking.bounds(slices, slots, lengths)
                if marks is None and bounds.shape[1] > best:
                    floor = np.partition(bounds, -best, axis=1)[:, -best]
                    query, place = np.nonzero(bounds >= np.maximum(least, floor)[:, None])
                else:
                    query, place = np.nonzero(bounds >= least[:, None])
                yield pd.DataFrame({"query": numbers[query], "file": file, "row": rows[place], "bound": bounds[query, place]})

    blocks = index.select("file", "rows", "lengths", "slots", "slices")
    return blocks.mapInPandas(bound, "query bigint, file string, row bigint, bound bigint")


def _scored(found: DataFrame, docs: DataFrame, ranking: Ranking) -> DataFrame:
    """(query, doc_id, _at, score): exact scores of the ``found`` documents."""

    def score(texts: pd.Series, queries: pd.Series) -> pd.Series:
        return pd.Series([ranking.score(text, numbers.tolist()) for text, numbers in zip(texts, queries)])

    wanted, _ = stored(found.groupBy(F.struct("file", "row").alias("_at")).agg(F.collect_list("query").alias("queries")), "wanted")
    scores = F.pandas_udf(score, "array<bigint>")("text", "queries")
    read = docs.select("doc_id", "_at", "text").join(wanted, "_at").select("doc_id", "_at", "queries", scores.alias("scores"))
    return read.select("doc_id", "_at", F.explode(F.arrays_zip("queries", "scores")).alias("s")).select(
        F.col("s.queries").alias("query"), "doc_id", "_at", F.col("s.scores").alias("score")
    )


def _best(scored: DataFrame, order: list, best: int) -> DataFrame:
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= best)


def _holders(index: DataFrame, asked: DataFrame) -> DataFrame:
    """(term, n): how many documents hold each ``asked`` term.

    The terms of a block of queries are few and go to the index, whose terms never move.
    """
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), "t.holders")
    return held.join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("holders").alias("n"))


def _search(index: DataFrame, docs: DataFrame, queries: list[tuple[int, list[bytes]]], best: int) -> DataFrame:
    """(query, rank, doc_id, score) for one block of queries."""
    spark = docs.sparkSession
    size = index.agg(F.sum(F.size("rows")).alias("n"), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("total")).first()
    asked = spark.createDataFrame([(t,) for t in {t for _, terms in queries for t in terms}], "term binary")
    holders = {bytes(r["term"]): r["n"] for r in _holders(index, asked).collect()}
    ranking = Ranking(queries, holders, size["n"] or 0, size["total"] or 0)

    by_score = [F.desc("score"), F.col("doc_id").asc_nulls_last(), "_at"]
    likely = _best(_candidates(index, ranking, None, best), [F.desc("bound"), "file", "row"], best)
    tried = _best(_scored(likely, docs, ranking), by_score, best)
    marks = {r["query"]: r["score"] for r in tried.filter(F.col("rank") == best).select("query", "score").collect()}
    exact = _scored(_candidates(index, ranking, marks, best), docs, ranking).filter("score > 0")
    return stored(_best(exact, by_score, best).select("query", "rank", "doc_id", "score"), "found")[0]


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each row of ``queries`` (item_id, text): item_id, rank, doc_id, score."""
    docs = with_locator(docs.select("doc_id", "text"))
    index = build_index(docs)
    numbered, _ = stored(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "queries")
    found, waiting = [], []

    def run() -> None:
        found.append(_search(index, docs, [(r["query"], terms_of(r["text"])) for r in waiting], best))
        waiting.clear()

    for row in numbered.toLocalIterator():
        waiting.append(row)
        if len(waiting) == QUERIES_AT_ONCE:
            run()
    if waiting or not found:
        run()
    return reduce(DataFrame.union, found).join(numbered, "query").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best of all documents for every row of ``benchmark``: item_id, rank, doc_id, score."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
