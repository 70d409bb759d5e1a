"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

A window is a run of consecutive words of a benchmark item.  A document can
hold a window only if it holds all of the window's five-word shingles, so it is
enough to look for one, the rarest in the corpus: the window's prefix.  Where
the prefix occurs, the window must lie within the document, and its first and
last shingle must occur at their places, as must every fifth between them in
windows of over ten words: together they cover all words.

The benchmark's shingles are written and counted first.  Up to ``SENT_SHINGLES`` of
them are sent to all tasks, so that only places where a document shares a shingle
with the benchmark go on, and the rest of the corpus is read but never moved.  Of
a larger benchmark, both sides meet in a shuffle.  The shared places grow with the
corpus and compress well on disk, so they are always joined by a shuffle: judged by
their file size, Spark would gather them all in the driver to send them to each task.

Defined results: NULL texts have no words; an item without words has no
window; rows that repeat a document get equal results.  Shingles are compared by
64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import stored
from .locator import unused_name

WINDOW = 10
SHINGLE = 5
SENT_SHINGLES = 1 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of ASCII letters, digits and anything beyond ASCII; only A-Z are lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(plain, _BETWEEN), "")


def shingles(tokens: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(size))))


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item_id, window, length, size, hashes): each window's shingles, of ``size`` words."""
    items = benchmark.select("item_id", words(F.col("text")).alias("tokens")).filter(F.size("tokens") > 0)
    items = items.withColumn("length", F.least(F.size("tokens"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("tokens") - F.col("length") + 1)
    each = items.select("item_id", "length", "tokens", F.explode(starts).alias("at")).select(
        "item_id",
        F.col("at").alias("window"),
        "length",
        F.least("length", F.lit(SHINGLE)).alias("size"),
        F.slice("tokens", F.col("at"), F.col("length")).alias("tokens"),
    )
    hashes = F.lit(None).cast("array<bigint>")
    for size in range(1, SHINGLE + 1):
        hashes = F.when(F.col("size") == size, shingles(F.col("tokens"), size)).otherwise(hashes)
    return each.select("item_id", "window", "length", "size", hashes.alias("hashes"))


def _shared_places(tokens: DataFrame, known: DataFrame) -> DataFrame | None:
    """(doc, n_words, at, hash): where the words of a document form one of the ``known`` shingles (size, hash)."""
    shared = None
    for size, n_known in sorted(known.groupBy("size").count().collect()):
        hashes = known.filter(F.col("size") == size).select("hash")
        places = tokens.select(
            "doc", F.size("tokens").alias("n_words"), F.posexplode(shingles(F.col("tokens"), size)).alias("at", "hash")
        ).join(F.broadcast(hashes) if n_known <= SENT_SHINGLES else hashes, "hash")
        shared = places if shared is None else shared.unionByName(places)
    return shared


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    One row per occurrence: doc (a struct naming the document), start (word, from 0), length, item_id.
    """
    windows, _ = stored(_windows(benchmark, window), "windows")
    known, _ = stored(windows.select("size", F.explode("hashes").alias("hash")).distinct(), "shingles")
    tokens = docs.select(_document(), words(F.col("text")).alias("tokens"))
    shared = _shared_places(tokens, known)
    if shared is None:
        return tokens.select("doc", F.lit(0).alias("start"), F.lit(0).alias("length")).join(
            benchmark.select("item_id").limit(0), F.lit(False)
        )
    shared, _ = stored(shared, "shared")

    middle = range(SHINGLE, window - SHINGLE, SHINGLE)
    frequency = shared.groupBy("hash").count()
    prefixes = (
        windows.select("*", F.posexplode("hashes").alias("offset", "hash"))
        .join(frequency, "hash", "left")
        .groupBy("item_id", "window", "length", "size", "hashes")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "hash")).alias("rarest"))
        .filter("rarest.count > 0")
        .select(
            "item_id",
            "length",
            F.col("rarest.hash").alias("hash"),
            F.col("rarest.offset").alias("offset"),
            F.get("hashes", F.lit(0)).alias("first"),
            F.element_at("hashes", -1).alias("last"),
            (F.size("hashes") - 1).alias("last_offset"),
            *(F.get("hashes", F.least(F.lit(k), F.size("hashes") - 1)).alias(f"hash_{k}") for k in middle),
        )
    )
    start = F.col("at") - F.col("offset")
    between = [(start + F.least(F.lit(k), F.col("last_offset"))).alias(f"at_{k}") for k in middle]
    candidates = (
        shared.join(prefixes, "hash")
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select("doc", start.alias("start"), "length", "item_id", "first", "last", (start + F.col("last_offset")).alias("end"), *(f"hash_{k}" for k in middle), *between)
        .distinct()
    )
    place = shared.select("doc", "at", "hash").distinct().hint("merge")
    begins = place.select("doc", F.col("at").alias("start"), F.col("hash").alias("first"))
    ends = place.select("doc", F.col("at").alias("end"), F.col("hash").alias("last"))
    for k in middle:
        inner = place.select("doc", F.col("at").alias(f"at_{k}"), F.col("hash").alias(f"hash_{k}"))
        candidates = candidates.join(inner, ["doc", f"at_{k}", f"hash_{k}"], "left_semi")
    return (
        candidates.join(begins, ["doc", "start", "first"], "left_semi")
        .join(ends, ["doc", "end", "last"], "left_semi")
        .select("doc", "start", "length", "item_id")
    )


def _document() -> Column:
    """What tells documents apart, repeated ids included."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: doc, n_words, n_hit (words in any window), items (sorted ids as text)."""
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["start"] + s["length"]).alias("end"),
            (seen["words"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(seen["end"], s["start"]))).alias(
                "words"
            ),
        ),
        lambda seen: seen["words"],
    )
    hits = (
        find_passages(docs, benchmark, window)
        .groupBy("doc")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.collect_set(F.col("item_id").cast("string")).alias("items"),
        )
        .select("doc", covered.alias("n_hit"), F.array_sort("items").alias("items"))
    )
    return (
        docs.select(_document(), F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
        .join(hits, "doc", "left")
        .select(
            "doc",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no window of ``benchmark``."""
    name = unused_name(docs, "_doc")
    found = find_passages(docs, benchmark, window).select(F.col("doc").alias(name)).distinct()
    return docs.withColumn(name, _document()).join(found, name, "left_anti").drop(name)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages per document.

    One row per row of ``documents``: doc_id, n_words, n_hit, n_items,
    items_sha256 (of the sorted, comma-joined item ids) and contaminated.
    """
    found = contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
