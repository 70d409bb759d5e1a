"""Exact deduplication as a stateful stream.

Two texts are equal when they are identical after every white space character
is deleted.  Each row's fingerprint (digest of the normalised text, length,
id, and a locator of its content) goes through a streaming aggregation whose
state lives on disk and never expires: per digest it retains the row to keep,
its locator and the number of rows seen.  Copies meet before the shuffle, so a
text with very many copies costs no more than any other.

A digest only proposes a match.  For every digest seen more than once the full
texts are read back through their locators and compared; texts that merely
share a digest are regrouped by their bytes.

Defined results: a NULL text counts as empty, and empty texts are equal to each
other.  Of equal texts the one with the most characters stays, then the
smallest id, a NULL id last; of fully repeated rows exactly one stays.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import new_path, stored
from .locator import chosen_rows, with_locator

WHITE_SPACE = " \t\n\x0b\x0c\r"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text without white space; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _retained(fingerprints: DataFrame, path: str) -> DataFrame:
    """Per digest, the row to keep and the number of rows, from a stream over ``path``."""
    spark = fingerprints.sparkSession
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    changes = new_path(spark, "retained")
    seen = (
        session.readStream.schema(fingerprints.schema)
        .parquet(path)
        .groupBy("digest")
        .agg(F.min("rank").alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    )

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    query = (
        seen.writeStream.outputMode("update")
        .option("checkpointLocation", new_path(spark, "dedup-state"))
        .trigger(availableNow=True)
        .foreachBatch(save)
        .start()
    )
    query.awaitTermination()
    rank = fingerprints.schema["rank"].dataType.simpleString()
    updates = spark.read.schema(f"digest string, keeper {rank}, group_size bigint, batch int").parquet(changes)
    return updates.groupBy("digest").agg(
        F.max_by("keeper", "group_size").alias("keeper"), F.max("group_size").alias("group_size")
    )


def _groups(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(digest, rank, keeper, group_size) per row of ``docs``, which has a locator."""
    text = normalised(F.col("text"))
    rank = F.struct(
        (-F.length(F.coalesce("text", F.lit("")))).alias("longest"),
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.col("_at").alias("at"),
    )
    fingerprints, path = stored(docs.select(digest(text).alias("digest"), rank.alias("rank")), "fingerprints")
    if fingerprints.isEmpty():
        return fingerprints.select("*", F.col("rank").alias("keeper"), F.lit(1).cast("bigint").alias("group_size"))
    proposed, _ = stored(fingerprints.join(_retained(fingerprints, path), "digest"), "proposed")

    hits = proposed.filter("group_size > 1").select("digest", "rank", F.col("rank.at").alias("_at"))
    read_back = docs.select("_at", "text").join(hits, "_at").select("digest", "rank", text.alias("body"))
    alike = read_back.groupBy("digest", "body").agg(F.lit(1).alias("one")).groupBy("digest").count()
    clashes, _ = stored(alike.filter("count > 1").select("digest"), "clashes")
    if clashes.isEmpty():
        return proposed
    apart = read_back.join(clashes, "digest")
    by_text = apart.groupBy("digest", "body").agg(F.min("rank").alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    return proposed.join(clashes, "digest", "left_anti").unionByName(
        apart.join(by_text, ["digest", "body"]).select("digest", "rank", "keeper", "group_size")
    )


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, digest."""
    return _groups(with_locator(docs.select("doc_id", "text")), digest).select(
        F.col("rank.doc_id").alias("doc_id"),
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.at") == F.col("keeper.at")).alias("kept"),
        "digest",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    staying = F.col("rank.at") == F.col("keeper.at")
    return chosen_rows(docs, lambda d: _groups(d, sha256).filter(staying).select(F.col("rank.at").alias("_at")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each document, dropped ones included.

    One row per row of ``documents``: doc_id, keep_id, group_size, kept and
    text_sha256, the digest of the text without white space.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return duplicate_groups(docs).withColumnRenamed("digest", "text_sha256")
