"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept, as Parquet, and applies one
operator to all of it.  Stages that filter return whole rows of ``documents``;
the last returns the packed pieces.  Repeated rows count as copies, NULL texts
as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontaminate, exact_dedup, near_dedup, packing, quality, tokens
from ledgerflow.sources.scratch import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the marked ones among them."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality.quality_score(model, F.col("text")) >= quality.THRESHOLD)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each remaining document lies in the training sequences."""
    return packing.pack(docs, tokens.read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
