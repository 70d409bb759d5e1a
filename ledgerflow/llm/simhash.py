"""Near duplicates by SimHash: fingerprints that differ in few bits, found through shared blocks of bits.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of all its runs of three words.  Fingerprints link when they differ in at most
three bits.  Cut into four blocks, two such fingerprints agree on a whole block,
so only fingerprints that share a block are compared.

A block that very many share, as in a family of near copies, would give all
pairs of that family.  Such a crowd is split instead: the bits beyond the block
are cut into four blocks again, and its members must share one of these as well.
The comparisons of a fingerprint thus stay bounded, however many copies there
are.  Once only three bits are left open, all members of a crowd link anyway, and
one link each is enough.

Equal fingerprints count as one from the start, so exact copies cost nothing.

Defined results: NULL texts and texts without words have fingerprint zero, and it
links like any other.  A text shorter than three words is one run.  Rows that
repeat an id count as documents of their own.
"""

from __future__ import annotations

import string
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.graph import connected_components
from ..sources.scratch import discard, stored

SHINGLE = 3
SEED = 42
BITS = 64
DISTANCE = 3
CROWD = 64

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def fingerprint(text: str | None) -> int:
    """The majority of each bit over the XXH64 hashes of the text's word runs; repeated runs count each time."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())), ">u8", len(starts)
    )
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[part : part + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(text) for text in texts], dtype="int64")


def _close(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= DISTANCE


def _split(members: DataFrame, width: int) -> tuple[DataFrame, int]:
    """``members`` once per block of their ``width`` open bits, the block moved to the key; and the new width."""
    block = width // (DISTANCE + 1)

    def chosen(i: int) -> Column:
        above = (i + 1) * block
        low = F.col("open").bitwiseAND(F.lit((1 << i * block) - 1))
        high = F.shiftleft(F.shiftrightunsigned("open", above), i * block) if above < BITS else F.lit(0)
        shared = F.shiftrightunsigned("open", i * block).bitwiseAND(F.lit((1 << block) - 1))
        return F.struct(
            F.concat("path", F.array(F.lit(i))).alias("path"),
            F.shiftleft("key", block).bitwiseOR(shared).alias("key"),
            low.bitwiseOR(high).cast("bigint").alias("open"),
        )

    each = F.explode(F.array(*(chosen(i) for i in range(DISTANCE + 1))))
    return members.select("print", each.alias("to")).select("print", "to.*"), width - block


def _linked(prints: DataFrame) -> DataFrame:
    """Links (src, dst) between distinct fingerprints (print) that connect all that are connected."""
    spark = prints.sparkSession
    members = prints.select(
        "print", F.array().cast("array<int>").alias("path"), F.lit(0).cast("bigint").alias("key"), F.col("print").alias("open")
    )
    width, links, path = BITS, [], None
    while width > DISTANCE:
        blocks, width = _split(members, width)
        placed, placed_path = stored(blocks, "blocks")
        if path:
            discard(spark, path)
        path = placed_path
        crowds = placed.groupBy("path", "key").agg(F.min("print").alias("first"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWD)
        crowds, _ = stored(crowds, "crowds")
        few = placed.join(crowds, ["path", "key"], "left_anti")
        pairs = few.withColumnRenamed("print", "src").join(few.select("path", "key", F.col("print").alias("dst")), ["path", "key"])
        links.append(stored(pairs.filter((F.col("src") < F.col("dst")) & _close("src", "dst")).select("src", "dst"), "links")[0])
        crowded = placed.join(crowds, ["path", "key"])
        if crowds.isEmpty():
            break
        members = crowded
    else:
        links.append(crowded.select(F.col("first").alias("src"), F.col("print").alias("dst")))
    return reduce(DataFrame.union, links).distinct()


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (signed) and component_id.

    ``component_id`` is the smallest doc_id that links reach, its own included.
    """
    print_of = F.pandas_udf(_fingerprints, "bigint")
    marked, _ = stored(docs.select("doc_id", print_of("text").alias("fingerprint")), "fingerprints")
    prints, _ = stored(marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("least")), "prints")
    components = connected_components(prints.select(F.col("print").alias("node")), _linked(prints.select("print")))
    placed = components.join(prints, F.col("node") == F.col("print"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "component").select(F.col("print").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash near duplicates among all documents.

    One row per row of ``documents``: doc_id, fingerprint (16 hexadecimal digits), component_id.
    """
    found = simhash_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
