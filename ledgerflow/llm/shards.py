"""Training-order shards: shuffled fixed-length token sequences in binary files.

Texts are joined into one stream of token ids per input split and cut into
sequences of equal length.  A keyed permutation gives every sequence a slot in
the global training order: a Feistel network over the next power of four, which
is applied again while its value lies beyond the last sequence.  It needs no
table and no sort of random keys, and the same key always gives the same order.

Ranges of slots then go to tasks that write shards of fixed stride: the
sequence at slot s lies in shard s // per_shard, at byte (s % per_shard) *
stride.  A trainer reads sequentially and resumes at any slot by seeking.

A shard is written under another name and then moved, so a task that is
repeated after an executor was lost leaves one whole file.  Only the end of an
input split is padded, with the separator.  An empty table gives no shard.
NULL texts are empty, so only their separator is written; repeated rows are all
written.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import new_path, stored
from .tokens import SEPARATOR, document_ids, encoder, number_of_ids, read_vocabulary

LENGTH = 2048
PER_SHARD = 4096
KEY = 20240229
MOST_TASKS = 20_000
DTYPE = "<u2"


def permuted(index: np.ndarray, size: int, key: int = KEY, rounds: int = 4) -> np.ndarray:
    """Slots of ``index`` under a keyed bijection of range(size)."""
    half = np.uint64(max((max(size - 1, 1).bit_length() + 1) // 2, 1))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(1 << 63, size=rounds, dtype=np.uint64)
    slots = np.asarray(index, np.uint64).copy()
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> half, slots[walking] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[walking] = (left << half) | right
        walking = slots >= size
    return slots.astype(np.int64)


def _sequences(texts: Iterator[pd.DataFrame], vocabulary: bytes, length: int) -> Iterator[np.ndarray]:
    """The joined ids of all texts, some sequences (rows, length) at a time; the last is padded."""
    rest: list[np.ndarray] = []
    waiting = 0
    for batch in texts:
        for text in batch["text"]:
            rest.append(document_ids(vocabulary, text))
            waiting += len(rest[-1])
            if waiting >= 256 * length:
                ids = np.concatenate(rest)
                whole = len(ids) // length * length
                yield ids[:whole].reshape(-1, length)
                rest, waiting = [ids[whole:]], len(ids) - whole
    if waiting:
        ids = np.concatenate(rest)
        yield np.pad(ids, (0, -len(ids) % length), constant_values=SEPARATOR).reshape(-1, length)


def write_shards(
    docs: DataFrame, vocabulary: bytes, path: str, length: int = LENGTH, per_shard: int = PER_SHARD, key: int = KEY
) -> DataFrame:
    """Write ``docs`` (text) below ``path``; one row per sequence: slot, shard, byte_offset, ids_crc32.

    ``docs`` must be read straight from files: it is read twice, first to count
    the sequences of every split, then to place them.
    """
    if encoder(vocabulary).max_token_value > np.iinfo(DTYPE).max:
        raise ValueError(f"ids of this vocabulary do not fit into {DTYPE}")
    texts = docs.select("text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = sum(number_of_ids(vocabulary, text) for batch in batches for text in batch["text"])
        yield pd.DataFrame({"split": [TaskContext.get().partitionId()], "n": [-(-tokens // length)]})

    counts = dict(texts.mapInPandas(count, "split int, n bigint").collect())
    splits = sorted(counts)
    starts = dict(zip(splits, np.cumsum([0, *(counts[s] for s in splits)]).tolist()))
    total = sum(counts.values())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = TaskContext.get().partitionId()
        at = starts[split]
        for ids in _sequences(batches, vocabulary, length):
            slots = permuted(np.arange(at, at + len(ids)), total, key)
            at += len(ids)
            yield pd.DataFrame({"slot": slots, "shard": slots // per_shard, "ids": [r.astype(DTYPE).tobytes() for r in ids]})
        if at != starts[split] + counts[split]:
            raise RuntimeError("the input was split otherwise at the second reading")

    stride = length * np.dtype(DTYPE).itemsize

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(path)
        store.create_dir(root)
        out, name, unfinished = None, "", ""

        def finish() -> None:
            if out:
                out.close()
                store.move(unfinished, name)

        for batch in batches:
            for shard, rows in batch.groupby("shard", sort=True):
                following = f"{root}/shard-{shard:06d}.bin"
                if following != name:
                    finish()
                    name, unfinished = following, f"{following}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(unfinished)
                out.write(b"".join(rows["ids"]))
            yield pd.DataFrame(
                {
                    "slot": batch["slot"],
                    "shard": batch["shard"],
                    "byte_offset": batch["slot"] % per_shard * stride,
                    "ids_crc32": [zlib.crc32(i) for i in batch["ids"]],
                }
            )
        finish()

    shards = max(-(-total // per_shard), 1)
    tasks = min(shards, MOST_TASKS)
    written = (
        texts.mapInPandas(place, "slot bigint, shard bigint, ids binary")
        .repartitionById(tasks, F.expr(f"CAST(shard * {tasks} div {shards} AS INT)"))
        .sortWithinPartitions("slot")
        .mapInPandas(write, "slot bigint, shard bigint, byte_offset bigint, ids_crc32 bigint")
    )
    return stored(written, "manifest")[0]


def read_sequences(path: str, start: int, count: int, length: int = LENGTH, per_shard: int = PER_SHARD) -> np.ndarray:
    """Up to ``count`` sequences from slot ``start`` on, by seeking in the shards."""
    store, root = fs.FileSystem.from_uri(path)
    stride, found = length * np.dtype(DTYPE).itemsize, []
    while count > 0:
        name = f"{root}/shard-{start // per_shard:06d}.bin"
        if store.get_file_info(name).type == fs.FileType.NotFound:
            break
        with store.open_input_file(name) as f:
            f.seek(start % per_shard * stride)
            here = np.frombuffer(f.read(min(count, per_shard - start % per_shard) * stride), DTYPE).reshape(-1, length)
        if not len(here):
            break
        found.append(here)
        start, count = start + len(here), count - len(here)
    return np.concatenate(found) if found else np.empty((0, length), DTYPE)


def write_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of all documents in training order, below the shared folder.

    One row per sequence: slot, shard, byte_offset, ids_crc32 and the folder of the shards.
    """
    path = new_path(spark, "shards")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return write_shards(docs, read_vocabulary(), path).withColumn("folder", F.lit(path))
