"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces after a first,
possibly shorter one; all others stay whole.  Each task then packs its pieces
batch by batch, longest first: a piece goes into the open sequence that it fills
best, and open sequences stay open for later batches.  The
open sequences are found through a bitset keyed by free space, and their number
is fixed; if one more is needed, the fullest is closed.  Memory is therefore
bounded, whatever the number of documents.

A NULL text counts as empty and takes one token, the separator.  Repeated rows
are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.scratch import stored
from .tokens import document_ids, read_vocabulary

CAPACITY = 2048
OPEN_SEQUENCES = 8192


class BestFit:
    """Online packing with a fixed number of open sequences."""

    def __init__(self, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES):
        self.capacity = capacity
        self.open_sequences = open_sequences
        self.started = 0
        self._open = 0
        self._free = 0
        self._by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        """Remove and return an open sequence with exactly ``free`` tokens left."""
        sequence = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free ^= 1 << free
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens."""
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._open == self.open_sequences:
                self._take((self._free & -self._free).bit_length() - 1)
            free, sequence = self.capacity, self.started
            self.started += 1
        if free > length:
            self._by_free[free - length].append(sequence)
            self._free |= 1 << (free - length)
            self._open += 1
        return sequence, self.capacity - free


def cut(ids: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32 of the ids) of a document's pieces."""
    first = len(ids) % capacity or capacity
    bounds = [0, *range(first, len(ids) + 1, capacity)]
    return [
        (i, start, end - start, zlib.crc32(ids[start:end].tobytes()))
        for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
    ]


def pieces_of(text: Column, vocabulary: bytes, capacity: int = CAPACITY) -> Column:
    """Array of the pieces (piece, start, length, ids_crc32) of a text."""

    @F.pandas_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: pd.Series) -> pd.Series:
        names = ("piece", "start", "length", "ids_crc32")
        return pd.Series([[dict(zip(names, p)) for p in cut(document_ids(vocabulary, t), capacity)] for t in texts])

    return pieces(text)


def pack(
    docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their place: sequence_id and offset.

    Ids of sequences are unique but not dense.
    """
    pieces, _ = stored(
        docs.select("doc_id", F.explode(pieces_of(F.col("text"), vocabulary, capacity)).alias("p")).select(
            "doc_id", "p.*"
        ),
        "pieces",
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = BestFit(capacity, open_sequences)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            batch = batch.sort_values(["length", "ids_crc32"], ascending=False, kind="stable")
            places = [packer.place(n) for n in batch["length"].tolist()]
            yield batch.assign(
                sequence_id=np.array([base + s for s, _ in places], np.int64),
                offset=np.array([o for _, o in places], np.int64),
            )

    places = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")]
    schema = T.StructType(pieces.schema.fields + places)
    return stored(pieces.mapInPandas(place, schema), "packed")[0]


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary())
