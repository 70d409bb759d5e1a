"""Packed pieces against the tokenizer itself and against the capacity."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.packing import BestFit, cut, pack
from ledgerflow.llm.shards import permuted, read_sequences, write_shards
from ledgerflow.llm.tokens import document_ids, read_vocabulary

# Made-up texts, some longer than a sequence.
TEXTS = ["", None, "Two  words\n", "ünï <|endoftext|> 'll   1234 " * 3, "word " * 5000, "a" * 3000, "x y z " * 682]
SPACES = ["a" + " " * 1_200_000 + "b", "\n" * 20_000 + "\u2003c", " " * 15_000, "x" + "\t " * 9_000 + "\x1cy  z"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_ids_are_those_of_the_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in TEXTS + SPACES:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert document_ids(vocabulary, text).tolist() == expected


def test_pieces_are_cut_only_beyond_the_capacity():
    for n in (1, 9, 10, 11, 20, 25):
        pieces = cut(np.arange(n, dtype="<u4"), 10)
        assert sum(p[2] for p in pieces) == n
        assert all(p[2] == 10 for p in pieces[1:]) and pieces[0][2] == (n % 10 or 10)


def test_packing_is_gapless_and_tight(spark, vocabulary):
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack(docs, vocabulary).toPandas()
    assert set(packed["doc_id"]) == set(range(len(rows)))
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 2048


def test_full_house_closes_the_fullest():
    packer = BestFit(capacity=10, open_sequences=2)
    assert [packer.place(n) for n in (6, 7, 8, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6)]
    assert packer.place(3) == (3, 0)


def test_slots_are_a_permutation():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(permuted(np.arange(size), size)) == list(range(size))
    assert (permuted(np.arange(1000), 1000, 1) != permuted(np.arange(1000), 1000, 2)).any()


def test_shards_hold_every_token_and_can_be_entered_anywhere(spark, vocabulary, tmp_path):
    texts = TEXTS * 2
    random.Random(1).shuffle(texts)
    spark.createDataFrame([(t,) for t in texts], "text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    manifest = write_shards(docs, vocabulary, f"{tmp_path}/shards", length=16, per_shard=50).toPandas()
    everything = read_sequences(f"{tmp_path}/shards", 0, 10**6, 16, 50)
    assert sorted(manifest["slot"]) == list(range(len(everything)))
    expected = np.bincount(np.concatenate([document_ids(vocabulary, t) for t in texts]), minlength=50257)
    got = np.bincount(everything.ravel(), minlength=50257)
    assert (got[1:] == expected[1:]).all() and 0 <= got[0] - expected[0] < 16 * docs.rdd.getNumPartitions()
    assert (read_sequences(f"{tmp_path}/shards", 47, 9, 16, 50) == everything[47:56]).all()


def test_shards_lie_where_their_slots_say(spark, vocabulary, tmp_path):
    spark.createDataFrame([(f"text {i} " * 40,) for i in range(60)], "text string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    manifest = write_shards(docs, vocabulary, f"{tmp_path}/shards", length=16, per_shard=20).collect()
    for row in manifest:
        assert row["shard"] == row["slot"] // 20 and row["byte_offset"] == row["slot"] % 20 * 32
        with open(f"{tmp_path}/shards/shard-{row['shard']:06d}.bin", "rb") as f:
            f.seek(row["byte_offset"])
            assert zlib.crc32(f.read(32)) == row["ids_crc32"]


def test_empty_tables_and_large_vocabularies(spark, vocabulary, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none")
    none = spark.read.parquet(f"{tmp_path}/none")
    assert write_shards(none, vocabulary, f"{tmp_path}/shards").count() == 0
    assert pack(none, vocabulary).count() == 0
    one_more = b"%s %d\n" % (base64.b64encode(b"made up"), 1 << 16)
    with pytest.raises(ValueError):
        write_shards(none, vocabulary + one_more, f"{tmp_path}/other")
