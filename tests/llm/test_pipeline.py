"""The stages that turn documents into training sequences. All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cobbler.llm import overlap, packing
from cobbler.llm.scratch import Scratch


def test_exact_copies_are_kept_once(spark):
    text = "one two three four five six seven eight"
    other = "a text that no row with an id has got"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, other), (None, other), (3, ""), (4, ""), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, text), (None, other), (3, ""), (4, ""), (5, None)], key=str)


def test_sequences_carry_their_token_ids(spark):
    docs = spark.createDataFrame([(1, "some words to pack"), (2, "long " * 5000)], "doc_id long, text string")
    got = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len(got) == 4 and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in got)


@pytest.mark.parametrize("largest, width", [(255, 2), (1 << 16, 4)])
def test_stored_ids_are_as_narrow_as_the_vocabulary_allows(spark, tmp_path, largest, width):
    import base64

    ranks = [f"{base64.b64encode(bytes([b])).decode()} {b if b < 255 else largest}" for b in range(256)]
    (tmp_path / "ranks").write_text("\n".join(ranks))
    docs = spark.createDataFrame([(1, "some words"), (2, "long " * 50), (3, "")], "doc_id long, text string")
    stored = packing.tokenised(docs, str(tmp_path / "ranks"), 64, with_ids=True).collect()
    assert stored and all(len(r.ids) == width * r.length for r in stored)
    packed = packing.pack(docs, 64, str(tmp_path / "ranks"), with_ids=True).collect()
    assert len(packed) == len(stored) and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)


def test_sets_that_meet_in_many_lists_are_paired_once(spark):
    one = "array(struct(id % 3 key, 100 n, 0 pos, 99 rest, 1L label, 0.3D distance))"
    more = "transform(sequence(10L, 14L), k -> struct(k key, 100 n, 0 pos, 99 rest, if(k = 14, 1L, 2L) label, 0.3D distance))"
    block = lambda leader: f"struct({leader}L leader, 0L band, 0L place, 0L part)"
    blocks = spark.range(30).selectExpr("0.5D apart", f"{one} sets_a", f"{more} sets_b", f"{block(1)} block_a", f"{block(2)} block_b")
    swapped = blocks.selectExpr("apart", "sets_b sets_a", "sets_a sets_b", "block_b block_a", "block_a block_b")
    for found in (blocks, swapped):
        pairs = overlap._open_pairs(found, 75, 0.25)
        assert sorted(map(tuple, pairs.collect())) == [(a, b) for a in range(3) for b in range(10, 14)]


def test_compared_pairs_leave_no_shingles_behind(spark):
    scratch = Scratch(spark, "test")
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (2, text + " more")], "doc_id long, text string")
    sets = docs.mapInArrow(overlap._described(75, spark.sparkContext.broadcast(overlap.common_shingles(docs))), "doc_id long, n int, key long, rare int, sketch array<long>, prefix array<long>")
    first = scratch.keep(sets.select("key", "n", "sketch", F.col("doc_id").alias("first_id")))
    pair = first.agg(F.min("key").alias("a"), F.max("key").alias("b"))
    assert [r.linked for r in overlap._Comparer(docs, first, 75, scratch)(pair).collect()] == [True]
    assert len(os.listdir(scratch.root.removeprefix("file:"))) == 2
