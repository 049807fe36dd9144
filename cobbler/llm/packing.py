"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences.

Documents of one token length are alike to the packer, so it places whole runs of
them: the plan needs only the number of pieces of each length, whatever the size
of the corpus. A segment tree over remaining capacities finds the tightest open
sequence for a run in logarithmic time. The runs then go back to the executors,
where each piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from cobbler.llm.scratch import Scratch
from cobbler.llm.texts import release, slices
from cobbler.session import use_small_batches

#: The split pattern that belongs to the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
#: A run of white space (as the split pattern sees it) that is too long to backtrack over.
LONG = 1 << 16
LONG_SPACE = re.compile(rf"[^\S\x1c-\x1f]{{{LONG},}}")


def _encoder(ranks: bytes):
    """A function from a text to its token ids; texts that look like special tokens are ordinary.

    It takes a tenth of a second to make and tens of megabytes, so a task makes its own and drops it.
    """
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    by = cache(lambda pattern: tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=table, special_tokens={}).encode_to_numpy)
    split = by(SPLIT)

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= LONG else ():
            end = run.end() - (run.end() < len(text))  # the pattern leaves the last blank to the next word
            parts += [split(text[at : run.start()]), by(r"\s+")(text[run.start() : end])]
            at = end
        return np.concatenate([*parts, split(text[at:]), [END_ID]]).astype("<u4")

    return encode


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only a first piece may be short."""
    first = len(ids) % capacity or min(capacity, len(ids))
    starts = [0, *range(first, len(ids), capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], len(ids)])]


@F.arrow_udf(BinaryType())
def _widened(lists: pa.Array, lengths: pa.Array) -> pa.Array:
    """Lists of ids of any width as 32-bit numbers."""
    widen = lambda ids, n: np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()
    return pa.array([widen(ids.as_buffer(), n) for ids, n in zip(lists, lengths.to_pylist())], pa.binary())


def tokenised(docs: DataFrame, ranks_path: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """One row for each piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (and ``ids``, little-endian).

    The ids take 16 bits each if the vocabulary allows it, as they are most of what is stored and shuffled.
    """
    with open(ranks_path, "rb") as f:
        vocabulary = f.read()
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the vocabulary file, of fixed size
    narrow = max(int(line.split()[1]) for line in vocabulary.splitlines()) < 1 << 16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks.value)
        for batch in batches:
            for first, texts in slices(batch.column("text")):  # a few megabytes of text at a time
                pieces = []
                for row, text in enumerate(texts, start=first):
                    ids = encode(text.as_py() or "")
                    for k, (a, n) in enumerate(cut(ids, capacity)):
                        part = ids[a : a + n]
                        pieces.append((row, k, a, n, zlib.crc32(part), part.astype("<u2" if narrow else "<u4").tobytes() if with_ids else None))
                rows, *columns = zip(*pieces)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())[: 4 + with_ids]
                yield pa.record_batch([batch.column("doc_id").take(pa.array(rows)), *map(pa.array, columns, kinds)], names)
            release()
        del encode
        release()  # else the worker would hold the encoder's memory in later stages

    shape = StructType([docs.schema["doc_id"]]).add("piece", IntegerType()).add("start", LongType()).add("length", LongType()).add("ids_crc32", LongType())
    shape = shape.add("ids", BinaryType()) if with_ids else shape
    names = shape.fieldNames()
    return docs.select("doc_id", "text").mapInArrow(run, shape)


class Tightest:
    """Open sequences by remaining capacity, with a segment tree of their numbers."""

    def __init__(self, capacity: int):
        self.size = 1 << (capacity + 1).bit_length()
        self.tree = [0] * (2 * self.size)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, left: int, first: int, n: int) -> None:
        """Open ``n`` sequences from number ``first`` on with ``left`` tokens free."""
        if n:
            self.runs.setdefault(left, []).append((first, n))
            self._count(left, n)

    def take(self, left: int) -> tuple[int, int]:
        """Remove and return one run of sequences with ``left`` tokens free."""
        first, n = self.runs[left].pop()
        self._count(left, -n)
        return first, n

    def _count(self, left: int, n: int) -> None:
        at = left + self.size
        while at:
            self.tree[at] += n
            at //= 2

    def fitting(self, length: int) -> int | None:
        """The smallest remaining capacity of an open sequence that ``length`` tokens fit in."""
        at = length + self.size
        if not self.tree[at]:
            while at > 1 and (at % 2 or not self.tree[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at *= 2
                at += not self.tree[at]
        return at - self.size


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length, longest first, each into the tightest open sequence.

    Returns runs (length, rank of the first piece, pieces, first sequence, pieces
    for each sequence, offset of a sequence's first piece).
    """
    open_, plan, opened = Tightest(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            left = open_.fitting(length)
            each = (capacity if left is None else left) // length
            if left is None:
                left, first, n = capacity, opened, -(-rest // each)
                opened += n
            else:
                first, n = open_.take(left)
            full, over = divmod(min(rest, n * each), each)
            plan.append((length, rank, full * each + over, first, each, capacity - left))
            open_.add(left - each * length, first, full)
            open_.add(left - over * length, first + full, 1 if over else 0)
            open_.add(left, first + full + bool(over), n - full - bool(over))
            rank += full * each + over
            rest -= full * each + over
    return plan


def pack(docs: DataFrame, capacity: int = 2048, ranks_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document
    is its token ids and one end id; a null or empty text is the end id alone. Only
    documents longer than ``capacity`` are cut. Returns one row for each piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``, and with ``with_ids`` the ``ids`` as little-endian 32-bit
    numbers. Repeated rows and rows without an id are packed like any other.
    ``ranks_path`` is a byte-level vocabulary as ranks, by default the one in
    ``TOKENIZER_DIR``.
    """
    spark = use_small_batches(docs.sparkSession)
    scratch = Scratch(spark, "packing")
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    deals = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = scratch.keep(tokenised(docs, ranks_path, capacity, with_ids).withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(deals)).cast("int")))
    dealt = scratch.keep(pieces.groupBy("length", "deal").count())
    counts = {r.length: r.n for r in dealt.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # a row for each length
    runs = spark.createDataFrame(best_fit(counts, capacity), "length long, first long, pieces long, sequence long, each long, at long")
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.select("length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "deal").orderBy("doc_id", "piece")) - 1)
    ranked = ranked.join(dealt, ["length", "deal"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(F.broadcast(runs), "length").where("rank >= first and rank < first + pieces")  # runs: bounded by the capacity
    places = [F.expr("sequence + (rank - first) div each").alias("sequence_id"), F.expr("at + (rank - first) % each * length").alias("offset")]
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", *places, *[_widened("ids", "length").alias("ids")] * with_ids)
