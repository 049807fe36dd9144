"""Draws the documents that are most like a target collection, by importance resampling.

Words fall into a fixed number of buckets. How much more frequent a bucket is in the
target than in the corpus gives its gain, and a document's weight is the mean gain of
its words, read from one array. Adding Gumbel noise to the weights makes the highest
scores a sample without replacement in proportion to the weights.

The lowest score that is drawn is found by quickselect on the cluster: each round
takes random rows as pivots, counts the rows before, at and after them, and goes on
between the two that enclose the place looked for. Only the drawn rows are sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobbler.llm.scratch import Scratch

BUCKETS = 10_000
#: Letters, digits and everything beyond ASCII; capitals are made small first.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Random pivots of one round.
PIVOTS = 32
#: Different words whose buckets a task remembers.
REMEMBERED = 1 << 19
_CAPITALS = {k: k + 32 for k in range(65, 91)}


class Buckets(dict):
    """The bucket of each word seen, worked out once."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode()) % BUCKETS
        return bucket

    def of(self, text: str | None) -> np.ndarray:
        """The buckets of all words of a text, in order."""
        text = text or ""
        found = WORD.findall(text.lower() if text.isascii() else text.translate(_CAPITALS))
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, total = Buckets(), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):  # one text at a time as a Python string
            total += np.bincount(known.of(text.as_py()), minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.record_batch({"bucket": used, "n": total[used]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each bucket over the whole column ``text``."""
    rows = texts.select("text").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:  # one row for each bucket at most
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in the target over that in the corpus, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((int(b) + 1) * s / ((int(a) + 1) * t))) for a, b in zip(corpus, target)], np.int64)


def weights(docs: DataFrame, gain: np.ndarray) -> Column:
    """A column with ``n_features``, the number of words of ``text``, and ``weight``, their mean gain rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)  # one number for each bucket

    @F.arrow_udf("n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        known, out = Buckets(), np.zeros((2, len(texts)), np.int64)
        for k, text in enumerate(texts):
            own = known.of(text.as_py())
            out[:, k] = len(own), int(shared.value[own].sum()) // max(len(own), 1)
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["n_features", "weight"])

    return weigh(F.col("text"))


def gumbel(name: Column, seed: int) -> Column:
    """A thousand times the Gumbel noise of a row, from a checksum of the seed and the row's name."""
    code = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((code + 0.5) / 2.0**32))).cast("long")


def kth_key(keys: DataFrame, k: int) -> tuple[int, int] | None:
    """The ``k``-th smallest row of two whole-number columns ``a`` and ``b`` without nulls; None if there are fewer."""
    rest, before, turn = keys, 0, 0
    while k > 0:
        turn += 1
        pivots = sorted({(r.a, r.b) for r in rest.orderBy(F.xxhash64("a", "b", F.lit(turn))).limit(PIVOTS).collect()})
        if not pivots:
            return None
        at = [F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in pivots]
        key = F.struct("a", "b")
        counts = rest.agg(*(F.count_if(key < p).alias(f"less{i}") for i, p in enumerate(at)), *(F.count_if(key == p).alias(f"same{i}") for i, p in enumerate(at))).first()
        low = high = None
        lowest = 0
        for i, pivot in enumerate(pivots):
            less, same = counts[f"less{i}"], counts[f"same{i}"]
            if before + less < k <= before + less + same:
                return pivot
            if before + less + same < k:
                low, lowest = at[i], less + same
            elif high is None:
                high = at[i]
        before += lowest
        rest = rest if low is None else rest.where(key > low)
        rest = rest if high is None else rest.where(key < high)
    return None


def ranked(rows: DataFrame, order: list[Column], scratch: Scratch) -> DataFrame:
    """The rows with ``rank``, their place from 1 in a sort over the whole cluster."""
    placed = scratch.keep(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # one row for each sorted partition
    before = accumulate((n for _, n in sizes), initial=0)
    offsets = placed.sparkSession.createDataFrame([(part, offset) for (part, _), offset in zip(sizes, before)], "part long, offset long")
    placed = placed.withColumn("part", part).join(F.broadcast(offsets), "part")
    return placed.withColumn("rank", F.col("offset") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("at", "part", "offset")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least`` words, by likeness to ``target``.

    ``docs`` needs ``doc_id``, a whole number, and ``text``, ``target`` only ``text``; other
    columns are ignored. Returns for every document ``doc_id``, ``n_features`` (its words),
    ``weight``, ``score`` (the weight plus the noise) and ``rank``: 1, 2, 3 for the drawn ones
    by falling score, ties to the smaller id, and null for the others. A null text has no
    words and weight 0. A document without an id has no score and takes no part in the draw.
    Rows that repeat an id are drawn one by one. An empty target prefers the rarer buckets.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), weights(docs, gain).alias("w")).select("doc_id", "w.*")
    scored = scratch.keep(scored.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)))
    able = F.col("doc_id").isNotNull() & (F.col("n_features") >= least)
    drawn = scored.where(able).count() * percent // 100
    last = kth_key(scored.where(able).select((-F.col("score")).alias("a"), F.col("doc_id").alias("b")), drawn)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    inside = able & ((F.col("score") > -last[0]) | ((F.col("score") == -last[0]) & (F.col("doc_id") <= last[1])))
    winners = ranked(scored.where(inside), [F.desc("score"), F.col("doc_id")], scratch)
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return winners.select(*scored.columns, "rank").unionByName(scored.where(~inside).withColumn("rank", F.lit(None).cast("long")))
