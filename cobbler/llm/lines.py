"""Removal of line blocks that an earlier document already has.

Documents meet through what they share, and everything that several documents have
points to the first of them, so a line in a third of all documents costs a row for
each and no pairs among them. This is done for two things:

* The shortest runs of lines with enough words for a block. Each run that an earlier
  document has is deleted, and together they cover every such block without a gap.
* Single lines. A document's runs of shared lines name a few earlier documents, mainly
  by their rare lines.

The first holders of both are aligned with the document by a patience diff, which also
finds blocks that have further lines in between in the earlier document. A block needs
enough words within one earlier document. Blank lines count for nothing in this: a block goes on over them,
however many there are in either document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from cobbler.llm.scratch import Scratch
from cobbler.session import use_small_batches

#: Words of a run that one earlier document must be first with to be aligned.
EVIDENCE = 8

#: Base of the polynomial hash of a run of lines, and its inverse, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_RUN = StructType().add("start", IntegerType()).add("end", IntegerType()).add("run", LongType())
_EARLIER = StructType().add("id", LongType()).add("key", LongType())


def _rising(values: list[int]) -> list[int]:
    """Indices of a longest strictly rising subsequence (patience sorting)."""
    tops, piles, back = [], [], [-1] * len(values)
    for i, v in enumerate(values):
        at = bisect_left(tops, v)
        back[i] = piles[at - 1] if at else -1
        tops[at : at + 1], piles[at : at + 1] = [v], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def patience(old: list[int], new: list[int]) -> list[int]:
    """Positions in ``new`` of the lines that a patience diff aligns with ``old``."""
    found, open_ = [], [(0, len(old), 0, len(new))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and old[a] == new[c]:
            found.append(c)
            a, c = a + 1, c + 1
        while a < b and c < d and old[b - 1] == new[d - 1]:
            b, d = b - 1, d - 1
            found.append(d)
        if a == b or c == d:
            continue
        times_old, times_new = Counter(old[a:b]), Counter(new[c:d])
        once = {line: i for i, line in enumerate(old[a:b], a) if times_old[line] == 1 == times_new.get(line)}
        anchors = [(once[line], j) for j, line in enumerate(new[c:d], c) if line in once]
        for k in _rising([i for i, _ in anchors]):
            i, j = anchors[k]
            open_.append((a, i, c, j))
            found.append(j)
            a, c = i + 1, j + 1
        if anchors:
            open_.append((a, b, c, d))
    return sorted(found)


def runs(places: list[int]) -> list[tuple[int, int]]:
    """Start and end of the runs of consecutive numbers in a sorted list."""
    cuts = [0, *(k for k in range(1, len(places)) if places[k] != places[k - 1] + 1), len(places)]
    return [(places[a], places[b - 1] + 1) for a, b in zip(cuts, cuts[1:]) if b > a]


def _partners(min_words: int):
    """Earlier documents to align with, from the lines that an earlier one was first to have."""

    @F.arrow_udf(ArrayType(_EARLIER))
    def choose(shared: pa.Array) -> pa.Array:
        out = []
        for lines in shared.to_pylist():
            lines.sort(key=lambda x: x["pos"])
            places = [x["pos"] for x in lines]
            chosen = set()
            for start, end in runs(places):
                run = lines[bisect_left(places, start) : bisect_left(places, end)]
                if sum(x["words"] for x in run) >= min_words:
                    rarest = min(run, key=lambda x: (x["docs"], x["pos"]))
                    weight = Counter()
                    for x in run:
                        weight[x["id"], x["key"]] += x["words"]
                    chosen |= {first for first, words in weight.items() if words >= EVIDENCE} | {(rarest["id"], rarest["key"])}
            out.append([{"id": i, "key": k} for i, k in sorted(chosen)])
        return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("key", pa.int64())])))

    return choose


def _shortest_runs(min_words: int):
    """The shortest run of lines with enough words from each line on, and up to each line."""

    @F.arrow_udf(ArrayType(_RUN))
    def choose(lines: pa.Array, words: pa.Array) -> pa.Array:
        bounds = lines.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        hashes = lines.flatten().to_numpy().view(np.uint64)
        total = np.concatenate([[0], np.cumsum(words.flatten().to_numpy(), dtype=np.int64)])
        at, doc = np.arange(len(hashes)), np.repeat(np.arange(len(lines)), np.diff(bounds))
        ends = np.searchsorted(total, total[:-1] + min_words)
        starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
        on, back = ends <= bounds[doc + 1], starts >= bounds[doc]
        start, end = np.unique(np.stack([np.concatenate([at[on], starts[back]]), np.concatenate([ends[on], at[back] + 1])]), axis=1)
        power = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(hashes), base, np.uint64)]), dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power(BASE)[:-1], dtype=np.uint64)])
        run = ((sums[end] - sums[start]) * power(INVERSE)[start]).view(np.int64)
        own = bounds[doc[start]] if len(start) else start
        found = pa.StructArray.from_arrays([pa.array((start - own).astype(np.int32)), pa.array((end - own).astype(np.int32)), pa.array(run)], ["start", "end", "run"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds).astype(np.int32)), found)

    return choose


def _aligned(min_words: int):
    """Runs of lines with enough words that a patience diff aligns, as alternating starts and ends."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def choose(old: pa.Array, new: pa.Array, words: pa.Array) -> pa.Array:
        out = []
        for a, b, counts in zip(old.to_pylist(), new.to_pylist(), words.to_pylist()):
            total = np.cumsum([0, *counts])
            out.append([x for start, end in runs(patience(a, b)) if total[end] - total[start] >= min_words for x in (start, end)])
        return pa.array(out, pa.list_(pa.int32()))

    return choose


@F.arrow_udf(ArrayType(IntegerType()))
def _united(blocks: pa.Array, at: pa.Array) -> pa.Array:
    """Unite blocks that overlap or touch; starts and ends in turn, as lines of the text."""
    out = []
    for ends, line in zip(blocks.to_pylist(), at.to_pylist()):
        whole = []
        for start, end in sorted(zip(ends[::2], ends[1::2])):
            if whole and start <= whole[-1]:
                whole[-1] = max(whole[-1], end)
            else:
                whole += [start, end]
        out.append([line[x - 1] + 1 if k % 2 else line[x] for k, x in enumerate(whole)])
    return pa.array(out, pa.list_(pa.int32()))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def remove_repeated_lines(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Delete blocks of lines with ``min_words`` words or more that an earlier document has too.

    ``docs`` needs ``doc_id`` (a whole number that orders the documents) and
    ``text``. All rows and columns are returned, ``text`` without the deleted
    lines, and ``removed_lines`` with the starts and ends of the deleted blocks in
    turn (empty if none). Lines match if they are equal without blanks at the ends.
    Blank lines within a block are deleted with it, those around it stay.
    Rows with one ``doc_id`` don't delete from each other, and equal rows get equal
    results. Null texts and rows without an id are returned as they are.
    """
    scratch = Scratch(use_small_batches(docs.sparkSession), "repeated-lines")
    key = F.xxhash64("text")
    filled = F.filter(F.transform(_lines(F.col("text")), lambda x, at: F.struct(F.trim(x).alias("line"), at.alias("at"))), lambda x: x["line"] != "")
    coded = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), key.alias("key"), filled.alias("lines"))
    coded = scratch.keep(coded.select(
        "id", "key", F.transform("lines.line", lambda x: F.xxhash64(x)).alias("lines"), F.col("lines.at").alias("at"),
        F.transform("lines.line", lambda x: 1 + F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))).alias("words")))
    each = coded.select("id", "key", F.posexplode(F.arrays_zip("lines", "words")).alias("pos", "x")).select("id", "key", "pos", F.col("x.lines").alias("line"), F.col("x.words").alias("words"))
    firsts = each.groupBy("line").agg(F.min(F.struct("id", "key")).alias("first"), F.max("id").alias("last"), F.count("*").alias("docs"))
    firsts = scratch.keep(firsts.where("first.id < last").drop("last"))
    shared = each.join(firsts, "line").where("first.id < id")
    shared = shared.groupBy("id", "key").agg(F.collect_list(F.struct("pos", "words", "docs", F.col("first.id").alias("id"), F.col("first.key").alias("key"))).alias("shared"))
    named = shared.select("id", "key", F.explode(_partners(min_words)("shared")).alias("old"))

    held = coded.select("id", "key", F.inline(_shortest_runs(min_words)("lines", "words")))
    holders = held.groupBy("run").agg(F.min(F.struct("id", "key")).alias("old"), F.max("id").alias("last")).where("old.id < last").drop("last")
    held = scratch.keep(held.join(holders, "run").where("old.id < id").select("id", "key", "start", "end", "old"))
    pairs = scratch.keep(named.unionByName(held.select("id", "key", "old")).distinct().select("id", "key", F.col("old.id").alias("old_id"), F.col("old.key").alias("old_key")))

    single = coded.dropDuplicates(["id", "key"])
    single = scratch.keep(single)
    olds = single.select(F.col("id").alias("old_id"), F.col("key").alias("old_key"), F.col("lines").alias("old_lines"))
    aligned = pairs.join(olds, ["old_id", "old_key"]).join(single.select("id", "key", "lines", "words"), ["id", "key"])
    aligned = aligned.select("id", "key", _aligned(min_words)("old_lines", "lines", "words").alias("ends")).where(F.size("ends") > 0)
    ends = aligned.unionByName(held.select("id", "key", F.array("start", "end").alias("ends")))
    ends = ends.groupBy("id", "key").agg(F.flatten(F.collect_set("ends")).alias("ends"))
    blocks = ends.join(single.select("id", "key", "at"), ["id", "key"]).select("id", "key", _united("ends", "at").alias("removed_lines"))
    blocks = scratch.keep(blocks.where(F.size("removed_lines") > 0))

    named = blocks.select(F.col("id").alias("__id"), F.col("key").alias("__key"), F.col("removed_lines").alias("__blocks"))
    # Blocks grow with the documents, so they are never broadcast, at any size.
    found = docs.drop("removed_lines").join(named.hint("merge"), (F.col("doc_id") == F.col("__id")) & (key == F.col("__key")), "left")
    starts = F.expr("filter(__blocks, (x, i) -> i % 2 = 0)")
    inside = lambda at: F.exists(F.zip_with(starts, F.expr("filter(__blocks, (x, i) -> i % 2 = 1)"), lambda a, b: (a <= at) & (at < b)), lambda x: x)
    left = F.array_join(F.filter(_lines(F.col("text")), lambda _, at: ~inside(at)), "\n")
    found = found.withColumn("text", F.when(F.col("__blocks").isNotNull(), left).otherwise(F.col("text")))
    return found.withColumn("removed_lines", F.coalesce("__blocks", F.expr("cast(array() as array<int>)"))).drop("__id", "__key", "__blocks")
