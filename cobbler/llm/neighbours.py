"""Approximate nearest neighbours by cosine, through an inverted multi-index.

The two halves of the vectors are quantised separately, and pairs of a first and a
second centroid are the cells of the index. A query takes the cells by rising summed
distance from a heap until it has seen a given number of entries, and ranks these by
their exact cosine. That number is measured: a few vectors are compared with all
others, and it is set to what finds the wanted share of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobbler.llm.nearest import usable
from cobbler.llm.scratch import Scratch
from cobbler.llm.vectors import _means, _squares, _unit, multi_sequence

#: Entries of a cell, on average, up to ``CODES`` centroids for each half.
CELL = 32
CODES = 1024
#: Vectors for each centroid that the codebooks are fitted on.
FITTED = 32
#: Vectors that are compared with all others to measure how far a query must look.
PROBES = 256
#: Entries and queries that meet in one task, on average.
BLOCK = 4096


def _best(asked: np.ndarray, stored: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each asked unit vector, the ``k`` stored rows with the largest cosine (ties: the first row) and their cosines."""
    top = np.argsort(-np.round(asked @ stored.T, 12), axis=1, kind="stable")[:, :k]
    return top, np.clip((stored[top] * asked[:, None]).sum(axis=2), -1, 1)  # the same for equal vectors, wherever they are


class Index:
    """Two codebooks, the number of entries in each cell, and how many entries a query looks at."""

    def __init__(self, points: np.ndarray, codes: int):
        dice, self.half = np.random.default_rng(0), points.shape[1] // 2
        self.books = _means(points[:, : self.half], codes, dice), _means(points[:, self.half :], codes, dice)
        self.sizes = np.zeros((len(self.books[0]), len(self.books[1])), np.int64)
        self.wanted = 0

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _squares(points[:, : self.half], self.books[0]), _squares(points[:, self.half :], self.books[1])

    def visited(self, first: np.ndarray, second: np.ndarray) -> dict[int, list[int]]:
        """The second centroids of the cells to visit, by first centroid."""
        found, seen = {}, 0
        for i, j in multi_sequence(first, second, np.inf):
            if self.sizes[i, j]:
                found.setdefault(i, []).append(j)
                seen += self.sizes[i, j]
                if seen >= self.wanted:
                    break
        return found

    def place(self, point: np.ndarray, cells: list[tuple[int, int]]) -> list[int]:
        """How many entries a query sees up to and with each of the cells."""
        first, second = self.distances(point[None])
        cost = first[0][:, None] + second[0]
        order = np.argsort(cost, axis=None, kind="stable")
        seen = np.empty(cost.size, np.int64)
        seen[order] = np.cumsum(self.sizes.ravel()[order])
        return [int(seen[i * cost.shape[1] + j]) for i, j in cells]


def _placed(shared, width: int):
    """Each entry's cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                first, second = shared.value.distances(_unit(batch.column("vector"), width))
                cells = [pa.array(d.argmin(axis=1), pa.int32()) for d in (first, second)]
                yield pa.record_batch([*batch.columns, *cells], [*batch.schema.names, "first", "second"])

    return run


def _probed(probes: np.ndarray, width: int, k: int):
    """Each probe's best entries of a task, with their cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows, cosines = _best(probes, _unit(batch.column("vector"), width), k)
                cells = [batch.column(c).take(pa.array(rows.ravel())) for c in ("first", "second")]
                yield pa.record_batch([np.repeat(np.arange(len(probes)), rows.shape[1]), cosines.ravel(), *cells], ["probe", "cosine", "first", "second"])

    return run


def _going(shared, width: int):
    """The grid rows that a query visits, with the cells it looks at there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            if len(batch):
                found = [index.visited(a, b) for a, b in zip(*index.distances(_unit(batch.column("vector"), width)))]
                part = batch.take(pa.array(np.repeat(np.arange(len(batch)), list(map(len, found)))))
                yield pa.record_batch(
                    [*part.columns, pa.array([i for f in found for i in f], pa.int32()), pa.array([s for f in found for s in f.values()], pa.list_(pa.int32()))],
                    [*part.schema.names, "first", "seconds"])

    return run


def _searched(width: int, k: int):
    """The best entries of a block of a grid row for each query that visits it."""

    def run(stored: pa.Table, asked: pa.Table) -> pa.Table:
        key, entry, cosine = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(stored) and len(asked):
            stored = stored.sort_by([("second", "ascending"), ("name", "ascending")])
            second = stored.column("second").to_numpy()
            entries, queries = (_unit(t.column("vector").combine_chunks(), width) for t in (stored, asked))
            looks = asked.column("seconds").combine_chunks()
            owner, cells = np.repeat(np.arange(len(asked)), looks.value_lengths().to_numpy()), looks.flatten().to_numpy()
            order = np.argsort(cells, kind="stable")
            for cell in np.unique(second):
                low, high = np.searchsorted(second, [cell, cell + 1])
                who = owner[order[slice(*np.searchsorted(cells[order], [cell, cell + 1]))]]
                if len(who):
                    rows, cosines = _best(queries[who], entries[low:high], k)
                    key.append(np.repeat(who, rows.shape[1])), entry.append(low + rows.ravel()), cosine.append(cosines.ravel())
        key, entry, cosine = map(np.concatenate, (key, entry, cosine))
        order = np.lexsort((entry, -cosine, key))
        order = order[np.arange(len(key)) - np.searchsorted(key[order], key[order]) < 2 * k]
        take = lambda table, column, rows: table.column(column).take(pa.array(rows[order]))
        return pa.table({"key": take(asked, "key", key), "ids": take(stored, "ids", entry), "score": cosine[order]})

    return run


def fit(entries: DataFrame, width: int, k: int, recall: float, scratch: Scratch) -> tuple[Index, DataFrame]:
    """Codebooks from a sample, every entry's cell, and the number of entries a query must see.

    The sample has ``FITTED`` vectors for each centroid, and the number of entries is what
    finds ``recall`` of the true neighbours of ``PROBES`` vectors among all entries.
    """
    context, total = entries.sparkSession.sparkContext, entries.count()
    codes = int(np.clip(round((total / CELL) ** 0.5), 1, CODES))
    random = F.xxhash64("name", F.lit(7))
    sample = entries.orderBy(random).limit(max(codes * FITTED, PROBES)).select("vector").toArrow().column("vector").combine_chunks()
    points = _unit(sample, width)
    index = Index(points, codes)
    placed = scratch.keep(entries.mapInArrow(_placed(context.broadcast(index), width), "name long, ids array<long>, vector array<double>, first int, second int"))
    for row in placed.groupBy("first", "second").count().collect():  # at most one row for each cell
        index.sizes[row["first"], row["second"]] = row["count"]
    probes = points[:PROBES]
    near = placed.mapInArrow(_probed(probes, width, k + 1), "probe long, cosine double, first int, second int")
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("cosine")))).where(F.col("rank") <= k + 1)
    cells: dict[int, list[tuple[int, int]]] = {}
    for row in near.where("rank > 1").collect():  # the first is the probe itself
        cells.setdefault(row.probe, []).append((row["first"], row["second"]))
    seen = sorted(n for probe, found in cells.items() for n in index.place(probes[probe], found))
    index.wanted = max(seen[min(int(recall * len(seen)), len(seen) - 1)] if seen else 0, 2 * k)
    return index, placed


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.96) -> DataFrame:
    """The ``k`` nearest vectors found for each query by cosine similarity.

    Both sides have ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double
    precision, ties to the smaller ``vec_id``. A query's own id is no candidate. ``recall``
    is the share of true neighbours to find, as measured on a few vectors; a query has all
    candidates if there are no more than ``k``.

    Null ids and vectors that are null, empty, zero or hold null or non-finite components
    take no part, and vectors of different lengths don't meet. Rows that repeat an id count
    once for each different vector among the candidates; a query id that is repeated is
    searched with its smallest vector.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    good = usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(good)
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of a query.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = clean(vectors).distinct().withColumn("at", first).where(F.col("at") <= k + 1)
    entries = scratch.keep(few.groupBy("vector").agg(F.min("vec_id").alias("name"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = clean(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = scratch.keep(asked.withColumn("key", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))
    different = asked.groupBy("key").agg(F.min("vector").alias("vector"))  # equal queries are searched once
    found = None
    for width, in sorted(entries.select(F.size("vector")).distinct().collect()):  # vectors usually have one length
        same = lambda df: df.where(F.size("vector") == width)
        index, placed = fit(same(entries).select("name", "ids", "vector"), width, k, recall, scratch)
        shared = vectors.sparkSession.sparkContext.broadcast(index)
        going = scratch.keep(same(different).select("key", "vector").mapInArrow(_going(shared, width), "key struct<a:long,b:long>, vector array<double>, first int, seconds array<int>"))
        parts = lambda df, name: df.groupBy("first").agg((1 + F.floor(F.count("*") / BLOCK)).alias(name))
        parts = F.broadcast(parts(placed, "blocks").join(parts(going, "turns"), "first"))  # a row for each centroid of the first half
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        stored = placed.join(parts, "first").select("name", "ids", "vector", "first", "second", F.pmod(F.xxhash64("name"), "blocks").alias("block"), every("turns").alias("turn"))
        going = going.join(parts, "first").select("key", "vector", "first", "seconds", every("blocks").alias("block"), F.pmod(F.xxhash64("key"), "turns").alias("turn"))
        keys = ["first", "block", "turn"]
        part = stored.groupBy(keys).cogroup(going.groupBy(keys)).applyInArrow(_searched(width, k + 1), "key struct<a:long,b:long>, ids array<long>, score double")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pairs = found.select("key", "score", F.explode("ids").alias("vec_id"))
    order = [F.desc("score"), F.col("vec_id")]
    few = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*order))).where(F.col("rank") <= 2 * (k + 1)).drop("rank")
    few = asked.select(F.col("vec_id").alias("query_id"), "key").join(few, "key").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return few.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
