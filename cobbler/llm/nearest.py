"""Exact top-k inner-product search with ball trees.

Vectors are dealt into shards, each with its own ball tree. A query visits a
shard's balls in the order of the highest inner product they allow, and leaves
the rest once none can reach its current k-th best score. That score is shared:
a first round searches one shard for each query, and its k-th score goes with the
query to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobbler.llm.scratch import Scratch

LEAF = 64
#: Vectors in a shard and queries in a block, on average.
SHARD_ROWS = 8192


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _numbers(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    wide = flat.reshape(len(column), -1)
    peak = float(np.abs(wide.astype(np.float64)).max(initial=0))
    return wide if peak * peak * wide.shape[1] < 2**62 else wide.astype(object)  # whole numbers without overflow


class BallTree:
    """Balls around halves of halves of the vectors; leaves hold up to ``LEAF``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        order = np.argsort(ids, kind="stable")
        self.parts: list[tuple[np.ndarray | None, int, int]] = []
        centres, radii, lowest = [], [], []

        def build(rows: np.ndarray) -> int:
            at, own = len(self.parts), points[rows]
            centre = own.mean(axis=0)
            gaps = np.sqrt(((own - centre) ** 2).sum(axis=1))
            self.parts.append((None, 0, 0))
            centres.append(centre), radii.append(gaps.max()), lowest.append(int(ids[rows].min()))
            if len(rows) <= LEAF or radii[at] == 0:
                self.parts[at] = (rows, 0, 0)
                return at
            axis = own[gaps.argmax()] - centre
            side = np.argsort((own - centre) @ axis, kind="stable")
            half = len(rows) // 2
            self.parts[at] = (None, build(np.sort(rows[side[:half]])), build(np.sort(rows[side[half:]])))
            return at

        self.ids, self.vectors = ids[order], vectors[order]
        points, ids = points[order], self.ids
        build(np.arange(len(ids)))
        self.centres, self.radii, self.lowest = np.array(centres), np.array(radii), lowest

    def search(self, query: np.ndarray, own: int, k: int, floor: int | None) -> list[tuple[int, int]]:
        """The ``k`` best (score, -id) besides the query's own id, not below ``floor``."""
        as_float = query.astype(np.float64)
        norm = np.sqrt(as_float @ as_float)
        most = self.centres @ as_float + norm * self.radii
        most += 1e-9 * (np.abs(most) + norm * self.radii) + 1e-6
        best: list[tuple[int, int]] = []
        line = [(-most[0], 0)]
        while line:
            bound, at = heapq.heappop(line)
            bar = (floor, -np.inf) if floor is not None else (-np.inf, -np.inf)
            bar = max(bar, best[0]) if len(best) == k else bar
            if -bound < bar[0]:
                break
            rows, left, right = self.parts[at]
            if rows is None:
                heapq.heappush(line, (-most[left], left))
                heapq.heappush(line, (-most[right], right))
                continue
            if len(best) == k and np.floor(-bound) <= best[0][0] and -self.lowest[at] < best[0][1]:
                continue
            scores = self.vectors[rows] @ query
            if len(rows) > k + 1:  # ids ascend within a leaf, so a stable order breaks ties
                rows = rows[top := np.argsort(-scores, kind="stable")[: k + 1]]
                scores = scores[top]
            for score, name in zip(scores.tolist(), self.ids[rows].tolist()):
                if name != own and (floor is None or score >= floor):
                    found = (score, -name)
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
        return best


def _searched(k: int):
    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(shard) and len(queries):
            tree = BallTree(shard.column("id").to_numpy(), _matrix(shard.column("vector")))
            wide = _matrix(queries.column("vector"))
            for row, own, floor in zip(wide, queries.column("query_id").to_pylist(), queries.column("floor").to_pylist()):
                found += [(own, -name, min(max(score, -(2**63)), 2**63 - 1)) for score, name in tree.search(row, own, k, floor)]
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(("query_id", "vec_id", "score"))})

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    Both sides have ``vec_id`` and ``vector``, an array of whole numbers; other
    columns are ignored. A query's own id is no candidate. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``. Null ids and null, empty or partly
    null vectors take no part, and vectors of different lengths do not meet. Rows
    that repeat an id count once for each different vector among the candidates,
    and the query with the smallest vector stands for a repeated query id.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest")
    whole = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(whole)
    vectors = clean(vectors).distinct()
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    asked = clean(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-asked.count() // SHARD_ROWS))
    asked = scratch.keep(asked.select(
        F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("width"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).alias("home")))
    stored = scratch.keep(vectors.select(
        F.col("vec_id").alias("id"), "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(shards)).alias("shard")))
    stored = stored.withColumn("block", _numbers(blocks))
    keys = ["width", "shard", "block"]

    def search(rows: DataFrame) -> DataFrame:
        rows = rows.select("query_id", "vector", "width", "shard", "block", "floor")
        return stored.groupBy(keys).cogroup(rows.groupBy(keys)).applyInArrow(_searched(k), "query_id long, vec_id long, score long")

    home = scratch.keep(search(asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("long"))))
    floors = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    away = asked.join(floors, "query_id", "left").withColumn("shard", _numbers(shards)).where("shard != home")
    found = home.unionByName(search(away)).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
