"""Near-duplicate embeddings through an inverted multi-index.

Independent codebooks quantise the two halves of the vectors, and their product is
a grid of cells. Each vector visits the cells nearest to it, in the order that a
multi-sequence traversal gives, until the wanted share of partners at the similarity
threshold would be found, and is compared exactly with the vectors there. Equal
vectors are compared once, and a block of vectors reports counts and the groups it
finds instead of its pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobbler.llm.graph import components
from cobbler.llm.nearest import usable
from cobbler.llm.scratch import Scratch

#: Vectors that the codebooks and the visiting range are fitted on, at most about.
SAMPLE = 4096
#: Vectors for each cell, on average over all labels.
CELL = 512
#: Vectors of a block on either side of a comparison, on average.
BLOCK = 2048


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True, initial=1e-300)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points * points).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres * centres).sum(axis=1)


def _means(points: np.ndarray, k: int, dice: np.random.Generator) -> np.ndarray:
    """Centres of k-means clusters."""
    centres = points[dice.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(12):
        own = _squares(points, centres).argmin(axis=1)
        for c in np.unique(own):
            centres[c] = points[own == c].mean(axis=0)
    return centres


def multi_sequence(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Cells of the product grid by rising sum of the two halves' distances, up to ``limit``."""
    rows, cols = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    line, seen = [(first[rows[0]] + second[cols[0]], 0, 0)], {(0, 0)}
    while line and line[0][0] <= limit:
        _, i, j = heapq.heappop(line)
        yield int(rows[i]), int(cols[j])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(cols) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(line, (first[rows[a]] + second[cols[b]], a, b))


class Grid:
    """Two codebooks and how far beyond its nearest cell a vector visits others."""

    def __init__(self, points: np.ndarray, k: int, cosine: float, recall: float):
        dice = np.random.default_rng(0)
        self.half = points.shape[1] // 2
        self.books = _means(points[:, : self.half], k, dice), _means(points[:, self.half :], k, dice)
        aside = dice.normal(size=points.shape)  # partners exactly at the threshold, in random directions
        aside -= (aside * points).sum(axis=1, keepdims=True) * points
        aside /= np.sqrt((aside * aside).sum(axis=1, keepdims=True)) + 1e-300
        cells, own = self.cells(cosine * points + np.sqrt(1 - cosine * cosine) * aside), self.distances(points)
        self.reach = float(np.quantile(self.costs(own, cells) - self.costs(own, self.cells(points)), recall))

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _squares(points[:, : self.half], self.books[0]), _squares(points[:, self.half :], self.books[1])

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = self.distances(points)
        return first.argmin(axis=1), second.argmin(axis=1)

    @staticmethod
    def costs(distances: tuple[np.ndarray, np.ndarray], cells: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        rows = np.arange(len(distances[0]))
        return distances[0][rows, cells[0]] + distances[1][rows, cells[1]]

    def visits(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether each point visits the cell of each other one."""
        first, second = self.distances(points)
        i, j = self.cells(others)
        return first[:, i] + second[:, j] <= (first.min(axis=1) + second.min(axis=1) + self.reach)[:, None]


def _placed(shared, width: int):
    """Each vector's own row of the grid, and the rows it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = shared.value
        for batch in batches:
            if len(batch):
                first, second = grid.distances(_unit(batch.column("vector"), width))
                limit = first.min(axis=1) + second.min(axis=1) + grid.reach
                visited = [sorted({i for i, _ in multi_sequence(a, b, x)}) for a, b, x in zip(first, second, limit)]
                yield pa.record_batch([*batch.columns, pa.array(first.argmin(axis=1), pa.int32()), pa.array(visited, pa.list_(pa.int32()))], [*batch.schema.names, "row", "visited"])

    return run


def _compared(shared, width: int, cosine: float):
    """Links of a block of visitors with a block of a grid row: counts, and one edge to its group for each vector."""

    def run(stored: pa.Table, visitors: pa.Table) -> pa.Table:
        out = {"rep": [], "links": [], "other": []}
        if len(stored) and len(visitors):
            grid = shared.value
            y, x = (_unit(t.column("vector").combine_chunks(), width) for t in (stored, visitors))
            ids_y, ids_x = stored.column("rep").to_numpy(), visitors.column("rep").to_numpy()
            close = (x @ y.T >= cosine) & (ids_x[:, None] != ids_y)
            rows, cols = close.any(axis=1), close.any(axis=0)
            if rows.any():
                x, y, ids_x, ids_y, close = x[rows], y[cols], ids_x[rows], ids_y[cols], close[np.ix_(rows, cols)]
                going, coming = grid.visits(x, y), grid.visits(y, x).T
                close &= going
                for ids, links in ((ids_x, close @ stored.column("copies").to_numpy()[cols]), (ids_y, (close & ~coming).T @ visitors.column("copies").to_numpy()[rows])):
                    out["rep"].append(ids), out["links"].append(links), out["other"].append(ids)
                group_x, group_y, most = ids_x.copy(), ids_y.copy(), np.iinfo(np.int64).max
                while True:
                    new_x = np.minimum(group_x, np.where(close, group_y, most).min(axis=1))
                    new_y = np.minimum(group_y, np.where(close, new_x[:, None], most).min(axis=0))
                    if (new_x == group_x).all() and (new_y == group_y).all():
                        break
                    group_x, group_y = new_x, new_y
                out["other"] = [group_x, group_y]
        return pa.table({k: pa.array(np.concatenate([np.zeros(0, np.int64), *v]).astype(np.int64)) for k, v in out.items()})

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.97) -> DataFrame:
    """Link vectors of one label whose cosine similarity is ``cosine`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns for each row ``vec_id``, ``n_links`` (other rows linked with it),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``
    (whether that is its own). ``recall`` is the share of partners just at the
    threshold that a vector finds; pairs found by either side count for both.

    Null, empty or zero vectors, those with null or non-finite components, and rows
    without a label or an id link with nothing. Vectors of different lengths don't
    link. Rows that repeat a vector link with each other.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "near-vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label"))
    good = usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = scratch.keep(rows.withColumn("key", F.when(good, F.xxhash64("vector", "label"))))
    reps = scratch.keep(rows.where("key is not null").groupBy("key", "label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    found = None
    for width, n in sorted(reps.groupBy(F.size("vector")).count().collect()):  # vectors usually have one length
        same = reps.where(F.size("vector") == width)
        part = same.where(F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) < min(1.0, SAMPLE / n) * (1 << 30)).orderBy("rep").select("vector").collect() or same.limit(1).collect()
        sample = _unit(pa.array([r.vector for r in part], pa.list_(pa.float64())), width)
        grid = spark.sparkContext.broadcast(Grid(sample, int(np.clip(round((n / CELL) ** 0.5), 1, 256)), cosine, recall))
        placed = same.select("rep", "copies", "label", "vector")
        placed = scratch.keep(placed.mapInArrow(_placed(grid, width), "rep long, copies long, label string, vector array<double>, row int, visited array<int>"))
        own = placed.select("rep", "copies", "label", "vector", "row")
        going = placed.select(*(F.col(c).alias(c) for c in ("rep", "copies", "label", "vector")), F.explode("visited").alias("row"))
        deal = lambda name: F.pmod(F.xxhash64("rep"), F.col(name)).alias(name.replace("blocks", "block"))
        count = lambda df, name: df.groupBy("label", "row").agg((1 + F.floor(F.count("*") / BLOCK)).alias(name))
        blocks = scratch.keep(count(own, "own_blocks").join(count(going, "going_blocks"), ["label", "row"]))
        every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1)).alias(name.replace("blocks", "block"))
        keys = ["label", "row", "own_block", "going_block"]
        fields = ["rep", "copies", "vector", "label", "row"]
        own = own.join(blocks, ["label", "row"]).select(*fields, deal("own_blocks"), every("going_blocks"))
        going = going.join(blocks, ["label", "row"]).select(*fields, deal("going_blocks"), every("own_blocks"))
        links = own.groupBy(keys).cogroup(going.groupBy(keys)).applyInArrow(_compared(grid, width, cosine), "rep long, links long, other long")
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.selectExpr("vec_id", "0L n_links", "vec_id component_id", "vec_id is not null kept")
    found = scratch.keep(found)
    groups = components(found, "rep", "other", scratch).withColumnRenamed("node", "rep")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = scratch.keep(reps.join(counts, "rep", "left").join(groups, "rep", "left").selectExpr(
        "key", "label", "vector", "copies - 1 + coalesce(links, 0) n_links", "coalesce(component_id, rep) component_id"))
    out = rows.join(known, ["key", "label", "vector"], "left")
    return out.selectExpr("vec_id", "coalesce(n_links, 0L) n_links", "coalesce(component_id, vec_id) component_id", "coalesce(component_id, vec_id) <=> vec_id and vec_id is not null kept")
