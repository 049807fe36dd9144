"""Masked pseudo-likelihood of documents under a bidirectional window network.

The network predicts each word from the two words on either side. Its vocabulary
holds the most frequent words of the corpus, and all others share hashed places. A
two-level softmax (a class, then a word of the class) keeps exact probabilities
cheap. A document's score is the sum of the log-probabilities of all its words.

Word counts come from all documents. Training runs where the documents are: each
task hides a share of the words of every document it reads and takes stochastic
gradient steps in numpy, and the tasks' networks are averaged by their share of the
words. So what is learnt, and what is gathered for it, grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from cobbler.llm.texts import slices, words

CLASSES = 64
VOCABULARY = CLASSES * CLASSES
#: Places shared by all words outside the vocabulary.
SHARED = 512
#: Stands before and after a document.
EDGE = VOCABULARY
AROUND = (-2, -1, 1, 2)
WIDTH = 32
BATCH = 4096
#: Numbers of a network that travel as one row.
PIECE = 1 << 14

_SCORE = StructType().add("n_words", LongType()).add("log_likelihood", DoubleType())


@dataclass
class Network:
    """Word embeddings, weights of the places around a word, and the two softmax levels."""

    embed: np.ndarray
    place: np.ndarray
    top: np.ndarray
    low: np.ndarray

    @classmethod
    def fresh(cls) -> Network:
        dice = np.random.default_rng(0)
        small = lambda *shape: dice.normal(0, 0.1, shape).astype(np.float32)
        return cls(small(VOCABULARY + 1, WIDTH), np.ones((len(AROUND), WIDTH), np.float32), small(WIDTH + 1, CLASSES), small(CLASSES, WIDTH + 1, CLASSES))

    def parts(self) -> list[np.ndarray]:
        return [self.embed, self.place, self.top, self.low]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    @classmethod
    def of(cls, flat: np.ndarray) -> Network:
        shapes = [p.shape for p in cls.fresh().parts()]
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        return cls(*(part.reshape(s) for part, s in zip(np.split(flat.astype(np.float32), ends[:-1]), shapes)))

    def hidden(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the network makes of the surroundings of the words at ``at``; the last column is one."""
        out = np.ones((len(at), WIDTH + 1), np.float32)
        total = np.zeros((len(at), WIDTH), np.float32)
        for k, shift in enumerate(AROUND):
            total += self.embed[ids[at + shift]] * self.place[k]
        np.tanh(total, out=out[:, :WIDTH])
        return out


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
    return x


def _by_class(target: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(target // CLASSES, kind="stable")
    ends = np.searchsorted(target[order] // CLASSES, np.arange(CLASSES + 1))
    return ((c, order[a:b]) for c, (a, b) in enumerate(zip(ends, ends[1:])) if b > a)


def log_probabilities(net: Network, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The log-probability of each word at ``at`` given the words around it."""
    out = np.empty(len(at), np.float32)
    for first in range(0, len(at), 16 * BATCH):
        part = at[first : first + 16 * BATCH]
        hidden, target = net.hidden(ids, part), ids[part]
        score = _log_softmax(hidden @ net.top)[np.arange(len(part)), target // CLASSES]
        for c, rows in _by_class(target):
            score[rows] += _log_softmax(hidden[rows] @ net.low[c])[np.arange(len(rows)), target[rows] % CLASSES]
        out[first : first + 16 * BATCH] = score
    return out


def step(net: Network, seen: list[np.ndarray], ids: np.ndarray, at: np.ndarray, rate: float) -> None:
    """One gradient step (with AdaGrad scaling) on the words at ``at``."""
    hidden, target, n = net.hidden(ids, at), ids[at], len(at)
    error = np.exp(_log_softmax(hidden @ net.top))
    error[np.arange(n), target // CLASSES] -= 1
    back = error @ net.top.T
    slopes = [None, None, hidden.T @ error / n, None]

    def move(value: np.ndarray, square: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
        square[rows] += slope * slope
        value[rows] -= rate * slope / np.sqrt(square[rows])

    for c, rows in _by_class(target):
        own = np.exp(_log_softmax(hidden[rows] @ net.low[c]))
        own[np.arange(len(rows)), target[rows] % CLASSES] -= 1
        back[rows] += own @ net.low[c].T
        move(net.low, seen[3], hidden[rows].T @ own / n, c)
    move(net.top, seen[2], slopes[2])
    back = back[:, :WIDTH] * (1 - hidden[:, :WIDTH] ** 2) / n
    around = np.concatenate([ids[at + shift] for shift in AROUND])
    order = np.argsort(around, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(around[order]) > 0])
    slope = np.concatenate([back * net.place[k] for k in range(len(AROUND))])
    places = np.stack([(back * net.embed[ids[at + shift]]).sum(axis=0) for shift in AROUND])
    move(net.embed, seen[0], np.add.reduceat(slope[order], starts, axis=0), around[order][starts])
    move(net.place, seen[1], places)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, part in slices(batch.column("text"), 1 << 24):
            word, n = np.unique(words(part)[0], return_counts=True)
            yield pa.record_batch({"word": word.view(np.int64), "n": n})


def vocabulary(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words over all documents, by falling frequency."""
    counts = docs.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - SHARED).collect()
    return np.array([r.word for r in top], np.int64).view(np.uint64)


class Reader:
    """Turns texts into word ids with room around each document."""

    def __init__(self, vocabulary: np.ndarray):
        self.ids = np.argsort(vocabulary, kind="stable")
        self.sorted = vocabulary[self.ids]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with edges between documents, the places of the words, and each document's first word."""
        hashed, offsets = words(column)
        ids = (VOCABULARY - SHARED + (hashed >> np.uint64(32)) % np.uint64(SHARED)).astype(np.int64)
        if len(self.sorted):
            near = np.minimum(np.searchsorted(self.sorted, hashed), len(self.sorted) - 1)
            known = self.sorted[near] == hashed
            ids[known] = self.ids[near[known]]
        at = np.arange(len(ids)) + 2 * (1 + np.repeat(np.arange(len(column)), np.diff(offsets)))
        spaced = np.full(len(ids) + 2 * (len(column) + 1), EDGE)
        spaced[at] = ids
        return spaced, at, offsets


def _trained(reader, start, share: float, rate: float):
    """Train on a task's documents and return its network in pieces, times its number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, dice, total = Network.of(start.value), np.random.default_rng(1), 0
        seen = [np.full_like(p, 1e-6) for p in net.parts()]
        for batch in batches:
            for _, part in slices(batch.column("text")):
                ids, at, _ = reader.value(part)
                total += len(at)
                hidden = at[dice.random(len(at)) < share]
                dice.shuffle(hidden)
                for rows in np.array_split(hidden, -(-len(hidden) // BATCH)) if len(hidden) else []:
                    step(net, seen, ids, rows, rate)
        if total:
            flat = net.flat() * np.float32(total)
            pieces = [flat[a : a + PIECE] for a in range(0, len(flat), PIECE)]
            task = int(dice.integers(1 << 30)) ^ total
            yield pa.record_batch({"piece": np.arange(len(pieces), dtype=np.int32), "part": np.full(len(pieces), task % 32, np.int32), "words": np.full(len(pieces), total), "numbers": pa.array([p.astype("<f4").tobytes() for p in pieces], pa.binary())})

    return run


def _summed(table: pa.Table) -> pa.Table:
    numbers = sum(np.frombuffer(x.as_buffer(), "<f4").astype(np.float64) for x in table.column("numbers"))
    return pa.table({"piece": table.column("piece")[:1], "part": table.column("part")[:1], "words": pa.array([sum(table.column("words").to_pylist())]), "numbers": pa.array([numbers.astype("<f4").tobytes()], pa.binary())})


def train(docs: DataFrame, share: float = 0.15, rate: float = 0.1, rounds: int = 1) -> tuple[Reader, Network]:
    """Fit the vocabulary and the network on all documents.

    In each round every document has the ``share`` of its words hidden and
    predicted. A corpus without words leaves the network as it started.
    """
    context = docs.sparkSession.sparkContext
    reader, net = Reader(vocabulary(docs)), Network.fresh()
    shared = context.broadcast(reader)
    shape = "piece int, part int, words long, numbers binary"
    for _ in range(rounds):
        parts = docs.select("text").mapInArrow(_trained(shared, context.broadcast(net.flat()), share, rate), shape)
        parts = parts.groupBy("piece", "part").applyInArrow(_summed, shape)  # in two steps, so no task gets every network
        parts = parts.groupBy("piece").applyInArrow(_summed, shape).orderBy("piece").collect()  # one network
        if parts:
            net = Network.of(np.concatenate([np.frombuffer(p.numbers, "<f4") / p.words for p in parts]))
    return reader, net


def score(docs: DataFrame, model: tuple[Reader, Network], text: str = "text") -> Column:
    """A column with ``n_words`` and ``log_likelihood``, the sum over all words of each text.

    A null text or one without words has none and the log-likelihood 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed

    @F.arrow_udf(_SCORE)
    def scores(texts: pa.Array) -> pa.Array:
        reader, net = shared.value
        counts, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, part in slices(texts):
            ids, at, offsets = reader(part)
            total = np.concatenate([[0.0], np.cumsum(log_probabilities(net, ids, at), dtype=np.float64)])
            counts[first : first + len(part)] = np.diff(offsets)
            sums[first : first + len(part)] = np.diff(total[offsets])
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(sums)], ["n_words", "log_likelihood"])

    return scores(F.col(text))
