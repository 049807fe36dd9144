"""Groups spelling variants: words that differ by one letter, and the common form they stand for.

A word is described by how often it has each group of letters. One inserted, deleted
or replaced letter adds at most one to one of these counts and takes at most one from
another. The words are arranged in a trie by successive counts, and a depth-first
search for a word's neighbours may spend one surplus and one deficit on its way down.
Only the words of the leaves it reaches are compared letter by letter.

The trie's upper levels are laid out from a sample and cut it into subtrees, one task's
work each; a word is stored in one subtree and visits those that its budget reaches.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobbler.llm.scratch import Scratch

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Letter groups with about equal shares of European texts; all other letters are one more.
GROUPS = ("e", "a", "i", "n", "r", "t", "s", "o", "lh", "udc", "mgpb")
LEVELS = len(GROUPS) + 1
#: Counts from here on are one branch of the trie.
MOST = 7
#: Words of a subtree that one task searches, on average.
SUBTREE = 16384
#: Words that the upper levels are laid out from, at most about.
SAMPLE = 1 << 18
#: Words that a leaf holds although their counts differ.
LEAF = 8
#: Candidate pairs compared at once.
PAIRS = 1 << 19
#: Letters of the words that are compared in one matrix; longer ones are compared one by one.
SHORT = 64
#: Different words that a task counts before it hands them on.
COUNTED = 1 << 19

_BRANCH = np.full(256, LEVELS - 1, np.uint8)
for _k, _letters in enumerate(GROUPS):
    _BRANCH[list(_letters.encode())] = _k
_CAPITALS = {k: k + 32 for k in range(65, 91)}


def damaged(run: str, start: int, every: int | None) -> str:
    """The run without one letter if its checksum, continued from ``start``, is a multiple of ``every``."""
    if every:
        code = zlib.crc32(run.encode(), start)
        if code % every == 0:
            at = code % len(run)
            return run[:at] + run[at + 1 :]
    return run


def _counted(shortest: int, every: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, int] = {}
        flush = lambda: pa.record_batch({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})
        for batch in batches:
            for name, text in zip(batch.column("name"), batch.column("text")):  # one text at a time as Python strings
                start = zlib.crc32(f"{name.as_py() or ''}:".encode())
                for word, n in Counter(RUN.findall(text.as_py() or "")).items():
                    if len(word) >= shortest:
                        word = damaged(word.lower() if word.isascii() else word.translate(_CAPITALS), start, every)
                        if len(word) >= shortest:
                            total[word] = total.get(word, 0) + n
                if len(total) >= COUNTED:
                    yield flush()
                    total.clear()
        yield flush()

    return run


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5, damage_every: int | None = None) -> DataFrame:
    """``word`` and ``n`` of all words of at least ``shortest`` letters with ``least`` occurrences.

    Words are the longest runs of A-Z and the letters from U+00C0 to U+00FF, with A-Z in
    lower case. ``damage_every`` makes up spelling errors to test the grouping with: about
    one in so many pairs of document and word loses a letter, chosen by a checksum of
    ``<doc_id>:<word>``. Null texts have no words; a null ``doc_id`` counts as empty.
    """
    texts = docs.select(F.col("doc_id").cast("string").alias("name"), "text")
    counts = texts.mapInArrow(_counted(shortest, damage_every), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Words:
    """Words as bytes, one for a letter, with their letter-group counts and a bit for each letter present."""

    def __init__(self, column: pa.ChunkedArray | pa.Array):
        self.text = [w.encode("latin-1") for w in column.to_pylist()]
        self.length = np.fromiter(map(len, self.text), np.int64, len(self.text))
        branch = _BRANCH[np.frombuffer(b"".join(self.text), np.uint8)]
        starts = np.cumsum(self.length) - self.length
        self.counts = np.empty((len(self.text), LEVELS), np.int8)
        for k in range(LEVELS if len(self.text) else 0):
            self.counts[:, k] = np.minimum(np.add.reduceat((branch == k).astype(np.int64), starts), MOST)
        present = np.uint64(1) << (np.frombuffer(b"".join(self.text), np.uint8) & 63).astype(np.uint64)
        self.present = np.bitwise_or.reduceat(present, starts) if len(self.text) else present

    def letters(self) -> np.ndarray:
        """The first letters of each word as a row, filled up with zeros."""
        width = int(min(self.length.max(initial=0), SHORT)) + 2
        return np.array([w[:SHORT] for w in self.text], f"S{width}").view(np.uint8).reshape(-1, width)


def search(stored: np.ndarray, asked: np.ndarray, leaf: float, near: bool = True) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Depth-first search of the trie of ``stored`` counts for all ``asked`` ones at once.

    ``stored`` is sorted by successive counts, so a node is a range of its rows. A search
    for ``near`` words may spend one surplus and after it one deficit; the words with the
    deficit first find this one in their own search. Yields for each leaf reached its
    number, its range, and the rows of ``asked`` that got there with what they have spent.
    A leaf has no more than ``leaf`` rows or only equal ones, and may be empty.
    """
    line = [(1, 0, len(stored), 0, np.arange(len(asked)), np.zeros(len(asked), np.int8))]
    while line:
        node, low, high, level, rows, spent = line.pop()
        if level == LEVELS or high - low <= leaf:
            yield node, low, high, rows, spent
            continue
        edges = low + np.searchsorted(stored[low:high, level], np.arange(MOST + 2))
        own = asked[rows, level]
        for count in range(MOST + 1):
            more = count - own
            on = (more == 0) | near & ((more == 1) & (spent == 0) | (more == -1) & (spent == 1))
            if on.any():
                line.append((node * (MOST + 1) + count, edges[count], edges[count + 1], level + 1, rows[on], spent[on] + np.abs(more[on])))


def one_edit(a: bytes, b: bytes) -> bool:
    """Whether two different words become equal by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)[: len(a)]
    at = int((x != y).argmax()) if (x != y).any() else len(a)
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _near(x: np.ndarray, y: np.ndarray, lengths_x: np.ndarray, lengths_y: np.ndarray) -> np.ndarray:
    """``one_edit`` for rows of letters that are filled up with zeros."""
    swap = (lengths_x > lengths_y)[:, None]
    short, long = np.where(swap, y, x), np.where(swap, x, y)
    differ = short != long
    shifted = short[:, :-1] != long[:, 1:]  # once the longer word's additional letter is passed
    shifted &= short[:, :-1] != 0
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), differ.shape[1])
    last = np.where(shifted.any(axis=1), shifted.shape[1] - 1 - shifted[:, ::-1].argmax(axis=1), -1)
    return np.where(lengths_x == lengths_y, differ.sum(axis=1) == 1, last < first)


def _compared(key: tuple, table: pa.Table) -> pa.Table:
    """The near pairs of a subtree's words with those that visit it, summed up for each word.

    Each pair is found once and counts for both of its words.
    """
    table = table.sort_by("word")
    own = table.column("own").to_numpy()
    asked, n = Words(table.column("word")), table.column("n").to_numpy()
    order = np.flatnonzero(own)
    order = order[np.lexsort(asked.counts[order].T[::-1])]
    letters, near, best = asked.letters(), np.zeros(len(table), np.int64), np.full(len(table), -1)

    def settle(rows: np.ndarray, others: np.ndarray, mutual: np.ndarray) -> None:
        keep = (np.abs(asked.length[rows] - asked.length[others]) <= 1) & (~mutual | (rows < others))
        keep &= np.bitwise_count(asked.present[rows] ^ asked.present[others]) <= 2
        rows, others = rows[keep], others[keep]
        long = np.maximum(asked.length[rows], asked.length[others]) > SHORT
        good = np.zeros(len(rows), bool)
        good[~long] = _near(letters[rows[~long]], letters[others[~long]], asked.length[rows[~long]], asked.length[others[~long]])
        good[long] = [one_edit(asked.text[i], asked.text[j]) for i, j in zip(rows[long], others[long])]
        rows, others = np.r_[rows[good], others[good]], np.r_[others[good], rows[good]]
        near[:] += np.bincount(rows, minlength=len(near))
        top = np.lexsort((others, -n[others], rows))  # the words are in order, so the smaller one wins a tie
        top = top[np.r_[True, np.diff(rows[top]) > 0]] if len(top) else top
        rows, others = rows[top], others[top]
        better = (best[rows] < 0) | (n[others] > n[best[rows]]) | ((n[others] == n[best[rows]]) & (others < best[rows]))
        best[rows[better]] = others[better]

    held, size = [], 0
    for _, low, high, rows, spent in search(asked.counts[order], asked.counts, LEAF):
        step = max(1, PAIRS // max(high - low, 1))
        for a in range(0, len(rows) if high > low else 0, step):
            part = rows[a : a + step]
            held.append((np.repeat(part, high - low), np.tile(order[low:high], len(part)), np.repeat((spent[a : a + step] == 0) & own[part], high - low)))
            size += len(held[-1][0])
            if size >= PAIRS:
                settle(*map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        settle(*map(np.concatenate, zip(*held)))
    found = near > 0
    word, best = table.column("word"), best[found]
    return pa.table({"word": word.filter(pa.array(found)), "n_near": near[found], "form": word.take(pa.array(best)), "form_n": n[best]})


def _visits(shared):
    """The subtree that each word belongs to, and the others that its search for near words reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, leaf = shared.value
        for batch in batches:
            counts = Words(batch.column("word")).counts
            home = np.zeros(len(batch), np.int64)
            for node, _, _, rows, _ in search(layout, counts, leaf, near=False):
                home[rows] = node
            for node, _, _, rows, _ in search(layout, counts, leaf):
                rows = np.unique(rows)
                part = batch.take(pa.array(rows))
                yield pa.record_batch({"word": part.column("word"), "n": part.column("n"), "subtree": np.full(len(rows), node), "own": home[rows] == node})

    return run


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """``word``, ``n_near``, and of its near words the most frequent one with its count (``form``, ``form_n``).

    ``words`` has each word once, with its count ``n``. Words without a near one are left out.
    """
    total = words.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share * (1 << 30)).select("word").toArrow()
    layout = Words(sample.column("word")).counts
    layout = layout[np.lexsort(layout.T[::-1])]
    shared = words.sparkSession.sparkContext.broadcast((layout, max(SUBTREE * share, 16)))
    visits = words.select("word", "n").mapInArrow(_visits(shared), "word string, n long, subtree long, own boolean")
    found = visits.groupBy("subtree").applyInArrow(_compared, "word string, n_near long, form string, form_n long")
    first = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.form").alias("form"), (-F.col("first.less")).alias("form_n"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The form that each word is a variant of, and the root at the end of its forms.

    ``words`` has ``word`` and ``n``, as ``count_words`` gives them; rows that repeat a word
    are added up, null words are left out, and other columns are ignored. Two words are near
    if they differ by one inserted, deleted or replaced letter. A word's ``form`` is its most
    frequent near word (ties: the smallest in code-point order) if that is at least ``ratio``
    times as frequent, else null. Returns also ``root``, the word itself without a form,
    ``n``, ``n_near`` and ``form_n``. Words may have any length of one letter or more.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    words = scratch.keep(words.where("word > ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    known = scratch.keep(words.join(near_words(words, scratch), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n"))))
    # Each step doubles the length of the way that is known, and a form is ``ratio`` times as frequent as its variant.
    ways = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = scratch.keep(ways.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return known.join(ways.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
