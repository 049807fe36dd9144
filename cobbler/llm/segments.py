"""Distinct sampled segmentations of texts into SentencePiece pieces.

All ways to cut a text into pieces of the vocabulary form a lattice, and each way
has a probability. Gumbel top-k sampling draws ``k`` different ways without
replacement: every segmentation has its log-probability perturbed by Gumbel noise,
and a top-down search finds the highest ones without listing the rest. It keeps sets
of segmentations that share a beginning; the highest value of a set can be drawn from
the set's total probability, so the search opens only the set that holds the next
best (A* with a perfect bound). Noise comes from a hash of the row key, so a row
always gets the same samples.

Pieces never cross the start of a word, so lattices are built once for each
different word of a batch.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructType

from cobbler.llm.texts import BASE, mix, segment_hashes, slices, utf8
from cobbler.session import use_small_batches

_BLANK = "▁"
_SAMPLE = StructType().add("n_pieces", LongType()).add("ids_crc32", LongType()).add("log_probability", DoubleType()).add("inclusion", DoubleType()).add("restored", BooleanType()).add("ids", ArrayType(IntegerType()))


class Pieces:
    """A vocabulary with byte fallback: a table of the pieces' beginnings, and log-weights.

    A merge vocabulary stores ranks as scores; rank ``r`` weighs ``1 / (r + 10)``.
    Beginning ``i`` followed by byte ``b`` is the one in ``following[at]``, with
    ``at = base[i] + b``, if ``before[at]`` is ``i``; otherwise no piece begins so.
    ``whole[i]`` is the piece that a beginning is, or -1. The empty one is 0.
    """

    def __init__(self, model: bytes, temperature: float):
        import sentencepiece

        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = read.get_piece_size()
        self.bytes = [b""] * n
        self.byte_ids = np.zeros(256, np.int64)
        self.weights = np.zeros(n)
        for i in range(n):
            if read.is_byte(i):
                value = int(read.id_to_piece(i)[3:5], 16)
                self.bytes[i], self.byte_ids[value] = bytes([value]), i
                self.weights[i] = -np.log(n + 10.0) * temperature
            elif not (read.is_control(i) or read.is_unknown(i) or read.is_unused(i)):
                self.bytes[i] = read.id_to_piece(i).replace(_BLANK, " ").encode()
                self.weights[i] = -np.log(10.0 - read.get_score(i)) * temperature
        self.sizes = np.array([len(b) for b in self.bytes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(self.bytes), np.uint8)
        names, known = {b"": 0}, {}
        for i in range(n):
            if self.bytes[i] and not read.is_byte(i):
                known.setdefault(self.bytes[i], i)
                for size in range(1, len(self.bytes[i]) + 1):
                    names.setdefault(self.bytes[i][:size], len(names))
        self.whole = np.array([known.get(name, -1) for name in names])
        self._lay_out(names)

    def _lay_out(self, names: dict[bytes, int]) -> None:
        """Place the beginnings so that the ones that continue another share no place with others."""
        longer: list[list[int]] = [[] for _ in names]
        for name, i in names.items():
            if name:
                longer[names[name[:-1]]].append(i)
        last = np.array([name[-1] if name else 0 for name in names])
        self.base, window, low = np.zeros(len(names), np.int64), 1024, 0
        self.before = np.full(2 * len(names) + 2 * window, -1)
        self.following = np.zeros_like(self.before)
        for i in sorted(range(len(names)), key=lambda i: -len(longer[i])):
            if len(longer[i]) < 2:
                break
            while True:
                if low + 2 * window > len(self.before):
                    self.before = np.r_[self.before, np.full(len(self.before), -1)]
                    self.following = np.r_[self.following, np.zeros_like(self.following)]
                fits = np.logical_and.reduce([self.before[low + b : low + b + window] < 0 for b in last[longer[i]]])
                if fits.any():
                    break
                low += window
            self.base[i] = low + fits.argmax()
            self.before[self.base[i] + last[longer[i]]], self.following[self.base[i] + last[longer[i]]] = i, longer[i]
        single = np.array([i for i in range(len(names)) if len(longer[i]) == 1], np.int64)
        next_ = np.array([longer[i][0] for i in single], np.int64)
        self.before, self.following = np.r_[self.before, np.full(len(single) + 256, -1)], np.r_[self.following, np.zeros(len(single) + 256, np.int64)]
        free = np.flatnonzero(self.before[256:] < 0)[: len(single)] + 256  # a base is never negative
        self.before[free], self.following[free], self.base[single] = single, next_, free - last[next_]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a segmentation, without the blank that starts every text."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.pool[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)][1:].tobytes()


@cache
def _pieces(model: bytes, temperature: float) -> Pieces:
    return Pieces(model, temperature)


def _log_sums(logs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The logarithm of the summed probabilities of each group of ``logs``."""
    top = np.maximum.reduceat(logs, starts)
    shares = np.exp(logs - np.repeat(top, np.diff(np.r_[starts, len(logs)])))
    return top + np.log(np.add.reduceat(shares, starts))


class Lattice:
    """All segmentations of some words, as choices of a next piece at each byte.

    ``edges[first[i]:first[i + 1]]`` are the pieces that can start at byte ``i``,
    ``ends`` where they lead, and ``chance`` the probability of each, given that the
    text is cut at ``i``. ``steps`` are the running sums of a byte's chances.
    """

    def __init__(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces):
        n = len(raw)
        left = np.repeat(ends, ends - starts) - np.arange(n)
        froms, tos, names = [], [], []
        covered = np.zeros(n, bool)
        heads = (raw & 0xC0) != 0x80
        widths = np.where(raw < 0x80, 1, np.where(raw < 0xE0, 2, np.where(raw < 0xF0, 3, 4)))
        begin, size = np.flatnonzero(heads), 0
        known = np.zeros(len(begin), np.int64)  # the beginning of a piece that the text has there
        while len(begin):
            inside = left[begin] > size
            begin, known = begin[inside], known[inside]
            at = pieces.base[known] + raw[begin + size]
            alive = pieces.before[at] == known
            begin, known, size = begin[alive], pieces.following[at[alive]], size + 1
            ids = pieces.whole[known]
            hit = ids >= 0
            found = begin[hit]
            froms.append(found), tos.append(found + size), names.append(ids[hit])
            covered[found[widths[found] == size]] = True
        plain = np.flatnonzero(~np.repeat(covered[heads], np.diff(np.r_[np.flatnonzero(heads), n])) if n else covered)
        froms.append(plain), tos.append(plain + 1), names.append(pieces.byte_ids[raw[plain]])
        froms, tos, names = map(np.concatenate, (froms, tos, names))
        order = np.argsort(froms, kind="stable")
        froms, self.ends, self.edges = froms[order], tos[order], names[order]
        self.first = np.r_[0, np.cumsum(np.bincount(froms, minlength=n))]
        total, weight = np.full(n + 2, -np.inf), pieces.weights[self.edges]
        total[n + 1] = 0.0  # where pieces lead that end their word
        self.stops = np.zeros(n + 1, bool)
        self.stops[ends] = True
        far = left[froms]
        by_distance = np.argsort(far.astype(np.uint16) if far.max(initial=0) < 1 << 16 else far, kind="stable")  # short numbers sort faster
        cuts = np.flatnonzero(np.r_[True, np.diff(far[by_distance]) > 0, True]) if len(far) else [0]
        leads = np.where(far == self.ends - froms, n + 1, self.ends)
        sorted_froms, sorted_leads, sorted_weight = froms[by_distance], leads[by_distance], weight[by_distance]
        for a, b in zip(cuts, cuts[1:]):  # from the words' ends to their starts
            here = sorted_froms[a:b]
            groups = np.flatnonzero(np.r_[True, here[1:] > here[:-1]])
            total[here[groups]] = _log_sums(sorted_weight[a:b] + total[sorted_leads[a:b]], groups)
        after = total[leads]
        with np.errstate(invalid="ignore"):
            self.log_chance = np.where(np.isfinite(after), weight + after - total[froms], -np.inf)
        self.chance = np.exp(self.log_chance)
        likely = np.argsort(froms - 0.9 * self.chance, kind="stable")  # a draw mostly ends at the first edge it looks at
        self.ends, self.edges, self.log_chance, self.chance = self.ends[likely], self.edges[likely], self.log_chance[likely], self.chance[likely]
        running = np.r_[0.0, np.cumsum(self.chance)]
        share = running[1:] - running[self.first[froms]]
        self.steps = share

    def draw(self, at: np.ndarray, noise) -> tuple[np.ndarray, np.ndarray]:
        """For each start a random way to the end of its word: whose piece it is, and the edges in order."""
        owner, whose, taken = np.arange(len(at)), [], []
        while len(owner):
            edge, last, mark = self.first[at], self.first[at + 1] - 1, noise(owner)
            passed = np.flatnonzero((self.steps[edge] < mark) & (edge < last))
            while len(passed):
                edge[passed] += 1
                passed = passed[(self.steps[edge[passed]] < mark[passed]) & (edge[passed] < last[passed])]
            whose.append(owner), taken.append(edge)
            going = ~self.stops[self.ends[edge]]
            owner, at = owner[going], self.ends[edge[going]]
        if not whose:
            return owner, owner
        whose, taken = np.concatenate(whose), np.concatenate(taken)
        order = np.argsort(whose, kind="stable")
        return whose[order], taken[order]


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((mix(seed) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _capped(value: float, cap: float) -> float:
    """The Gumbel value of a set of segmentations, given that the highest of all is ``cap``."""
    return -np.logaddexp(-cap, -value)


def _largest(values: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` largest values are (all, if fewer)."""
    return np.argpartition(-values, n - 1)[:n] if n < len(values) else np.arange(len(values))


def sampled(text: pa.Array, keys: np.ndarray, k: int, pieces: Pieces) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` different (ids, log-probability, inclusion probability), best first."""
    raw, offsets = utf8(text)
    texts = len(offsets) - 1
    spaced = np.full(len(raw) + texts, 32, np.uint8)  # every text starts with a blank
    starts_at = offsets[:-1] + np.arange(texts)
    body = np.ones(len(spaced), bool)
    body[starts_at] = False
    spaced[body] = raw
    blank = spaced == 32
    opens = blank & ~np.r_[False, blank[:-1]]
    opens[starts_at] = True
    starts = np.flatnonzero(opens)
    ends = np.r_[starts[1:], len(spaced)]
    _, one, which = np.unique(segment_hashes(spaced, starts, ends), return_index=True, return_inverse=True)
    sizes = ends[one] - starts[one]
    word_ends = np.cumsum(sizes)
    word_starts = word_ends - sizes
    own = np.repeat(starts[one] - word_starts, sizes) + np.arange(int(sizes.sum()))
    lattice = Lattice(spaced[own], word_starts, word_ends, pieces)
    words = word_starts[which]
    first_word = np.searchsorted(starts, np.r_[starts_at, len(spaced)])
    keys = mix(keys.view(np.uint64))

    found: list[list] = [[] for _ in range(texts)]
    open_: list[list] = [[] for _ in range(texts)]  # (highest value, log-mass, earlier edges, whole words in them, refused edges)
    gumbel = -np.log(-np.log(_uniform(keys + np.uint64(BASE & 0xFFFFFFFF))))
    todo = [(t, float(gumbel[t]), np.zeros(0, np.int64), 0) for t in range(texts)]
    for turn in range(k):
        rows, lengths, begin = [], [], []
        for t, _, kept, done in todo:
            tail = words[first_word[t] + done : first_word[t + 1]]
            if len(kept) and not lattice.stops[lattice.ends[kept[-1]]]:
                tail = np.r_[lattice.ends[kept[-1]], tail]
            begin.append(tail), lengths.append(len(tail)), rows.append(t)
        begin = np.concatenate([np.zeros(0, np.int64), *begin])
        serial = np.arange(len(begin)) - np.repeat(np.cumsum([0, *lengths])[:-1], lengths)
        seeds = np.repeat(keys[rows], lengths) + (serial.astype(np.uint64) * np.uint64(k) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
        ticks = [0]

        def noise(owner: np.ndarray) -> np.ndarray:
            ticks[0] += 1
            return _uniform(seeds[owner] ^ np.uint64(ticks[0] * 0xD1342543DE82EF95 % (1 << 64)))

        whose, edges = lattice.draw(begin, noise)
        cuts = np.searchsorted(whose, np.cumsum([0, *lengths]))
        parts = [part for (_, _, kept, _), a, b in zip(todo, cuts, cuts[1:]) for part in (kept, edges[a:b])]
        ways = np.concatenate(parts)  # the texts' segmentations end to end
        sizes = np.array([len(kept) for _, _, kept, _ in todo]) + np.diff(cuts)
        at = np.r_[0, np.cumsum(sizes)]
        logs, left = lattice.log_chance[ways], 1.0 - lattice.chance[ways]
        sums = np.zeros(len(ways) + 1)
        for a, b in zip(at, at[1:]):
            np.cumsum(logs[a:b], out=sums[a + 1 : b + 1])
        totals, before = sums[at[1:]], sums[:-1]
        before[at[:-1]] = 0.0
        refusals = [open_[t].pop()[4] if turn and open_[t] else set() for t in rows]
        depths = [max(len(kept) - 1, 0) for _, _, kept, _ in todo]
        for a, depth, refused in zip(at, depths, refusals):
            if refused:
                left[a + depth] -= lattice.chance[list(refused)].sum()
        with np.errstate(divide="ignore"):
            mass = before + np.log(np.where(left > 1e-12, left, 0.0))
        place = (np.arange(len(ways)) - np.repeat(at[:-1], sizes)).astype(np.uint64)
        dice = -np.log(-np.log(_uniform(np.repeat(keys[rows], sizes) + (place + np.uint64(1)) * np.uint64(2654435761) + np.uint64(turn + 1))))
        values = mass + dice  # before they are capped, which keeps their order
        following = []
        for row, (t, value, _, _) in enumerate(todo):
            a, b, depth, refused = int(at[row]), int(at[row + 1]), depths[row], refusals[row]
            way = ways[a:b]
            found[t].append([way, float(totals[row]), value])
            best = a + depth + _largest(values[a + depth : b], k - turn)  # no more sets can be opened
            for j in best[np.isfinite(mass[best])].tolist():
                head = ways[a:j]
                done = int(np.count_nonzero(lattice.stops[lattice.ends[head]]))
                open_[t].append((float(_capped(values[j], value)), float(mass[j]), head, done, ({int(ways[j])} | (refused if j == a + depth else set()))))
            open_[t].sort(key=lambda s: s[0])
            if turn + 1 < k and open_[t]:
                value, _, head, done, refused = open_[t][-1]
                spot = int(lattice.ends[head[-1]]) if len(head) and not lattice.stops[lattice.ends[head[-1]]] else int(words[first_word[t] + done])
                choices = np.array([e for e in range(lattice.first[spot], lattice.first[spot + 1]) if e not in refused])
                chances = np.cumsum(lattice.chance[choices])
                pick = _uniform(keys[t : t + 1] ^ np.uint64((turn + 1) * 0xA24BAED4963EE407 % (1 << 64)))[0] * chances[-1]
                chosen = int(choices[min(np.searchsorted(chances, pick), len(choices) - 1)])
                following.append((t, value, np.r_[head, chosen], done + 1))
        todo = following
        if not todo:
            break
    out = []
    for t in range(texts):
        bar = open_[t][-1][0] if open_[t] else -np.inf
        out.append([(lattice.edges[way], log, float(-np.expm1(-np.exp(min(log - bar, 50.0))))) for way, log, _ in found[t]])
    return out


def _model(docs: DataFrame, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())  # the vocabulary file, of fixed size


def segment(docs: DataFrame, text: str = "text", key: str = "doc_id", k: int = 2, model_path: str | None = None, temperature: float = 1.0) -> Column:
    """A column with up to ``k`` different segmentations of each text, sampled without replacement.

    Each has its piece ``ids``, their number ``n_pieces`` and checksum ``ids_crc32``, its ``log_probability``, its
    ``inclusion`` probability given the first value left out, by which samples are
    weighted, and ``restored``, whether decoding gives the text again. A text with
    fewer than ``k`` segmentations has them all, with inclusion 1. A null or empty
    text is its leading blank alone. Equal keys and texts get equal samples; null
    keys count as equal. A higher ``temperature`` favours likely pieces more. The
    vocabulary is by default the one in ``TOKENIZER_DIR``.
    """
    use_small_batches(docs.sparkSession)
    model = _model(docs, model_path)

    @F.arrow_udf(ArrayType(_SAMPLE))
    def ways(texts: pa.Array, keys: pa.Array) -> pa.Array:
        pieces, parts = _pieces(model.value, temperature), []
        keys = keys.to_numpy(zero_copy_only=False).astype(np.int64)
        for first, part in slices(texts):  # a few megabytes at a time
            raw, ends = utf8(part)
            counts, rows = [0], []
            for a, b, found in zip(ends, ends[1:], sampled(part, keys[first : first + len(part)], k, pieces)):
                counts.append(len(found))
                for ids, log, inclusion in found:
                    rows.append((len(ids), zlib.crc32(ids.astype("<u4").tobytes()), log, inclusion, pieces.decode(ids) == raw[a:b].tobytes(), ids.astype(np.int32)))
            *columns, ids = zip(*rows)
            columns = [*map(pa.array, columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()))]
            columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), np.concatenate(ids)))
            parts.append(pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(columns, _SAMPLE.fieldNames())))
        return pa.concat_arrays(parts) if parts else pa.nulls(0)

    return ways(F.col(text), F.xxhash64(key))


def restore(docs: DataFrame, ids: str, model_path: str | None = None) -> Column:
    """A column with the text of each list of piece ids; null stays null."""
    model = _model(docs, model_path)

    @F.arrow_udf(StringType())
    def texts(lists: pa.Array) -> pa.Array:
        pieces = _pieces(model.value, 1.0)
        return pa.array([None if x.as_py() is None else pieces.decode(x.values.to_numpy()).decode() for x in lists], pa.string())

    return texts(F.col(ids))
