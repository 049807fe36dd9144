"""Vectorised hashing of the words, word shingles and byte n-grams of Arrow text columns."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK = 1 << 21
BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: ASCII upper case to lower case, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Space, tab, newline, vertical tab, form feed and carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ROLES = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(SHINGLE_WORDS + 1)], dtype=np.uint64)


def release() -> None:
    """Give freed memory back to the system.

    Python workers live on from stage to stage, and the allocators would keep the most that
    any of them needed. Does nothing for C libraries that have no such call.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and the offset of each row; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole rows with about ``size`` bytes each, with the index of their first row."""
    _, offsets = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, column.slice(first, last - first)
        first = last


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(n, BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


_UP, _DOWN = _powers(1 << 12)


def segment_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment ``raw[start:end]``; equal bytes give equal hashes.

    Segments must be in order and not overlap. The work is done in runs of
    segments, so memory is bounded by the run size or the longest segment.
    """
    global _UP, _DOWN
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + (CHUNK >> 2), side="right")))
        low, high = int(starts[first]), int(ends[last - 1])
        if high - low > len(_UP):
            _UP, _DOWN = _powers(1 << (high - low).bit_length())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((raw[low:high].astype(np.uint64) + np.uint64(1)) * _UP[: high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[b] - sums[a]) * _DOWN[np.minimum(a, high - low - 1 if high > low else 0)]
        first = last
    return mix(out ^ (ends - starts).astype(np.uint64))


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offset of each row's first word.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    """
    raw, offsets = utf8(column)
    raw = LOWER[raw]
    inside = ~IS_SPACE[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return segment_hashes(raw, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of runs of five words.

    A text of fewer words has its whole word sequence as one; one without words
    (or null) has none.
    """
    for _, part in slices(column):
        hashed, offsets = words(part)
        n = len(hashed) - SHINGLE_WORDS + 1
        runs = np.zeros(max(n, 0), np.uint64)
        for k in range(SHINGLE_WORDS if n > 0 else 0):
            runs += hashed[k : k + n] * _ROLES[k]
        runs = mix(runs)
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                short = (hashed[a:b] * _ROLES[: b - a]).sum(dtype=np.uint64, keepdims=True)
                yield mix(short + _ROLES[-1:] * np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
