"""Spelling variants, nearest neighbours and resampling against brute-force versions.

All words, texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cobbler.llm import neighbours, resampling, spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    rows = {}
    for word, n in counts.items():
        close = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = close[0][1] if close and -close[0][0] >= ratio * n else None
        rows[word] = (form, n, len(close), counts[form] if form else None)
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return {(word, form, root(word), n, m, form_n) for word, (form, n, m, form_n) in rows.items()}


def made_up_words() -> dict[str, int]:
    dice, counts = random.Random(4), {}
    for _ in range(150):
        word = "".join(dice.choice("aenrtsàÿz") for _ in range(dice.randint(6, 9)))
        counts[word] = dice.choice([5, 30, 200, 1000, 6000])
        for _ in range(4):  # variants of variants, with ties
            at = dice.randrange(len(word))
            word = dice.choice([word[:at] + word[at + 1 :], word[:at] + "q" + word[at:], word[:at] + "e" + word[at + 1 :]])
            counts[word] = dice.choice([5, 30, 30, 150])
    long = "ab" * 200
    return {w: n for w, n in counts.items() if w} | {long: 100, long + "a": 9, "e" * 12: 50, "e" * 13: 5, "x" + "e" * 12: 5, "einzel": 7}


@pytest.mark.parametrize("subtree", [16384, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, subtree):
    monkeypatch.setattr(spelling, "SUBTREE", subtree)
    counts = made_up_words()
    rows = [(w, n, "x", 1) for w, n in counts.items()] + [(None, 9, "x", 1)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long, form string, subtree int"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(variants(counts), key=str)


def test_words_are_counted_and_damaged(spark):
    texts = [(1, "Größer größer GRÖSSER naïve-Straße2Straße"), (2, None), (3, ""), (None, "Straße " * 3000), (1, "Größer"), (4, "short word")]
    want = Counter()
    for name, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = zlib.crc32(f"{'' if name is None else name}:{run}".encode())
            want[run if code % 3 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 1
    docs = spark.createDataFrame([(i, t, 1, "w") for i, t in texts], "doc_id long, text string, n int, word string")
    got = spelling.count_words(docs, least=1, damage_every=3).collect()
    assert {(r.word, r.n) for r in got} == {(w, n) for w, n in want.items() if len(w) >= 6}


def test_no_words_no_variants(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0


def true_neighbours(rows, queries, k=5):
    fine = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i is not None and fine(v)}
    for q in queries:
        if q in unit:
            scores = sorted((-round(float(unit[q] @ v), 12), i) for i, v in unit.items() if i != q and len(v) == len(unit[q]))
            yield q, scores[:k]


def test_neighbours_reach_the_wanted_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    dice = np.random.default_rng(5)
    centres = dice.normal(size=(12, 16)) * 3
    points = (centres[dice.integers(0, 12, 3000)] + dice.normal(size=(3000, 16))).tolist()
    points[100:400] = [points[0]] * 300  # a vector that many rows share
    rows = list(enumerate(points))
    table = spark.createDataFrame([(i, v, 1, "s") for i, v in rows], "vec_id long, embedding array<double>, first int, ids string")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    assert len(found) == len(got) == 60 * 5
    want = dict(true_neighbours(rows, range(0, 3000, 50)))
    mine = {q: {found[q, k][0] for k in range(1, 6)} for q in want}
    assert sum(len(mine[q] & {i for _, i in best}) for q, best in want.items()) >= 0.9 * 300
    assert [found[100, k][0] for k in range(1, 6)] == [0, 101, 102, 103, 104]
    for (q, _), (i, score) in found.items():
        a, b = np.array(points[q]), np.array(points[i])
        assert score == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), abs=1e-12)


def test_neighbours_of_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [None, 1.0]), (8, [1.0, 1.0, 1.0]), (None, [1.0, 0.0]), (9, [1e200, 1e200]), (9, [1e200, 1e200])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table).collect()
    want = {(q, k + 1, i, -s) for q, best in true_neighbours([(i, v if i != 9 else [1.0, 1.0]) for i, v in rows], range(9)) for k, (s, i) in enumerate(best)}
    assert {(r.query_id, r["rank"], r.vec_id, round(r.score, 12)) for r in got if r.query_id != 9} == want
    assert neighbours.nearest_neighbours(table.where("vec_id > 90"), table).count() == 0


def test_resampling_equals_a_plain_sort(spark):
    dice = random.Random(7)
    vocabulary = [f"w{k}é" for k in range(60)] + ["The", "THE", "x-y"]
    texts = [(i, " ".join(dice.choices(vocabulary, k=dice.randint(0, 60)))) for i in range(500)]
    texts += [(500, None), (501, ""), (502, "again " * 5000), (7, texts[7][1]), (None, texts[7][1])]
    target = [("w1é w2é the " * 20,), (None,), ("",)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    bucket = lambda w: zlib.crc32(w.encode()) % 10000
    s, t = (Counter(bucket(w) for text in side for w in split(text)) for side in ([x for _, x in texts], [x for x, in target]))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    want = []
    for i, text in texts:
        found = [gain(bucket(w)) for w in split(text)]
        weight, score = sum(found) // len(found) if found else 0, None
        if i is not None:
            h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([i, len(found), weight, score, None])
    able = sorted((r for r in want if r[0] is not None and r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for k, row in enumerate(able[: len(able) * 10 // 100]):
        row[4] = k + 1
    docs = spark.createDataFrame([(i, x, 1, "w") for i, x in texts], "doc_id long, text string, rank int, weight string")
    got = resampling.resample(docs, spark.createDataFrame(target, "text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_kth_key_of_ties(spark):
    rows = [(a, b) for a, b in itertools.product(range(6), range(9)) for _ in range(3)]
    keys = spark.createDataFrame(rows, "a long, b long")
    assert [resampling.kth_key(keys, k) for k in (1, 80, 162, 163)] == [sorted(rows)[0], sorted(rows)[79], (5, 8), None]
