"""The training-data operators against brute-force versions, round trips and held-out rows.

All texts, numbers, addresses and vectors below are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cobbler.llm import bundles, language, likelihood, lines, nearest, overlap, packing, personal, queries, segments, vectors

DOCS = "doc_id long, text string, source string, removed_lines int, key int"


def words(n: int, seed: int) -> list[str]:
    dice = random.Random(seed)
    return ["".join(dice.choice("abcdefghij") for _ in range(dice.randint(2, 7))) for _ in range(n)]


def table(spark, texts):
    """Documents with extra columns whose names clash with those inside the operators."""
    return spark.createDataFrame([(i, t, "s", 1, 2) for i, t in texts], DOCS)


def odd_texts() -> list[tuple[int | None, str | None]]:
    base = words(120, 1)
    near = [base[:k] + ["changed"] + base[k + 1 :] for k in (10, 50, 90)]
    texts = [" ".join(base), " ".join(base).upper(), *map(" ".join, near), None, "", " \t\n", "one two", "One  TWO", "one two three", " ".join(words(30_000, 2)), " ".join(base[:60] + words(60, 3))]
    return [*enumerate(texts), (None, " ".join(base)), (12, texts[12]), (40, "only here, only once, and only short")]


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(found[k : k + 5]) for k in range(max(len(found) - 4, 1))} if found else set()


def test_near_duplicates_equal_all_pairs(spark):
    hot = words(60, 9)
    copies = [(100 + k, " ".join(hot[:k] + [f"own{k}"] + hot[k + 1 :])) for k in range(40)]
    rows = odd_texts() + copies
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows if i is not None}
    for _ in range(len(group)):
        before = dict(group)
        for (a, x), (b, y) in itertools.combinations([s for s in sets if s[0] is not None and s[1]], 2):
            if 100 * len(x & y) >= 75 * len(x | y):
                group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = overlap.near_duplicates(table(spark, rows)).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=key) == sorted(((i, len(s), group.get(i)) for i, s in sets), key=key)


def test_near_duplicate_families_match_brute_force(spark):
    """Copies around the threshold, some of them copied again: most differ from the first text in their own places."""
    dice = random.Random(3)
    texts = []
    for length in (8, 60, 120, 200):
        first = [f"w{dice.randrange(3000)}" for _ in range(length)]
        copied = [first]
        for _ in range(30):
            text = list(dice.choice(copied))
            for _ in range(int(length * dice.choice([0.01, 0.03, 0.05, 0.07])) + dice.randint(0, 1)):
                at = dice.randrange(len(text))
                text[at : at + dice.randint(0, 1)] = [f"w{dice.randrange(3000)}"] * dice.randint(0, 1)
            texts.append(text)
            if dice.random() < 0.15:
                copied.append(text)
    sets = [shingles(" ".join(t)) for t in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 4 < len(set(group)) < len(group)
    got = overlap.near_duplicates(table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_packing_is_gapless_and_tight(spark):
    rows = odd_texts()
    got = packing.pack(table(spark, rows), capacity=64, with_ids=True).toPandas()
    from tokenizers import Tokenizer
    import os

    read = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read.encode_special_tokens = True
    want = sorted(np.array([*read.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for _, t in rows)
    parts = got.sort_values(["start"]).groupby(got.doc_id.fillna(-1))
    single = [i for i, n in got[got.start == 0].groupby(got.doc_id.fillna(-1)).size().items() if n == 1]
    assert all(b"".join(parts.get_group(i).ids) in want for i in single)
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 64) + 1


def test_long_white_space_is_encoded_like_any_other(spark):
    import os

    from tokenizers import Tokenizer

    read = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read.encode_special_tokens = True
    texts = ["a" + " " * 1_100_000 + "word", "a\n" + "\n" * 1_100_000 + "word <|endoftext|>", "end" + " \t" * 40_000, " " * 70_000 + "\x1cb" + "\n" * 70_000 + "12"]
    got = packing.pack(table(spark, list(enumerate(texts))), capacity=1 << 21, with_ids=True).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == {k: [*read.encode(t, add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}


def test_workers_get_long_texts_in_small_batches(spark):
    packing.pack(spark.createDataFrame([(1, "some words")], "doc_id long, text string"))
    long = spark.range(400, numPartitions=1).select(F.repeat(F.lit("word "), 10_000).alias("text"))  # made up for the test
    sizes = long.mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert sum(r.size for r in sizes) >= 20_000_000 and max(r.size for r in sizes) < 8_000_000


def test_shingles_are_counted_in_runs_of_bounded_size(monkeypatch):
    words = lambda k: " ".join(f"w{k}x{i}" for i in range(20)) + " the same five words again"
    texts = [words(k) for k in range(40)] + [" ".join(f"long{i}" for i in range(500))]  # one text is longer than a run
    batch = pa.record_batch({"text": pa.array(texts)})
    monkeypatch.setattr(overlap, "RUN", 200)
    runs = list(overlap._common_in_task(iter([batch])))
    assert len(runs) > 4 and sum(sum(r.column("sets").to_pylist()) for r in runs) == 40
    assert len({s for r in runs for s in r.column("shingle").to_pylist()}) == 1


def test_best_fit_takes_the_tightest_sequence():
    dice = random.Random(5)
    sizes = sorted((dice.randint(1, 40) for _ in range(400)), reverse=True)
    left: list[int] = []
    for size in sizes:
        fitting = [x for x in left if x >= size]
        if fitting:
            left.remove(min(fitting))
        left.append((min(fitting) if fitting else 50) - size)
    plan = packing.best_fit({s: sizes.count(s) for s in set(sizes)}, 50)
    assert max(first + -(-n // each) for _, _, n, first, each, _ in plan) == len(left)


def test_archives_restore_every_record(spark, tmp_path):
    rows = [(1, "http://a/ä b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "x", None), (4, "x", ""), (None, "x", "<p>é</p>"), (5, "y\r\nX: 1", "z" * 3_000_000), (6, "w", "a\r\n\r\nb")]
    index = bundles.write_archives(spark.createDataFrame(rows, "record_id long, target_uri string, payload string"), f"{tmp_path}/warc", frame_bytes=1000)
    index.write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    got = {r.record_id: r for r in bundles.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("response", None), "2": ("revisit", "1"), None: ("revisit", "1"), "3": ("response", None), "4": ("revisit", "3"), "5": ("response", None), "6": ("response", None)}
    assert all(r.payload.decode() == (p or "") for i, _, p in rows for r in [got[None if i is None else str(i)]] if r.record_type == "response")
    assert got["2"].payload_bytes == len("<p>é</p>".encode()) and got["1"].target_uri == "http://a/ä b" and got["5"].target_uri == "y\r\nX: 1"
    assert [r.record_id for r in bundles.read_records(index.where("record_id = '6'")).collect()] == ["6"]


def test_language_is_right_on_held_out_texts(spark):
    tongues = {"one": "abcdefgh", "two": "fghijklm"}
    dice = random.Random(3)
    text = lambda letters: " ".join("".join(dice.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(text(letters), lang) for lang, letters in tongues.items() for _ in range(200)]
    model = language.train(spark.createDataFrame([*rows, (None, "one"), ("abc", None)], "text string, lang string"))
    new = [(text(letters), lang) for lang, letters in tongues.items() for _ in range(50)]
    new += [(None, "und"), ("", "und"), ("12 !?", "und"), ("фы ва олд " * 9, None)]
    new = spark.createDataFrame(new, "text string, lang string")
    got = new.withColumn("found", language.identify(new, model)).collect()
    assert all(r.found.lang == r.lang and 0 <= r.found.score <= 1 for r in got if r.lang)
    assert [r.found.accepted for r in got] == [True] * 100 + [False] * 4
    none = language.train(new.where("false"))
    assert {r.f.lang for r in new.select(language.identify(new, none).alias("f")).collect()} == {"und"}


def test_nearest_vectors_equal_a_full_scan(spark):
    dice = np.random.default_rng(2)
    rows = dice.integers(-50, 50, (300, 8))
    rows[100:200] = rows[7]  # a very common vector
    data = [(int(i), [int(x) for x in v]) for i, v in enumerate(rows)]
    df = spark.createDataFrame([*data, (900, None), (901, [1, None]), (902, []), (None, [1] * 8), (903, [1, 2])], "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_inner_products(df, df.where("vec_id % 50 = 0 or vec_id = 903"), 5).collect()}
    want = {}
    for q in range(0, 300, 50):
        best = sorted((-int(rows[q] @ v), i) for i, v in enumerate(rows) if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_near_vectors_find_linked_pairs(spark):
    dice = np.random.default_rng(4)
    base = dice.normal(size=(30, 16))
    rows = np.concatenate([base, np.repeat(base, 9, axis=0) + dice.normal(0, 0.12, (270, 16)), np.repeat(base[:1], 50, axis=0)])
    labels = [int(x) for x in dice.integers(0, 2, len(rows))]
    data = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(rows, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0].tolist(), None), (904, [], 0)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels) & ~np.eye(len(rows), dtype=bool)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.9 * links.sum() <= found <= links.sum()
    assert all(got[i].n_links <= links[i].sum() and got[i].component_id <= i and got[i].kept == (got[i].component_id == i) for i in range(len(rows)))
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(900, 905))


def test_segmentations_are_distinct_and_restore_the_text(spark):
    texts = [(1, "Some  words\n\nhere"), (2, "漢字 🙂 ▁ é"), (3, ""), (4, None), (5, "x" * 5000), (5, "x" * 5000)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    rows = df.select("doc_id", "text", F.explode(segments.segment(df, k=4)).alias("s"))
    rows = rows.withColumn("again", segments.restore(rows, "s.ids")).collect()
    assert all(r.s.restored and r.again == (r.text or "") for r in rows)
    # the second text can only be cut in two ways: its last word with or without the blank
    ways = [[tuple(r.s.ids) for r in rows if r.doc_id == i] for i in range(1, 6)]
    assert [len(set(w)) for w in ways] == [4, 2, 1, 1, 4] and ways[4][:4] == ways[4][4:]


def test_sampled_segmentations_come_with_their_pieces(spark, tmp_path):
    texts = [(1, "Some  words\n\nhere"), (2, ""), (3, None), (4, "some more words")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.sampled_segmentations(spark, str(tmp_path))
    rows = found.withColumn("again", segments.restore(found, "ids")).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4}
    for r in rows:
        assert r.again == (dict(texts)[r.doc_id] or "") and r.restored
        assert (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) == (r.n_pieces, r.ids_crc32)


def test_table_of_beginnings_leads_to_every_piece_and_nowhere_else():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = segments.Pieces(f.read(), 1.0)
    ids = {name: i for i, name in reversed([*enumerate(pieces.bytes)]) if name and i not in pieces.byte_ids}
    begins = {name[:size] for name in ids for size in range(len(name) + 1)}

    def follow(name: bytes) -> int | None:
        at = 0
        for b in name:
            if pieces.before[pieces.base[at] + b] != at:
                return None
            at = pieces.following[pieces.base[at] + b]
        return int(pieces.whole[at])

    for name in [*ids, *(name + b"\xc3" for name in ids), *(name + b"e" for name in ids)]:
        assert follow(name) == (ids.get(name, -1) if name in begins else None)
    some = np.array([*ids.values()][:500])
    assert pieces.decode(some) == b"".join(pieces.bytes[i] for i in some)[1:]


def test_sampled_segmentations_follow_their_probabilities():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = segments.Pieces(f.read(), 1.0)
    n = 4000
    drawn = segments.sampled(pa.array(["abc"] * n), np.arange(n), 2, pieces)
    first = [tuple(r[0][0]) for r in drawn]
    chances = {tuple(ids): np.exp(log) for r in drawn for ids, log, _ in r}
    assert all(abs(first.count(way) / n - p) < 0.03 for way, p in chances.items())


def test_repeated_blocks_go_from_the_later_document(spark):
    block = [" ".join(words(12, s)) for s in range(4)]
    own = lambda s: " ".join(words(12, 100 + s))
    docs = {1: [own(1), *block, own(2)], 2: [own(3), *block, own(4)], 3: block, 4: [own(5), block[0], own(6)], 5: [own(7), "", own(8)], 6: None}
    rows = [(i, None if t is None else "\n".join(t)) for i, t in docs.items()] + [(None, "\n".join(block)), (2, "\n".join(docs[2]))]
    got = lines.remove_repeated_lines(table(spark, rows)).collect()
    assert len(got) == len(rows) and got[0].source == "s"
    text = {r.doc_id: r.text for r in got}
    want = dict(rows) | {2: "\n".join([own(3), own(4)]), 3: ""}
    assert text == want
    assert {r.doc_id: r.removed_lines for r in got}[2] == [1, 5]


def test_repeated_blocks_go_on_over_blank_lines(spark):
    passage = [" ".join(words(20, 200 + s)) for s in range(3)]
    rows = [(1, "\n\n".join(["first", *passage])), (2, "\n\n".join(["second", *passage, "end"])), (3, "\n \n\n".join(["third", *passage]))]
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], []), 2: ("second\n\n\nend", [2, 7]), 3: ("third\n \n", [3, 10])}


def test_repeated_blocks_need_one_earlier_document_with_all_of_it(spark):
    short = [" ".join(words(6, 300 + s)) for s in range(6)]
    rows = [(k, f"own {k}\n{line}") for k, line in enumerate(short)]  # each line is first seen alone
    passage = "\n".join(short)
    rows += [(10, f"mixed\n{passage}"), (11, f"copy\n{passage}\nend")]
    long = ["\n".join(" ".join(words(12, 400 + 10 * p + s)) for s in range(3)) for p in range(2)]
    rows += [(20, f"{long[0]}\nbetween\n{long[1]}"), (21, f"turned\n{long[1]}\nmiddle\n{long[0]}")]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(table(spark, rows)).collect()}
    assert got == dict(rows) | {11: "copy\nend", 21: "turned\nmiddle"}


@pytest.mark.parametrize("old, new", [([1, 2, 3, 4], [9, 2, 3, 8, 4]), ([1, 1, 1], [1, 1]), ([], [1]), ([1, 2, 3], [3, 2, 1])])
def test_patience_alignment_is_a_common_subsequence(old, new):
    kept = iter(old)
    assert all(new[j] in kept for j in lines.patience(old, new))


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_keeps_every_strict_span(spark):
    texts = [
        "mail é a.b@c.de_x@y.org, a@b@c.io and a@b", "1.2.3.4.5.6.7.8 and 256.1.1.1 or 001.02.3.4", "4111 1111-1111 1111, 4111111111111112 4111  1111",
        "+1 (202) 555-0143 +49.30.123456 +12", "🙂🙂 4111111111111111🙂a@b.cd", None, "", "a" * 50_000 + "@", "1" * 50_000, "+" + "1 " * 20_000,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = df.withColumn("spans", personal.personal_spans(F.col("text"), personal.train(df)))
    for row in found.withColumn("masked", personal.masked(F.col("text"), F.col("spans"))).collect():
        want = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, row.text or "") if valid(kind, m[0]))
        assert [(s.start, s.kind, s.end) for s in row.spans if s.base] == want
        assert row.masked == row.text if not row.spans else "[" in row.masked


def test_likelihood_prefers_learnt_order(spark):
    sentence = "the cat sat on the mat and the dog lay by the door all day long".split()
    dice = random.Random(1)
    texts = [" ".join(sentence[k:] + sentence[:k]) * 3 for k in range(16) for _ in range(40)]
    mixed = [" ".join(dice.sample(sentence * 3, 48)) for _ in range(20)]
    df = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string")
    model = likelihood.train(df, share=0.5, rounds=3)

    def score(rows):
        asked = spark.createDataFrame([(t,) for t in rows], "text string")
        return [r.s for r in asked.select(likelihood.score(asked, model).alias("s")).collect()]

    mean = lambda rows: np.mean([s.log_likelihood / s.n_words for s in score(rows)])
    assert mean(texts[:20]) > mean(mixed) + 0.5
    assert [tuple(s) for s in score([None, "", " "])] == [(0, 0.0)] * 3


def test_empty_tables(spark):
    docs = table(spark, odd_texts()).where("false")
    assert overlap.near_duplicates(docs).count() == lines.remove_repeated_lines(docs).count() == packing.pack(docs).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(none).count() == 0
    assert docs.select(personal.personal_spans(F.col("text"), personal.train(docs))).count() == 0
    assert docs.select(likelihood.score(docs, likelihood.train(docs))).count() == 0
    numbers = none.select("vec_id", F.col("embedding").cast("array<long>").alias("vector"))
    assert nearest.top_inner_products(numbers, numbers).count() == 0
