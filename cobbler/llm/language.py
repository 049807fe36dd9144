"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed byte n-grams, and a linear
softmax turns the average into language probabilities. Training is stochastic
gradient descent in numpy on a bounded, balanced sample of labelled rows. Held-back
rows of the sample then set the temperature that makes the probabilities honest,
and the score below which a text is rejected as none of the languages.

Averaging is linear, so for prediction embeddings and softmax weights fold into
one table with a score for each n-gram and language, and a text of any length costs
a lookup for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from cobbler.llm.texts import LOWER, release, utf8
from cobbler.session import use_small_batches

UNKNOWN = "und"
ORDERS = (2, 3, 4)
#: Bytes whose n-grams are held at once; each takes about fifty bytes of memory.
RUN = 1 << 18
#: Share of labels taken to be wrong when probabilities are calibrated.
DOUBT = 0.01
#: Bytes of words as they are, with A-Z in lower case; ASCII signs and digits are word ends.
_LETTERS = LOWER.copy()
_LETTERS[:128][~((np.arange(128) >= 97) & (np.arange(128) <= 122) | (np.arange(128) >= 65) & (np.arange(128) <= 90))] = 32

_VERDICT = StructType().add("lang", StringType()).add("score", DoubleType()).add("accepted", BooleanType())


@dataclass
class Model:
    """Languages, score table (n-gram buckets by languages), bias, temperature and least accepted score."""

    labels: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        return _softmax((averages + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def ngrams(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and hashed buckets of all n-grams inside words, in runs of bounded size, each by row.

    A word's n-grams include the blank before and after it; none crosses a word or a row.
    """
    raw, offsets = utf8(column)
    for low in range(0, len(raw), RUN):
        high = min(low + RUN, len(raw))
        own = _LETTERS[raw[low : high + max(ORDERS)]].astype(np.uint32)
        row = np.searchsorted(offsets, np.arange(low, high, dtype=np.int64), side="right") - 1 if len(offsets) < 3 else np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.clip(offsets, low, high)))
        for n in ORDERS:
            size = min(high - low, len(own) - n + 1)
            if size <= 0:
                continue
            code = np.full(size, n, np.uint32)
            good = np.ones(size, bool)
            for k in range(n):
                byte = own[k : k + size]
                code = code * np.uint32(0x01000193) ^ byte * np.uint32(0x9E3779B1)
                if 0 < k < n - 1:
                    good &= byte != 32
            good &= (own[:size] != 32) | (own[n - 1 : n - 1 + size] != 32)
            for k in range(1, n):  # an n-gram would run into the next row
                ends = offsets[1:] - k - low
                good[ends[(ends >= 0) & (ends < size)]] = False
            code ^= code >> np.uint32(15)
            yield row[:size][good], (code[good] % np.uint32(buckets)).astype(np.int64)


def averages(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """The mean of the table's rows over each text's n-grams; zero without any."""
    total, count = np.zeros((len(column), table.shape[1])), np.zeros(len(column))
    for rows, codes in ngrams(column, len(table)):
        if len(rows):
            starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            total[rows[starts]] += np.add.reduceat(table[codes], starts, axis=0)
            count[rows[starts]] += np.diff(np.r_[starts, len(rows)])
    return total / np.maximum(count, 1)[:, None]


def _profiles(buckets: int):
    """Each text's distinct buckets with their shares, as little-endian arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(len(batch)):
                counts = np.zeros(buckets)
                for _, codes in ngrams(batch.column("text").slice(k, 1), buckets):
                    counts += np.bincount(codes, minlength=buckets)
                used = np.flatnonzero(counts)
                rows.append((used.astype("<i4").tobytes(), (counts[used] / max(counts.sum(), 1)).astype("<f4").tobytes()))
            yield pa.record_batch({"lang": batch.column("lang"), "at": batch.column("at"), "used": pa.array([r[0] for r in rows], pa.binary()), "share": pa.array([r[1] for r in rows], pa.binary())})

    return run


def train(labelled: DataFrame, sample: int = 2400, buckets: int = 1 << 15, width: int = 16, epochs: int = 12, least: float = 1 / 3, false_rejections: float = 0.002) -> Model:
    """Fit the model on about ``sample`` rows of ``text`` and ``lang``, evenly from all languages.

    Rows are picked by a hash of their text, so the same rows give the same model.
    Every fifth row is held back for calibration. It sets the temperature, and the
    rejection score. That lies the share ``least`` of the way from even odds to
    certainty, or lower if it would reject more than the share ``false_rejections``
    of the known languages. Null
    texts or labels are left out; without any labelled row the model knows no
    language and rejects all texts.
    """
    use_small_batches(labelled.sparkSession)
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # a row for each language
    labels = sorted(counts)
    if not labels:
        return Model([], np.zeros((1, 0)), np.zeros(0))
    kept = F.create_map(*[F.lit(x) for k in labels for x in (k, min(1.0, sample / len(labels) / counts[k]))])[F.col("lang")]
    at = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    rows = labelled.withColumn("at", at).where(F.col("at") < kept * (1 << 40)).mapInArrow(_profiles(buckets), "lang string, at long, used binary, share binary").collect()
    rows.sort(key=lambda r: (r["at"], r["lang"]))
    used = [(np.frombuffer(r["used"], "<i4"), np.frombuffer(r["share"], "<f4")) for r in rows]
    truth = np.array([labels.index(r["lang"]) for r in rows])
    held = np.arange(len(rows)) % 5 == 4 if len(rows) >= 10 * len(labels) else np.zeros(len(rows), bool)

    def dense(which: np.ndarray) -> np.ndarray:
        out = np.zeros((len(which), buckets), np.float32)
        for i, k in enumerate(which):
            out[i, used[k][0]] = used[k][1]
        return out

    dice = np.random.default_rng(0)
    embed = dice.normal(0, 0.01, (buckets, width)).astype(np.float32)
    weights = dice.normal(0, 0.5, (width, len(labels))).astype(np.float32)
    bias = np.zeros(len(labels), np.float32)
    seen = [np.full_like(p, 1e-8) for p in (embed, weights, bias)]
    for _ in range(epochs):
        for batch in np.array_split(order := dice.permutation(np.flatnonzero(~held)), max(1, len(order) // 32)):
            x = dense(batch)
            hidden = x @ embed
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= max(1, len(batch))
            steps = (x.T @ (error @ weights.T), hidden.T @ error, error.sum(axis=0))
            for value, square, step in zip((embed, weights, bias), seen, steps):
                square += step * step
                value -= 0.2 * step / np.sqrt(square)
    model = Model(labels, (embed @ weights).astype(np.float32), bias)
    if held.any():
        check = np.flatnonzero(held)
        raw = np.concatenate([dense(part) @ model.table for part in np.array_split(check, -(-len(check) // 64))])
        wished = np.full((len(check), len(labels)), DOUBT / len(labels))
        wished[np.arange(len(check)), truth[check]] += 1 - DOUBT
        loss = lambda t: -(wished * np.log(_softmax((raw + bias) / t) + 1e-12)).sum()
        model.temperature = float(min(np.geomspace(0.2, 20, 60), key=loss))
        known = np.quantile(model.probabilities(raw).max(axis=1), false_rejections, method="lower")
        model.least = float(min(least + (1 - least) / len(labels), known))
    return model


def identify(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A column with the ``lang``, ``score`` (0 to 1) and ``accepted`` of each whole text.

    A null text or one without a letter is ``und`` with score 0 and is not
    accepted. Other texts get the likeliest language, and are accepted if their
    score reaches the calibrated one. Ties go to the first language by name.
    """
    shared = use_small_batches(docs.sparkSession).sparkContext.broadcast(model)  # its size is set by the parameters

    @F.arrow_udf(_VERDICT)
    def verdicts(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        known = shared.value
        letters = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        if known.labels:
            chances = known.probabilities(averages(texts, known.table))
            best, score = chances.argmax(axis=1), np.where(letters, chances.max(axis=1), 0.0)
            names = np.where(letters, np.array(known.labels, object)[best], UNKNOWN)
        else:
            score, names = np.zeros(len(texts)), np.full(len(texts), UNKNOWN, object)
        accepted = letters & (score >= known.least) & (names != UNKNOWN)
        release()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"])

    return verdicts(F.col(text), F.col(text).rlike(r"\p{L}"))
