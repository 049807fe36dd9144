"""Personal data in texts: rule-based spans, and more spans by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers that follow strict
rules are always reported. Looser candidates (a card number with a wrong digit, a
phone number without a country code, an address written with ``(at)``) are judged
by labelers that vote for, against or not at all: a rule check, a gazetteer, the
words before the candidate, and its shape. Expectation-maximisation over the counts
of all vote patterns estimates how reliable each labeler is, and a logistic span
classifier trained on the result decides.

All rows are read and scored with built-in expressions; only the counts of vote
patterns, a few hundred at most, reach the Spark driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "A-Za-z0-9._%+-"
#: Strict patterns. Possessive repeats and the look-behinds change no match; they keep long runs linear.
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.() -])(?<![0-9+.()-] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: A cheap test that a text can hold a match.
HINT = {"email": "@", "ip": ".", "phone": "+"}

#: Common top-level domains.
DOMAINS = r"(?i)(?:\.|dot[)\]] ?)(?:com|org|net|edu|gov|info|io|co|de|fr|es|it|nl|uk|eu|us|ca|au|in|br|jp|cn|ru|ch|at|pl|se|mx)$"
#: Leading digits of the large card issuers.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
#: First and last IP blocks that no public host has.
RESERVED = r"^(?:0|127|22[4-9]|2[3-5][0-9])\."
#: Words that announce each kind of data, in English, German, French and Spanish.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|adresse|serveur|servidor)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|karte|kreditkarte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|anruf|handy|téléphone|appel|teléfono|llame)\b",
}
VOTES = ("rule", "gazetteer", "context", "shape")


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches with their code-point positions and the text on both sides.

    The texts between matches give the positions: each match starts after all
    texts and matches before it.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    n = F.size(found)
    steps = F.zip_with(
        F.zip_with(F.slice(between, F.lit(1), n), F.slice(between, F.lit(2), n), lambda a, b: F.struct(a.alias("left"), b.alias("right"))), found,
        lambda sides, value: F.struct(F.char_length(sides["left"]).alias("gap"), F.right(sides["left"], F.lit(40)).alias("before"), F.left(sides["right"], F.lit(1)).alias("after"), value.alias("value")))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,before:string,after:string,value:string>>)")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.char_length(x["value"])
        one = F.struct(start.alias("start"), end.alias("end"), x["before"].alias("before"), x["after"].alias("after"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda done: done["found"])
    may = text.rlike(pattern) if not strict or kind not in HINT else text.contains(HINT[kind]) & text.rlike(pattern)
    return F.transform(F.when(may, spans).otherwise(empty), lambda s: _voted(s, kind, strict))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _voted(span: Column, kind: str, strict: bool) -> Column:
    """A span with its labelers' votes; ``base`` marks a strict match that passes its kind's check."""
    value, yes, no = span["value"], F.lit(True), F.lit(False)
    digits = F.regexp_replace(value, "[^0-9]", "")
    length = F.length(digits)
    passes = {
        "email": yes,
        "ip": value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"),
        "card": length.between(12, 19) & F.coalesce(F.call_function("luhn_check", digits), no),
        "phone": length.between(9, 15),
    }[kind]
    known = {"email": value.rlike(DOMAINS), "ip": ~value.rlike(RESERVED), "card": digits.rlike(ISSUERS), "phone": ~digits.rlike("^0")}[kind]
    usual = {
        "email": length < 10, "ip": F.length(value).between(7, 15),
        "card": value.rlike(r"^(?:[0-9]{13,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})$"),
        "phone": value.rlike(r"[ ().-]"),
    }[kind]
    free = ~span["before"].rlike(r"[\p{L}\p{N}=/_\"-]$") & ~span["after"].rlike(r"^[\p{L}\p{N}/_\"-]")
    votes = {"rule": _vote(passes, yes) if strict else F.lit(0), "gazetteer": _vote(known, yes), "context": _vote(span["before"].rlike(CUES[kind]), no), "shape": _vote(usual & free, yes)}
    return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), span["end"].alias("end"), (passes if strict else no).alias("base"),
                    *(votes[v].cast("int").alias(v) for v in VOTES))


def candidates(text: Column) -> Column:
    """All strict and loose matches of a text; loose ones only where no valid strict one lies."""
    text = F.coalesce(text, F.lit(""))
    strict = F.concat(*(_matches(text, kind, pattern, True) for kind, pattern in STRICT.items()))
    loose = F.concat(*(_matches(text, kind, pattern, False) for kind, pattern in LOOSE.items()))
    return F.concat(strict, loose)


def _clear(spans: Column) -> Column:
    """The valid strict spans, and those others that overlap none of them."""
    base = F.filter(spans, lambda s: s["base"])
    return F.filter(spans, lambda s: s["base"] | ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def reliabilities(patterns: list[tuple[tuple[int, ...], bool, int]], rounds: int = 50) -> list[float]:
    """The probability that each vote pattern (votes, valid by the strict rules, count) is personal data.

    Expectation-maximisation over the labelers' chances to vote for, against or not
    at all, given the truth. Strictly valid spans are personal data by definition.
    """
    truth = [1.0 if base else min(0.9, max(0.1, 0.5 + 0.2 * sum(votes))) for votes, base, _ in patterns]
    for _ in range(rounds):
        share = (1 + sum(t * n for t, (_, _, n) in zip(truth, patterns))) / (2 + sum(n for _, _, n in patterns))
        chance = {}
        for j in range(len(VOTES)):
            for y in (0, 1):
                seen = {v: 1.0 for v in (-1, 0, 1)}
                for t, (votes, _, n) in zip(truth, patterns):
                    seen[votes[j]] += n * (t if y else 1 - t)
                chance |= {(j, y, v): x / sum(seen.values()) for v, x in seen.items()}
        for k, (votes, base, _) in enumerate(patterns):
            odds = math.log(share / (1 - share)) + sum(math.log(chance[j, 1, v] / chance[j, 0, v]) for j, v in enumerate(votes))
            truth[k] = 1.0 if base else 1 / (1 + math.exp(-max(-30, min(30, odds))))
    return truth


def _features(kind: int, votes: tuple[int, ...]) -> list[int]:
    """Which of the classifier's weights apply: one for the kind, one for each labeler's vote."""
    return [kind, *(len(KINDS) + 3 * j + v + 1 for j, v in enumerate(votes))]


def span_classifier(rows: list[tuple[int, tuple[int, ...], bool, int]], steps: int = 400) -> list[float]:
    """Weights of a logistic classifier of (kind, votes), trained on the estimated truth."""
    truth = reliabilities([r[1:] for r in rows])
    weights = [0.0] * (len(KINDS) + 3 * len(VOTES))
    total = sum(r[3] for r in rows) or 1
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for t, (kind, votes, _, n) in zip(truth, rows):
            used = _features(kind, votes)
            error = 1 / (1 + math.exp(-sum(weights[i] for i in used))) - t
            for i in used:
                slope[i] += error * n / total
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def train(docs: DataFrame, text: str = "text") -> list[float]:
    """Fit the span classifier on the vote patterns of all candidates of all texts."""
    spans = docs.select(F.explode(_clear(candidates(F.col(text)))).alias("s")).select("s.*")
    rows = spans.groupBy("kind", *VOTES, "base").count().collect()  # a row for each pattern, under 700
    return span_classifier(sorted((r["kind"], tuple(r[v] for v in VOTES), r["base"], r["count"]) for r in rows))


def personal_spans(text: Column, weights: list[float]) -> Column:
    """The spans of each text by start and kind: ``start``, ``kind`` (its index in ``KINDS``), ``end`` and ``base``.

    Positions count code points from 0, the end is exclusive. Strictly valid spans
    are always there (``base``), others if the classifier finds them likelier than
    not. A null or empty text has none.
    """

    def likely(s: Column) -> Column:
        kind = F.element_at(F.array(*map(F.lit, weights[: len(KINDS)])), s["kind"] + 1)
        parts = [F.element_at(F.array(*map(F.lit, weights[at : at + 3])), s[v] + 2) for v, at in zip(VOTES, range(len(KINDS), len(weights), 3))]
        return reduce(lambda a, b: a + b, parts, kind) > 0

    kept = F.filter(_clear(candidates(text)), lambda s: s["base"] | likely(s))
    return F.array_sort(F.transform(kept, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "kind", "end", "base")))))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans only the first is named."""
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        name = F.when(s["start"] >= done["at"], F.element_at(names, s["kind"] + 1)).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], F.array(F.concat(gap, name))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    whole = F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
