"""Named data-quality rules.

A rule is a name and a boolean ``Column``. It passes only when the predicate is
TRUE: under SQL three-valued logic a NULL result fails, so a row can never end up
in neither the valid nor the quarantined table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named predicate; ``build`` returns the Column so it binds lazily to any DataFrame."""

    name: str
    build: Callable[[], Column]

    def predicate(self) -> Column:
        return self.build()


def passes(rule: Rule) -> Column:
    """TRUE when the rule holds; FALSE when it fails or evaluates to NULL."""
    return F.coalesce(rule.predicate(), F.lit(False))


def all_pass(rules: Sequence[Rule]) -> Column:
    """TRUE when every rule holds, each evaluated on its own."""
    return reduce(lambda a, b: a & b, [passes(r) for r in rules])


def not_null(name: str, column: str) -> Rule:
    return Rule(name, lambda: F.col(column).isNotNull())


def null_or(name: str, column: str, test: Callable[[Column], Column]) -> Rule:
    return Rule(name, lambda: F.col(column).isNull() | test(F.col(column)))
