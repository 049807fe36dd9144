"""Deterministic "latest row" selection.

Several steps keep one row per key: the latest change, the newest export, the
newest stock count. Ties must not depend on arrival or partitioning, so the
winner is the row with the greatest ordering values and, among equals, the
greatest row compared field by field in column order with NULL lowest. Spark
orders structs exactly that way (strings by their UTF-8 bytes, which is code
point order), so ``max(struct(...))`` gives the winner as one aggregate. Being an
aggregate, it is combined map-side before the shuffle, so a hot key reaches its
reducer as one row per map task rather than as all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_row(columns: Sequence[str]) -> Column:
    """A struct of the given columns whose ordering is 'field by field, NULL lowest'."""
    return F.struct(*[F.col(c) for c in columns])


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the greatest ``order`` values, then the greatest payload row.

    ``order`` expressions become leading struct fields named ``_o0, _o1, ...``; the
    payload (all non-key columns by default) follows in column order. The result
    has the key columns and the payload columns.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    fields = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c) for c in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
