"""Conforming bronze rows to silver: flattening change envelopes and typing dates.

Casts are strict (see ``cobbler.functions.timeparse``): a string that is not a
well-formed ISO date or time becomes NULL and is counted by
``cast_failure_counts`` instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobbler.functions.timeparse import parse_iso_date, parse_iso_timestamp
from cobbler.operators.quality import FLAG
from cobbler.sources.feeds import (
    CATEGORY_ROW,
    CLICKSTREAM_ROW,
    CUSTOMER_ROW,
    INVENTORY_ROW,
    ORDER_ITEM_ROW,
    ORDER_ROW,
    PRODUCT_ROW,
)

TIMESTAMP, DATE = "timestamp", "date"

# Columns each silver table types, and how.
ORDER_CASTS = {"order_date": TIMESTAMP, "updated_at": TIMESTAMP}
CUSTOMER_CASTS = {"date_of_birth": DATE, "registration_date": TIMESTAMP, "updated_at": TIMESTAMP}
PRODUCT_CASTS = {"launch_date": DATE}
CLICKSTREAM_CASTS = {"event_timestamp": TIMESTAMP}
INVENTORY_CASTS = {"snapshot_date": DATE}
NO_CASTS: dict[str, str] = {}

ORDER_FIELDS = ORDER_ROW.fieldNames()
ORDER_ITEM_FIELDS = ORDER_ITEM_ROW.fieldNames()
CUSTOMER_FIELDS = CUSTOMER_ROW.fieldNames()
PRODUCT_FIELDS = PRODUCT_ROW.fieldNames()
CATEGORY_FIELDS = CATEGORY_ROW.fieldNames()
INVENTORY_FIELDS = INVENTORY_ROW.fieldNames()
CLICKSTREAM_FIELDS = CLICKSTREAM_ROW.fieldNames()


def _parse(col: Column, kind: str) -> Column:
    return parse_iso_timestamp(col) if kind == TIMESTAMP else parse_iso_date(col)


def typed(fields: Sequence[str], casts: Mapping[str, str], prefix: str = "") -> list[Column]:
    """Select list of ``fields`` (read under ``prefix``) with the declared casts applied."""
    out = []
    for f in fields:
        src = F.col(f"{prefix}{f}")
        out.append((_parse(src, casts[f]) if f in casts else src).alias(f))
    return out


def change_feed(
    valid_envelopes: DataFrame, fields: Sequence[str], casts: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten bronze-valid envelopes to typed after-images plus ``op`` and ``ts_ms``.

    Envelopes without an after image (deletes) are dropped; repeats are kept.
    ``keep`` names envelope columns to carry along (such as a batch id).
    """
    return valid_envelopes.filter(F.col("after").isNotNull()).select(
        *typed(fields, casts, "after."), F.col("op"), F.col("ts_ms"), *[F.col(k) for k in keep]
    )


def conform_rows(valid_rows: DataFrame, fields: Sequence[str], casts: Mapping[str, str]) -> DataFrame:
    """Typed feed columns only: lineage, ingest stamps and the flag are dropped."""
    return valid_rows.select(*typed(fields, casts))


def cast_failure_counts(
    raw: DataFrame, table_name: str, casts: Mapping[str, str], prefix: str = ""
) -> DataFrame:
    """Per cast column: rows with a non-NULL source string and those that parse to NULL."""
    cols = list(casts)
    aggs = []
    for i, c in enumerate(cols):
        src = F.col(f"{prefix}{c}")
        aggs.append(F.count(src).alias(f"_n{i}"))
        aggs.append(F.count_if(src.isNotNull() & _parse(src, casts[c]).isNull()).alias(f"_f{i}"))
    counts = raw.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("checked_rows"),
                F.col(f"_f{i}").alias("failed_casts"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(entries))
