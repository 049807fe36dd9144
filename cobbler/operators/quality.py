"""Expectations and quarantine.

``flag`` marks each row with ``is_quarantined`` (any rule not TRUE), keeping every
input column, so valid and quarantined rows come from one pass over the data and
always add up to the input. ``rule_metrics`` counts passes and failures for every
rule of a set in a single aggregate (one scan, partial counts combined map-side),
without dropping rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobbler.functions.rules import Rule, all_pass, passes

FLAG = "is_quarantined"


def flag(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``is_quarantined``: TRUE when any rule is FALSE or NULL."""
    return df.withColumn(FLAG, ~all_pass(rules))


def rule_metrics(df: DataFrame, rules: Sequence[Rule], dataset: str | None = None) -> DataFrame:
    """One row per rule: (dataset?, rule_name, passed_records, failed_records).

    passed counts rows where the rule is TRUE; failed counts FALSE and NULL, so
    passed + failed equals the row count for every rule.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(passes(r)).alias(f"_p{i}") for i, r in enumerate(rules)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule_name"),
                F.col(f"_p{i}").alias("passed_records"),
                (F.col("_rows") - F.col(f"_p{i}")).alias("failed_records"),
            )
            for i, r in enumerate(rules)
        ]
    )
    out = counts.select(F.inline(entries))
    if dataset is not None:
        out = out.select(F.lit(dataset).alias("dataset"), "*")
    return out


def rule_metrics_by(df: DataFrame, rules: Sequence[Rule], group: str, dataset: str | None = None) -> DataFrame:
    """``rule_metrics`` per value of ``group``: (group, dataset?, rule_name, passed, failed)."""
    counts = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(passes(r)).alias(f"_p{i}") for i, r in enumerate(rules)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule_name"),
                F.col(f"_p{i}").alias("passed_records"),
                (F.col("_rows") - F.col(f"_p{i}")).alias("failed_records"),
            )
            for i, r in enumerate(rules)
        ]
    )
    out = counts.select(group, F.inline(entries))
    if dataset is not None:
        out = out.select(group, F.lit(dataset).alias("dataset"), "rule_name", "passed_records", "failed_records")
    return out
