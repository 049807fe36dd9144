"""Monitoring: rule history from the event log, alerts, orphan checks, gates and run counts.

Counting is done with one conditional aggregate per table, so a table is scanned
once no matter how many figures are read from it. Orphan checks aggregate child
keys before the anti join, so the join sees one row per distinct key and a hot key
costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cobbler.functions.timeparse import utc_literal

ALERT_THRESHOLD_PCT = 25.0
GATE_MAX_QUARANTINE_RATE = 0.5

EXPECTATIONS_PATH = "$.flow_progress.data_quality.expectations"
EXPECTATION_SCHEMA = ArrayType(
    StructType(
        [
            StructField("name", StringType(), True),
            StructField("dataset", StringType(), True),
            StructField("passed_records", LongType(), True),
            StructField("failed_records", LongType(), True),
        ]
    )
)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expectation_objects(events: DataFrame) -> DataFrame:
    """One row per rule object of each completed flow-progress event (counts as bigint)."""
    progress = events.filter(F.col("event_type") == "flow_progress")
    parsed = progress.select(
        F.col("id").alias("event_id"),
        F.col("origin.pipeline_name").alias("pipeline_name"),
        F.col("origin.flow_name").alias("table_name"),
        F.col("timestamp"),
        F.from_json(F.get_json_object("details", EXPECTATIONS_PATH), EXPECTATION_SCHEMA).alias("_e"),
    )
    return parsed.select(
        "event_id", "pipeline_name", "table_name", "timestamp", F.explode("_e").alias("_x")
    ).select(
        "event_id", "pipeline_name", "table_name", "timestamp",
        F.col("_x.name").alias("rule_name"), F.col("_x.dataset").alias("dataset"),
        F.col("_x.passed_records").alias("passed_records"),
        F.col("_x.failed_records").alias("failed_records"),
    )


def expectations_history(events: DataFrame) -> DataFrame:
    """Rule counts with failure percentage rounded half up to two places (NULL for a 0 total)."""
    total = F.col("passed_records") + F.col("failed_records")
    # Half up on the exact ratio, in integers: floor(failed * 10000 / total + 1/2) hundredths.
    hundredths = (F.col("failed_records") * 20000 + total).cast("bigint") / (2 * total).cast("bigint")
    pct = F.when(total != 0, F.floor(hundredths) / F.lit(100.0))
    return expectation_objects(events).select(
        "pipeline_name", "table_name", "timestamp", "rule_name", "dataset",
        "passed_records", "failed_records", pct.alias("failure_rate_pct"),
    )


def expectation_trend(history: DataFrame) -> DataFrame:
    """One point per history row: rule, UTC day, failure percentage."""
    return history.select("rule_name", F.date_trunc("day", "timestamp").alias("day"), "failure_rate_pct")


def alert_message(pipeline: Column, rule: Column, dataset: Column, rate: Column,
                  failed: Column, total: Column, threshold: float) -> Column:
    return F.format_string(
        "[%s] Expectation '%s' on '%s' is failing %s%% of rows (%s of %s) — above the %s%% threshold.",
        pipeline, rule, dataset, F.format_number(rate, 1), failed, total, F.lit(f"{threshold:.1f}"),
    )


def expectation_alerts(events: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT) -> DataFrame:
    """One alert per event and rule failing more than ``threshold_pct`` of its rows.

    Missing counts are 0, zero totals are skipped, and the unrounded rate is compared.
    """
    objs = expectation_objects(events)
    passed = F.coalesce(F.col("passed_records"), F.lit(0))
    failed = F.coalesce(F.col("failed_records"), F.lit(0))
    counted = objs.select(
        "event_id", "pipeline_name", "rule_name", "dataset",
        failed.alias("failed_records"), (passed + failed).alias("total_records"),
    ).filter(F.col("total_records") != 0)
    rated = counted.withColumn(
        "failure_rate_pct", F.col("failed_records") / F.col("total_records") * 100
    ).filter(F.col("failure_rate_pct") > threshold_pct)
    return rated.withColumn(
        "message",
        alert_message(
            F.col("pipeline_name"), F.col("rule_name"), F.col("dataset"), F.col("failure_rate_pct"),
            F.col("failed_records"), F.col("total_records"), threshold_pct,
        ),
    )


def orphan_keys(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, null_is_orphan: bool
) -> DataFrame:
    """Distinct unmatched child keys with their row counts: (child_key, orphan_rows)."""
    keys = child.select(F.col(child_key).alias("child_key"))
    if not null_is_orphan:
        keys = keys.filter(F.col("child_key").isNotNull())
    counted = keys.groupBy("child_key").agg(F.count(F.lit(1)).alias("orphan_rows"))
    parents = parent.select(F.col(parent_key).alias("child_key")).filter(F.col("child_key").isNotNull()).distinct()
    return counted.join(parents, "child_key", "left_anti")


def orphan_rows(relationships: Sequence[tuple[str, DataFrame, str, DataFrame, str, bool]]) -> DataFrame:
    """Unmatched keys per relationship: (relationship, child_key, orphan_rows)."""
    parts = [
        orphan_keys(child, ck, parent, pk, nulls).select(F.lit(name).alias("relationship"), "*")
        for name, child, ck, parent, pk, nulls in relationships
    ]
    return union_all(parts)


def referential_integrity(relationships, checked_at: Column | None = None) -> DataFrame:
    """Orphaned child rows per relationship (0 when none), with the check time."""
    when = checked_at if checked_at is not None else F.current_timestamp()
    parts = [
        orphan_keys(child, ck, parent, pk, nulls).agg(
            F.coalesce(F.sum("orphan_rows"), F.lit(0)).cast("bigint").alias("orphaned_count")
        ).select(F.lit(name).alias("relationship"), "orphaned_count", when.alias("checked_at"))
        for name, child, ck, parent, pk, nulls in relationships
    ]
    return union_all(parts)


def day_bounds(run_date: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(run_date.year, run_date.month, run_date.day)
    return start, start + dt.timedelta(days=1)


def lands_on(run_date: dt.date, col: str = "landed_at") -> Column:
    """TRUE for rows whose landed_at falls on run_date (UTC); a range, so it prunes."""
    start, end = day_bounds(run_date)
    return (F.col(col) >= utc_literal(start)) & (F.col(col) < utc_literal(end))


def bronze_day_counts(name: str, flagged: DataFrame, run_date: dt.date) -> DataFrame:
    """All figures the gate and the report need from one bronze table, in one scan."""
    today = lands_on(run_date)
    return flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(today).alias("run_date_rows"),
        F.count_if(today & F.col("is_quarantined")).alias("run_date_quarantined"),
        F.count_if(F.col("is_quarantined")).alias("quarantined_rows"),
    ).select(F.lit(name).alias("feed"), "*")


def gate_freshness(day_counts: DataFrame, required: Sequence[str]) -> DataFrame:
    return day_counts.filter(F.col("feed").isin(list(required))).select(
        "feed", F.col("run_date_rows").alias("rows_on_run_date"),
        (F.col("run_date_rows") == 0).alias("failed"),
    )


def gate_quarantine_rate(day_counts: DataFrame, max_rate: float = GATE_MAX_QUARANTINE_RATE) -> DataFrame:
    rate = F.when(
        F.col("run_date_rows") > 0, F.col("run_date_quarantined").cast("double") / F.col("run_date_rows")
    )
    return day_counts.select(
        "feed",
        F.col("run_date_quarantined").alias("quarantined_rows"),
        F.col("run_date_rows").alias("total_rows"),
        rate.alias("rate"),
        ((F.col("run_date_rows") > 0) & (rate > max_rate)).alias("failed"),
    )


def gate_failures(freshness: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row per failed check: (check, feed, quarantined_rows, total_rows)."""
    f = freshness.filter("failed").select(
        F.lit("freshness").alias("check"), "feed",
        F.lit(0).cast("bigint").alias("quarantined_rows"), F.lit(0).cast("bigint").alias("total_rows"),
    )
    q = quarantine.filter("failed").select(
        F.lit("quarantine_rate").alias("check"), "feed", "quarantined_rows", "total_rows"
    )
    return f.unionByName(q)


def gate_report(failures: DataFrame, run_date: dt.date, feeds: Sequence[str], max_rate: float = GATE_MAX_QUARANTINE_RATE) -> DataFrame:
    """The gate's failures in report order, numbered and each with its message.

    Freshness comes before quarantine rates, and within each the feeds in the order of
    ``feeds``. There are at most two failures per feed.
    """
    percent = F.bround(F.col("quarantined_rows").cast("decimal(20,0)") * 100 / F.col("total_rows"), 0).cast("bigint")
    missing = F.format_string(f"%s has zero rows for run_date={run_date} — ingestion may have failed silently.", "feed")
    rate = F.format_string(
        f"%s_quarantined quarantine rate for run_date={run_date} is %d%%%% (threshold {max_rate:.0%}%%) — %d of %d rows.".replace("%%%%", "%%"),
        "feed", percent, "quarantined_rows", "total_rows")
    order = Window.orderBy("check", F.array_position(F.array(*map(F.lit, feeds)), F.col("feed")))
    return failures.select(
        F.row_number().over(order).alias("position"), "check", "feed", "quarantined_rows", "total_rows",
        F.when(F.col("check") == "freshness", missing).otherwise(rate).alias("message"),
    )


class GateFailed(RuntimeError):
    """Raised once, after every check ran, when the ingestion gate fails."""


def enforce_gate(report: DataFrame, run_date: dt.date) -> None:
    """Raise ``GateFailed`` with every message of the gate's report; there are at most two per feed."""
    messages = [r["message"] for r in report.orderBy("position").collect()]
    if messages:
        raise GateFailed("\n".join([f"DQ gate failed for run_date={run_date}:", *messages]))


def key_check(name: str, table: DataFrame, key: str) -> DataFrame:
    """Rows, NULL keys and keys held by more than one row, from one keyed aggregate.

    Keys are counted per value first (combined map-side), so the check costs one
    shuffle of distinct keys however the rows are skewed.
    """
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
    ).select(F.lit(name).alias("table_name"), "row_count", "null_keys", "duplicate_keys")


class KeysBroken(RuntimeError):
    """Raised when a table has missing or repeated primary keys."""


def enforce_keys(checks: DataFrame) -> None:
    """Raise ``KeysBroken`` naming every table whose key check fails; there is one row per table."""
    broken = checks.filter("null_keys > 0 or duplicate_keys > 0").collect()
    if broken:
        lines = [f"{r['table_name']}: {r['null_keys']} rows without a key, {r['duplicate_keys']} repeated keys" for r in broken]
        raise KeysBroken("primary keys are broken:\n" + "\n".join(lines))


def format_report(rows) -> str:
    """Render run-report rows for the job log; unreadable tables show as ERROR."""
    out = []
    for r in rows:
        total = r["total_rows"]
        shown = "ERROR" if total is None or total < 0 else str(total)
        extra = ""
        if r["section"].startswith("quarantine"):
            extra = "" if r["rate"] is None else f"  rate={r['rate']:.2%}"
            if r["quarantined_rows"] is None:
                shown = "ERROR"
        elif r["run_date_rows"] is not None:
            extra = f"  run_date={r['run_date_rows'] if r['run_date_rows'] >= 0 else 'ERROR'}"
        out.append(f"{r['section']:<18} {r['table_name']:<34} {shown}{extra}")
    return "\n".join(out)
