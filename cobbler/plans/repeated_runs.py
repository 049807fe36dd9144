"""Jobs started again on one deployment: what each start takes, changes and logs."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.operators import monitoring as mon
from cobbler.operators.compare import changed_rows
from cobbler.plans import runs
from cobbler.plans.stream_queries import bronze_counts
from cobbler.plans.warehouse import DEFAULT_AS_OF
from cobbler.sources.feeds import FEEDS_BY_BRONZE
from cobbler.sources.landed import Landed
from cobbler.streaming.storage import CODEC, Workspace

log = logging.getLogger(__name__)
#: Within a day, at its end, and after all input.
CUTOFFS = (dt.datetime(2026, 7, 1, 12), dt.datetime(2026, 7, 2), None)


def resumed_runs(
    spark: SparkSession, root: str, cutoffs: Sequence[dt.datetime | None] = CUTOFFS, as_of: dt.datetime = DEFAULT_AS_OF,
    ws: Workspace | None = None,
) -> DataFrame:
    """Start ingestion and transformation once per cut-off on one deployment.

    Each start takes the rows that landed before its cut-off (None: all) and that no earlier
    one took. Returns for each run and table the rows after it, and for the feeds also the
    rows that the run added. The counts are read after each run, as the next one changes
    the tables.
    """
    ws, rows, before = ws or Workspace(spark, label="resumed"), [], {}
    for run, until in enumerate(cutoffs, start=1):
        runs.ingest_days(ws, Landed(spark, root), until)
        runs.transform(ws, as_of)
        feeds = {r["feed"]: r["landed_rows"] for r in bronze_counts(ws).collect()}
        rows += [(run, name, n - before.get(name, 0), n) for name, n in feeds.items()]
        rows += [(run, r["table_name"], None, r["row_count"]) for r in runs.published_counts(ws, as_of).collect()]
        before = feeds
    return spark.createDataFrame(rows, "run int, table_name string, new_rows bigint, row_count bigint")


def transformation_run_replay(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Transform the same input twice and compare every published table with its first contents."""
    ws = Workspace(spark, label="replay")
    runs.ingest_days(ws, Landed(spark, root))
    runs.transform(ws, as_of)
    wh, parts = runs.StoredWarehouse(ws, as_of), []
    for name in runs.PUBLISHED:  # the second run overwrites the marts, so the first contents are kept aside
        wh.published(name).write.option("compression", CODEC).parquet(f"{ws.path}/_first/{name}")
    runs.transform(ws, as_of)
    for name in runs.PUBLISHED:
        first, second = spark.read.parquet(f"{ws.path}/_first/{name}"), runs.StoredWarehouse(ws, as_of).published(name)
        parts.append(changed_rows(first, second).select(
            F.lit(name).alias("table_name"), F.lit(first.count()).cast("bigint").alias("first_rows"),
            F.lit(second.count()).cast("bigint").alias("second_rows"), "changed_rows"))
    return mon.union_all(parts)


def rule_history(ws: Workspace, threshold_pct: float = mon.ALERT_THRESHOLD_PCT) -> DataFrame:
    """The counts of every rule over all runs in a deployment's quality log, with failure rate and alert."""
    counts = ws.quality_log().groupBy("dataset", "rule_name").agg(
        F.sum("passed_records").alias("passed_records"), F.sum("failed_records").alias("failed_records"))
    total = F.col("passed_records") + F.col("failed_records")
    rate = F.when(total > 0, F.col("failed_records") / total * 100)
    stage = F.when(F.col("dataset").isin(list(FEEDS_BY_BRONZE)), "ingestion").otherwise("transformation")
    return counts.select(
        stage.alias("stage"), "dataset", "rule_name", "passed_records", "failed_records", rate.alias("failure_rate_pct"),
        F.coalesce(rate > threshold_pct, F.lit(False)).alias("alert"),
    )


def run_rule_history(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, ws: Workspace | None = None,
    deliver: Callable[[str], None] = log.warning,
) -> DataFrame:
    """Ingest and transform, read all rules back from the quality log, and deliver a message per alert."""
    ws = ws or Workspace(spark, label="rule-history")
    runs.ingest_days(ws, Landed(spark, root))
    runs.transform(ws, as_of)
    history = rule_history(ws)
    failed, total = F.col("failed_records"), F.col("passed_records") + F.col("failed_records")
    message = mon.alert_message(F.col("stage"), F.col("rule_name"), F.col("dataset"), F.col("failure_rate_pct"), failed, total, mon.ALERT_THRESHOLD_PCT)
    for row in history.filter("alert").select(message.alias("message")).collect():  # one per rule at most
        deliver(row["message"])
    return history
