"""Incremental jobs as queries: each runs its flows into a fresh workspace under
the session's shared checkpoint folder and returns what the flows published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.operators.monitoring import union_all
from cobbler.operators.quality import FLAG
from cobbler.plans import runs
from cobbler.sources.feeds import CLICKSTREAM, FEEDS, INVENTORY, Feed
from cobbler.sources.landed import Landed
from cobbler.streaming import flows
from cobbler.streaming.storage import Workspace


def ingest_feeds(ws: Workspace, landed: Landed, feeds: tuple[Feed, ...] = FEEDS, run_id: str | None = None) -> None:
    """Run the landing → bronze flow of each feed on the files not yet ingested."""
    for feed in feeds:
        flows.ingest_stream(ws, feed, landed.stream(feed.landed, feed.landed_schema), run_id)


def bronze_counts(ws: Workspace, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Rows, valid rows and quarantined rows of each stored bronze table."""
    return union_all(
        [
            ws.bronze(f).agg(
                F.count(F.lit(1)).alias("landed_rows"),
                F.count_if(~F.col(FLAG)).alias("valid_rows"),
                F.count_if(F.col(FLAG)).alias("quarantined_rows"),
            ).select(F.lit(f.bronze).alias("feed"), "*")
            for f in feeds
        ]
    )


def ingestion_run(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the seven landed feeds into bronze and count what each published."""
    ws = Workspace(spark, label="ingestion")
    ingest_feeds(ws, Landed(spark, root))
    return bronze_counts(ws)


def _append_log(spark: SparkSession, root: str, feed: Feed, name: str) -> DataFrame:
    ws = Workspace(spark, label=name)
    ingest_feeds(ws, Landed(spark, root), (feed,))
    flows.append_silver_log(ws, name)
    return flows.silver_log(ws, name)


def clickstream_stream_append(spark: SparkSession, root: str) -> DataFrame:
    """Stream clickstream files through bronze into the appended silver clickstream."""
    return _append_log(spark, root, CLICKSTREAM, "silver_clickstream")


def inventory_stream_append(spark: SparkSession, root: str) -> DataFrame:
    """Stream inventory files through bronze into the appended silver inventory."""
    return _append_log(spark, root, INVENTORY, "silver_inventory")


def expectation_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Watch the pipeline event log as a stream and publish each rule alert once."""
    landed = Landed(spark, root)
    ws = Workspace(spark, label="alerts")
    schema = landed.table("flow_events").schema
    flows.alert_stream(ws, landed.stream("flow_events", schema))
    return flows.alerts_table(ws)


def quality_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Run ingestion, the keyed merges and the silver appends, then read the rule counts they logged."""
    ws = Workspace(spark, label="quality-log")
    ingest_feeds(ws, Landed(spark, root))
    runs.merge_keyed(ws)
    runs.append_logs(ws)
    return ws.quality_log()
