"""Structured Streaming flows from landing to bronze, from bronze to silver, and
from the pipeline event log to alerts.

Every flow runs with ``trigger(availableNow=True)``: it processes the files that
arrived since its checkpoint, then stops, so a scheduled job step reads each
file exactly once and a restarted job resumes where the last committed batch
ended. Writes inside ``foreachBatch`` replace only partitions named by the batch
id (see ``cobbler.streaming.storage``), so a batch retried after a lost executor
or a crashed driver does not add rows twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cobbler.operators import conform, monitoring, silver_rules
from cobbler.operators.quality import FLAG, flag, rule_metrics, rule_metrics_by
from cobbler.sources.feeds import CLICKSTREAM, CLICKSTREAM_ROW, CORRUPT, INVENTORY, INVENTORY_ROW, LINE_NO, Feed
from cobbler.sources.raw_files import parse_lines
from cobbler.streaming.storage import BATCH, FEW_BATCHES, CommitLog, Workspace, ingest_flow

# Append-only silver logs: feed, conformed columns, typed casts, silver rules.
SILVER_LOGS: dict[str, tuple[Feed, list[str], dict[str, str], tuple]] = {
    "silver_clickstream": (
        CLICKSTREAM, conform.CLICKSTREAM_FIELDS, conform.CLICKSTREAM_CASTS, silver_rules.CLICKSTREAM_RULES),
    "silver_inventory": (INVENTORY, conform.INVENTORY_FIELDS, conform.INVENTORY_CASTS, silver_rules.INVENTORY_RULES),
}


def pending_batches(ws: Workspace, feed: Feed, flow: str) -> tuple[CommitLog, list[int]]:
    """Bronze batches of ``feed`` whose ingestion finished and that ``flow`` has not absorbed yet."""
    done = ws.commits(flow)
    absorbed = set(done.ids())
    return done, [b for b in ws.commits(ingest_flow(feed)).ids() if b not in absorbed]


def _run_available(stream_writer) -> None:
    """Start a flow on everything available now and wait for it to finish."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_bronze(ws: Workspace, feed: Feed, rows: DataFrame, batch_id: int, run_id: str) -> None:
    """Stamp, flag and store landed rows as a bronze batch, and log its rule counts from the stored rows."""
    if CORRUPT not in rows.columns:  # rows of landed tables have no text or line of their own
        rows = rows.withColumns({CORRUPT: F.lit(None).cast("string"), LINE_NO: F.lit(None).cast("bigint")})
    stamped = rows.withColumn("_ingested_at", F.current_timestamp()).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    ws.write_batch(flag(stamped, feed.rules).select(*ws.bronze_written(feed).columns), ws.bronze_path(feed), [BATCH, FLAG], in_place=True)
    stored = ws.bronze_written(feed).filter(F.col(BATCH) == batch_id)
    ws.log_rules(rule_metrics(stored, feed.rules, feed.bronze), feed.bronze, batch_id, run_id)


def ingest_stream(ws: Workspace, feed: Feed, source: DataFrame, run_id: str | None = None) -> None:
    """Landing → bronze for one feed.

    ``source`` has landed rows, or the lines of raw files (``raw_files.line_stream``), which
    are parsed here. Each micro-batch is stamped with its processing time, flagged by the feed's
    structural rules and written once to the bronze table (valid and quarantined
    rows in their own partitions). The batch's rule counts go to the quality log
    under the bronze flow and batch id, taken from the written rows. Only then is the
    batch marked as finished, so the silver logs never read a half-written one.
    """
    run_id = run_id or uuid.uuid4().hex

    def process(batch: DataFrame, batch_id: int) -> None:
        write_bronze(ws, feed, parse_lines(batch, feed) if "line" in batch.columns else batch, batch_id, run_id)
        ws.commits(ingest_flow(feed)).commit(batch_id)

    writer = source.writeStream.foreachBatch(process).option(
        "checkpointLocation", ws.checkpoint(feed.bronze)
    )
    _run_available(writer)


def append_silver_log(ws: Workspace, name: str, run_id: str | None = None) -> None:
    """Bronze → silver for an append-only log (clickstream or inventory).

    The valid rows of each finished bronze batch are conformed (typed times, lineage
    and flag dropped) and become the silver partition of the same id, so a retried
    batch replaces itself. Every row is kept, repeats included, and silver rules are
    counted per batch.
    """
    feed, fields, casts, rules = SILVER_LOGS[name]
    done, pending = pending_batches(ws, feed, name)
    if not pending:
        if not ws.exists(ws.table_path(name)):
            ws.create_empty(ws.bronze_valid(feed).select(*conform.typed(fields, casts)), name, BATCH)
        return
    valid = ws.bronze_valid(feed).filter(F.col(BATCH).isin(pending))
    rows = valid.select(*conform.typed(fields, casts), F.col(BATCH))
    ws.write_batch(rows, ws.table_path(name), [BATCH], in_place=len(pending) <= FEW_BATCHES)
    stored = ws.stored(ws.table_path(name), rows.schema).filter(F.col(BATCH).isin(pending))
    ws.log_rules(rule_metrics_by(stored, rules, BATCH, name), name, None, run_id or uuid.uuid4().hex)
    for b in pending:
        done.commit(b)


def silver_log(ws: Workspace, name: str) -> DataFrame:
    """The appended silver log without its batch column."""
    fields = SILVER_LOGS[name][1]
    try:
        return ws.table(name).select(*fields)
    except AnalysisException:
        row = {"silver_clickstream": CLICKSTREAM_ROW, "silver_inventory": INVENTORY_ROW}[name]
        return ws.spark.createDataFrame([], row).select(*fields)


def alert_stream(ws: Workspace, events: DataFrame, deliver: Callable[[DataFrame], None] | None = None) -> None:
    """Pipeline event log → rule alerts, each alert emitted once.

    The alert rule needs one event at a time, so the stream keeps no state. Its
    checkpoint reads each event file once, and a retried batch replaces its own
    alerts. ``deliver`` (for example a notifier) receives each batch's alerts, and not
    again once it has returned.
    """
    alerts = monitoring.expectation_alerts(events)
    delivered = ws.commits("alerts_delivered")

    def process(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        ws.write_batch(out, f"{ws.path}/alerts", [BATCH])
        if deliver is not None and not delivered.done(batch_id):
            deliver(batch)
            delivered.commit(batch_id)

    writer = alerts.writeStream.foreachBatch(process).option("checkpointLocation", ws.checkpoint("alerts"))
    _run_available(writer)


def alerts_table(ws: Workspace) -> DataFrame:
    """Every alert published so far (empty before the first alert)."""
    try:
        return ws.spark.read.parquet(f"{ws.path}/alerts").drop(BATCH)
    except AnalysisException:
        schema = "event_id string, pipeline_name string, rule_name string, dataset string, " \
            "failed_records bigint, total_records bigint, failure_rate_pct double, message string"
        return ws.spark.createDataFrame([], schema)
