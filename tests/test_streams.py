"""Streaming flows publish every landed row once, also when a job is run again
over the same files (a restart resumes from the checkpoints)."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from cobbler.operators import monitoring
from cobbler.plans import incremental_queries, silver_queries
from cobbler.plans.stream_queries import bronze_counts, ingest_feeds
from cobbler.sources.feeds import CLICKSTREAM, INVENTORY
from cobbler.sources.landed import Landed
from cobbler.streaming import flows
from cobbler.streaming.storage import Workspace
from frames import bag


def test_restart_adds_nothing(spark, data_dir):
    root = f"{data_dir}/odd"
    ws = Workspace(spark, label="test-restart")
    landed = Landed(spark, root)
    feeds = (CLICKSTREAM, INVENTORY)
    ingest_feeds(ws, landed, feeds)
    for name in ("silver_clickstream", "silver_inventory"):
        flows.append_silver_log(ws, name)
    counts = bag(bronze_counts(ws, feeds).collect())
    ingest_feeds(ws, landed, feeds)
    for name in ("silver_clickstream", "silver_inventory"):
        flows.append_silver_log(ws, name)
    assert bag(bronze_counts(ws, feeds).collect()) == counts
    assert bag(flows.silver_log(ws, "silver_clickstream").collect()) == bag(
        silver_queries.silver_clickstream(spark, root).collect()
    )
    assert bag(flows.silver_log(ws, "silver_inventory").collect()) == bag(
        silver_queries.silver_inventory(spark, root).collect()
    )


def test_silver_log_waits_for_finished_ingestion(spark, data_dir, monkeypatch):
    root = f"{data_dir}/odd"
    ws = Workspace(spark, label="test-failed-ingestion")

    def fail(*_):
        raise OSError("made-up failure after the bronze rows were written")

    with monkeypatch.context() as broken:
        broken.setattr(ws, "log_rules", fail)
        with pytest.raises(PySparkException):
            ingest_feeds(ws, Landed(spark, root), (CLICKSTREAM,))
    flows.append_silver_log(ws, "silver_clickstream")
    assert flows.silver_log(ws, "silver_clickstream").isEmpty()
    ingest_feeds(ws, Landed(spark, root), (CLICKSTREAM,))
    flows.append_silver_log(ws, "silver_clickstream")
    assert bag(flows.silver_log(ws, "silver_clickstream").collect()) == bag(
        silver_queries.silver_clickstream(spark, root).collect()
    )


def test_alert_stream_keeps_repeated_alerts(spark, data_dir, tmp_path):
    events = spark.read.parquet(f"{data_dir}/sf0.001/flow_events.parquet")
    events.unionAll(events).write.parquet(f"{tmp_path}/flow_events.parquet")
    landed, ws, sent = Landed(spark, str(tmp_path)), Workspace(spark, label="test-alerts"), []
    for _ in range(2):
        flows.alert_stream(ws, landed.stream("flow_events", events.schema), lambda batch: sent.extend(batch.collect()))
    expected = bag(monitoring.expectation_alerts(events.unionAll(events)).collect())
    assert bag(flows.alerts_table(ws).collect()) == expected == bag(sent)


def test_another_bucket_count_is_refused(spark, data_dir):
    ws = Workspace(spark, label="test-buckets")
    merged = incremental_queries.snapshot_feeds()[1:]
    incremental_queries.maintain(spark, f"{data_dir}/odd", ws, "categories", merged, buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        incremental_queries.maintain(spark, f"{data_dir}/odd", ws, "categories", merged, buckets=8, reprocess=(20000,) + tuple(range(20400, 20800)))
