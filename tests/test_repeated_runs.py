"""Jobs started several times on one deployment, also after a stop and with earlier cut-offs."""

from __future__ import annotations

import datetime as dt
import threading

import pytest

from cobbler.plans import monitor_queries, repeated_runs, runs
from cobbler.sources.feeds import CATEGORIES, CLICKSTREAM, FEEDS, ORDERS
from cobbler.sources.landed import Landed
from cobbler.streaming.storage import Workspace
from frames import bag

DAYS = [dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2), None]


def test_a_stopped_run_leaves_its_rows_to_the_next(spark, data_dir, monkeypatch):
    landed, ws = Landed(spark, f"{data_dir}/odd"), Workspace(spark, label="test-stopped")

    def stop(*_):
        raise OSError("made-up stop after the bronze rows were written")

    with monkeypatch.context() as broken:
        broken.setattr(ws, "log_rules", stop)
        with pytest.raises(OSError):
            runs.ingest_days(ws, landed, DAYS[1], [ORDERS])
    assert ws.bronze(ORDERS).isEmpty()
    for until in (DAYS[0], DAYS[0], DAYS[1], DAYS[0], None):
        runs.ingest_days(ws, landed, until, [ORDERS])
    assert bag(ws.bronze(ORDERS).select("source_file", "ts_ms", "op").collect()) == bag(landed.feed(ORDERS).select("source_file", "ts_ms", "op").collect())
    assert ws.quality_log().selectExpr("sum(passed_records + failed_records)").first()[0] == len(ORDERS.rules) * landed.feed(ORDERS).count()


def test_one_batch_is_stored_without_a_shuffle(spark, data_dir, monkeypatch):
    written, ws, write = {}, Workspace(spark, label="test-in-place"), Workspace.write_batch

    def watch(self, df, path, partition_by, in_place=False):
        written[path.removeprefix(ws.path)] = in_place
        write(self, df, path, partition_by, in_place)

    monkeypatch.setattr(Workspace, "write_batch", watch)
    runs.ingest_days(ws, Landed(spark, f"{data_dir}/odd"), feeds=[ORDERS, CLICKSTREAM])
    runs.merge_keyed(ws)
    runs.append_logs(ws)
    assert all(written[path] for path in ("/bronze/bronze_orders", "/bronze/bronze_clickstream", "/_changes/silver_orders", "/silver/silver_clickstream"))


def test_each_start_equals_one_first_run(spark, data_dir):
    root, ws = f"{data_dir}/odd", Workspace(spark, label="test-starts")
    got = repeated_runs.resumed_runs(spark, root, DAYS[1:], ws=ws).collect()
    once = Workspace(spark, label="test-once")
    single = repeated_runs.resumed_runs(spark, root, [None], ws=once).collect()
    assert [(r["table_name"], r["row_count"]) for r in got if r["run"] == 2] == [(r["table_name"], r["row_count"]) for r in single]
    assert all(r["new_rows"] < r["row_count"] for r in got if r["run"] == 2 and r["new_rows"] and r["table_name"] != "bronze_categories")
    tables = lambda w: {name: bag(runs.StoredWarehouse(w).published(name).collect()) for name in runs.PUBLISHED}
    assert tables(ws) == tables(once)
    counts = lambda w: bag(repeated_runs.rule_history(w).collect())
    assert counts(ws) == counts(once), "late changes alter no total"


def test_a_replayed_transformation_changes_no_table(spark, data_dir):
    rows = repeated_runs.transformation_run_replay(spark, f"{data_dir}/sf0.001").collect()
    assert [r["table_name"] for r in rows] == list(runs.PUBLISHED)
    assert all(r["first_rows"] == r["second_rows"] > 0 and r["changed_rows"] == 0 for r in rows)


def test_reports_show_unreadable_tables(spark, data_dir, tmp_path):
    for name in ("categories", "products"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    (tmp_path / "categories.parquet" / "part-broken.parquet").write_bytes(b"PAR1 made up to be unreadable PAR1")
    rates = {r["table_name"]: r for r in monitor_queries.quarantine_rates(spark, str(tmp_path)).collect()}
    assert len(rates) == 8 and rates["bronze_products_quarantined"]["total_rows"] is not None
    assert rates[CATEGORIES.quarantined]["total_rows"] is None and rates["bronze_orders_quarantined"]["rate"] is None
    summary = {r["table_name"]: r["total_rows"] for r in monitor_queries.run_summary(spark, str(tmp_path)).collect()}
    assert len(summary) == 19 and summary["bronze_categories"] == summary["gold_daily_revenue"] == -1
    assert summary["silver_products"] > 0


def test_feeds_and_marts_are_written_at_the_same_time(spark, data_dir, monkeypatch):
    ws, write, publish = Workspace(spark, label="test-together"), runs.write_bronze, Workspace.publish
    feeds, marts = threading.Barrier(len(FEEDS), timeout=60), threading.Barrier(len(runs.GOLD), timeout=60)

    def write_with_others(*args):
        feeds.wait()  # breaks unless every other feed gets here too
        write(*args)

    def publish_with_others(self, df, name):
        if name in runs.GOLD:
            marts.wait()
        publish(self, df, name)

    monkeypatch.setattr(runs, "write_bronze", write_with_others)
    monkeypatch.setattr(Workspace, "publish", publish_with_others)
    assert runs.ingest_days(ws, Landed(spark, f"{data_dir}/odd")) == {feed.bronze: 0 for feed in FEEDS}
    runs.transform(ws)
    assert min(r["row_count"] for r in runs.published_counts(ws).collect()) >= 0
