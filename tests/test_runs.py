"""The batch runs: a transformation publishes exactly the rows of the one-shot
queries and a rerun changes nothing; gated daily runs skip the transformation
when the gate fails, leave silver and gold as they were, resume after a stop
without duplicating rows, and give the same tables day by day as one full
refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.utils import AnalysisException

from cobbler.operators.monitoring import KeysBroken
from cobbler.plans import runs
from cobbler.plans.expected_sql import expected_sql
from cobbler.sources.landed import Landed
from cobbler.streaming.storage import Workspace
from frames import bag, compare

SPRING = dt.date(2026, 4, 1)
SUMMER = dt.date(2026, 7, 1)
AUTUMN = dt.date(2026, 8, 1)


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _tables(ws: Workspace) -> dict:
    wh = runs.StoredWarehouse(ws)
    return {name: bag(wh.published(name).collect()) for name in runs.PUBLISHED}


def test_transformation_equals_queries_and_rerun_changes_nothing(spark, odd):
    sql = expected_sql()
    ws = Workspace(spark, label="test-transform")
    runs.ingest_days(ws, Landed(spark, odd))
    runs.transform(ws)
    wh = runs.StoredWarehouse(ws)
    for table, statement in [
        ("silver_orders", "scd2_orders"),
        ("silver_customers", "scd2_customers"),
        ("silver_products", "snapshot_upsert_products"),
        ("silver_categories", "snapshot_upsert_categories"),
        ("silver_clickstream", "silver_clickstream"),
        ("silver_inventory", "silver_inventory"),
        ("gold_daily_revenue", "daily_revenue"),
        ("gold_customer_360", "customer_360"),
        ("gold_product_performance", "product_performance"),
        ("gold_funnel_analysis", "funnel_analysis"),
        ("gold_fulfillment_health", "fulfillment_health"),
    ]:
        assert compare(wh.published(table), odd, sql[statement]) is None, table
    assert compare(wh.order_items_split(), odd, sql["line_total_quarantine"]) is None
    split = wh.order_items_split()
    assert bag(wh.silver_order_items().collect()) == bag(split.filter("not is_quarantined").drop("is_quarantined").collect())
    assert bag(wh.silver_order_items_quarantined().collect()) == bag(split.filter("is_quarantined").drop("is_quarantined").collect())
    before = _tables(ws)
    log_before = bag(ws.quality_log().drop("run_id").collect())
    assert runs.ingest_days(ws, Landed(spark, odd)) == {}
    runs.transform(ws)
    assert _tables(ws) == before
    assert bag(ws.quality_log().drop("run_id").collect()) == log_before


def test_broken_keys_stop_publishing(spark):
    ws = Workspace(spark, label="test-keys")
    ws.publish(spark.createDataFrame([("i1", False), ("i2", True)], "order_item_id string, is_quarantined boolean"), runs.ITEMS)
    ws.publish(spark.createDataFrame([("p1",), ("p1",), (None,)], "product_id string"), "silver_products")
    ws.publish(spark.createDataFrame([("c1",), ("c2",)], "category_id string"), "silver_categories")
    with pytest.raises(KeysBroken) as stopped:
        runs.publish_items(ws)
    assert str(stopped.value).splitlines()[1:] == ["silver_products: 1 rows without a key, 1 repeated keys"]
    with pytest.raises(AnalysisException):
        runs.StoredWarehouse(ws).silver_order_items().count()


def test_counts_name_every_published_table(spark, odd):
    counts = {r["table_name"]: r["row_count"] for r in runs.transformation_run(spark, odd).collect()}
    assert list(counts) == list(runs.PUBLISHED)
    assert all(n >= 0 for n in counts.values())


def test_daily_runs_gate_resume_and_equal_full_refresh(spark, odd):
    platform = runs.Platform(spark, label="test-daily")
    spring = runs.run_day(spark, odd, platform, SPRING)
    assert spring == [("ingest", "succeeded"), ("gate", "failed"), ("transform", "skipped"), ("report", "skipped")]
    live = platform.live()
    assert runs.published_counts(live).filter("row_count >= 0").count() == 0, "no silver or gold yet"

    # A stop after the summer ingestion: the rerun resumes and ingests nothing twice.
    runs.ingest_days(live, Landed(spark, odd), runs.end_of(SUMMER))
    summer = runs.run_day(spark, odd, platform, SUMMER)
    assert [s for _, s in summer] == ["succeeded"] * 4
    after_summer = _tables(platform.live())
    bronze_rows = sum(live.bronze(f).count() for f in runs.FEEDS)
    landed = Landed(spark, odd)
    cutoff = runs.end_of(SUMMER)
    expected_bronze = sum(landed.feed(f).filter(f"landed_at < '{cutoff}'").count() for f in runs.FEEDS)
    assert bronze_rows == expected_bronze

    # The same day again changes nothing.
    assert runs.run_day(spark, odd, platform, SUMMER) == summer
    assert _tables(platform.live()) == after_summer

    # A failed gate ingests but leaves silver and gold as they were.
    autumn = runs.run_day(spark, odd, platform, AUTUMN)
    assert [s for _, s in autumn] == ["succeeded", "failed", "skipped", "skipped"]
    assert _tables(platform.live()) == after_summer

    # One full refresh on the summer day gives the tables of the daily runs.
    refresh = runs.Platform(spark, label="test-refresh")
    assert [s for _, s in runs.run_day(spark, odd, refresh, SUMMER, full_refresh=True)] == ["succeeded"] * 4
    assert _tables(refresh.live()) == after_summer


def test_failed_full_refresh_keeps_the_live_generation(spark, odd):
    platform = runs.Platform(spark, label="test-generations")
    runs.run_day(spark, odd, platform, SUMMER)
    live = platform.live()
    statuses = runs.run_day(spark, odd, platform, AUTUMN, full_refresh=True)
    assert [s for _, s in statuses] == ["succeeded", "failed", "skipped", "skipped"]
    assert platform.live().path == live.path
