"""Incremental maintenance of the keyed silver tables: window by window equals the
one-shot definitions, and replaying a window or resuming after a stop changes
neither the tables nor the logged rule counts."""

from __future__ import annotations

import datetime as dt

import pytest

from cobbler.plans import incremental_queries as iq
from cobbler.plans.expected_sql import expected_sql
from cobbler.streaming.storage import Workspace
from frames import bag, compare

MONTH = dt.timedelta(days=30)
STOP = dt.datetime(2026, 7, 1)


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _state(merges, ws):
    tables = {name: bag(m.current().collect()) for name, m in merges.items()}
    return tables, bag(ws.quality_log().drop("run_id").collect())


def test_cdc_resume_and_replay(spark, odd):
    sql = expected_sql()
    ws = Workspace(spark, label="test-cdc")
    first = iq.maintain(spark, odd, ws, "cdc_merge", iq.cdc_feeds(), MONTH, 8, until=STOP)
    assert bag(first["silver_orders"].current().collect())
    merges = iq.maintain(spark, odd, ws, "cdc_merge", iq.cdc_feeds(), MONTH, 8)
    for table, statement in [
        ("silver_orders", "scd2_orders"),
        ("silver_customers", "scd2_customers"),
        ("silver_order_items_all", "scd1_order_items"),
    ]:
        diff = compare(merges[table].current(), odd, sql[statement])
        assert diff is None, (table, diff)
    before = _state(merges, ws)
    assert before[1], "rule counts were logged"
    windows = sorted(r[0] for r in ws.quality_log().select("batch_id").distinct().collect())
    again = iq.maintain(spark, odd, ws, "cdc_merge", iq.cdc_feeds(), MONTH, 8, reprocess=tuple(windows[:2]))
    assert _state(again, ws) == before
    rerun = iq.maintain(spark, odd, ws, "cdc_merge", iq.cdc_feeds(), MONTH, 8)
    assert _state(rerun, ws) == before


def test_snapshot_windows_equal_one_shot(spark, odd):
    sql = expected_sql()
    ws = Workspace(spark, label="test-snapshots")
    iq.maintain(spark, odd, ws, "snapshot_upsert", iq.snapshot_feeds(), MONTH, 4, until=STOP)
    merges = iq.maintain(spark, odd, ws, "snapshot_upsert", iq.snapshot_feeds(), MONTH, 4)
    assert compare(merges["silver_products"].current(), odd, sql["snapshot_upsert_products"]) is None
    assert compare(merges["silver_categories"].current(), odd, sql["snapshot_upsert_categories"]) is None
    before = _state(merges, ws)
    again = iq.maintain(spark, odd, ws, "snapshot_upsert", iq.snapshot_feeds(), MONTH, 4, reprocess=(
        min(r[0] for r in ws.quality_log().select("batch_id").collect()),
    ))
    assert _state(again, ws) == before
