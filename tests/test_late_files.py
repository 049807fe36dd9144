"""Files that land on a day already processed are still taken, and days are UTC
whatever zone the session's machine is in. The orders below are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cobbler.functions.timeparse import parse_iso_date, parse_iso_timestamp, utc_literal
from cobbler.plans import incremental_queries, runs
from cobbler.sources.feeds import ORDERS
from cobbler.sources.landed import Landed
from cobbler.streaming.storage import Workspace
from frames import bag


@pytest.fixture()
def landing(spark, data_dir, tmp_path):
    """A folder with a part of the order changes, and a function that lands the others."""
    rows = spark.read.parquet(f"{data_dir}/odd/order_changes.parquet")
    late = F.crc32("source_file") % 3 == 0
    path = f"{tmp_path}/order_changes.parquet"
    rows.where(~late).write.parquet(path)
    return str(tmp_path), lambda: rows.where(late).write.mode("append").parquet(path), rows


def test_ingestion_takes_late_files_of_a_finished_day(spark, landing):
    folder, land_rest, rows = landing
    ws = Workspace(spark, label="test-late")
    until = dt.datetime(2027, 2, 1)
    assert runs.ingest_days(ws, Landed(spark, folder), until, [ORDERS]) == {"bronze_orders": 0}
    assert runs.ingest_days(ws, Landed(spark, folder), until, [ORDERS]) == {}
    land_rest()
    assert runs.ingest_days(ws, Landed(spark, folder), until, [ORDERS]) == {"bronze_orders": 1}
    assert bag(ws.bronze(ORDERS).select("source_file", "ts_ms", "op").collect()) == bag(rows.select("source_file", "ts_ms", "op").collect())


def test_ingestion_takes_rows_that_land_later_under_one_file_name(spark, landing, tmp_path):
    rows = landing[2].withColumn("source_file", F.lit("orders.json"))
    rows = rows.withColumn("landed_at", F.when(F.crc32(F.col("ts_ms").cast("string")) % 2 == 0, utc_literal(dt.datetime(2026, 7, 1, 12))).otherwise(utc_literal(dt.datetime(2026, 7, 2, 12))))
    rows.write.parquet(f"{tmp_path}/again/order_changes.parquet")
    ws, landed = Workspace(spark, label="test-one-name"), Landed(spark, f"{tmp_path}/again")
    days = [dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 3), dt.datetime(2026, 7, 4)]
    assert [runs.ingest_days(ws, landed, until, [ORDERS]) for until in days] == [{"bronze_orders": 0}, {"bronze_orders": 1}, {}]
    assert bag(ws.bronze(ORDERS).select("landed_at", "ts_ms", "op").collect()) == bag(rows.select("landed_at", "ts_ms", "op").collect())


def test_merge_takes_late_files_of_a_finished_window(spark, landing):
    folder, land_rest, _ = landing
    orders = incremental_queries.cdc_feeds()[:1]
    month = dt.timedelta(days=31)
    ws, whole = Workspace(spark, label="test-late-merge"), Workspace(spark, label="test-whole-merge")
    incremental_queries.maintain(spark, folder, ws, "orders", orders, month)
    land_rest()
    merged = incremental_queries.maintain(spark, folder, ws, "orders", orders, month)["silver_orders"].current()
    once = incremental_queries.maintain(spark, folder, whole, "orders", orders, month)["silver_orders"].current()
    assert bag(merged.collect()) == bag(once.collect())


def test_literals_are_utc(spark):
    at = dt.datetime(2026, 7, 1)
    assert spark.range(1).select(F.unix_seconds(utc_literal(at))).first()[0] == int(at.replace(tzinfo=dt.timezone.utc).timestamp())


def test_times_with_a_line_end_are_null(spark):
    row = spark.createDataFrame([("2026-01-01\n",)], "t string").select(parse_iso_date("t"), parse_iso_timestamp("t")).first()
    assert tuple(row) == (None, None)
