"""Broadcast decisions, hot keys and point-in-time joins: a side is broadcast only when its
size fits, a hot key is joined by several tasks, and an event takes the state of its time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cobbler.operators.joins import BROADCAST_LIMIT_BYTES, join_counted, join_spread, join_valid_at
from frames import bag


@pytest.fixture
def no_auto_broadcast(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, ("-1", "false")):
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counted_side_within_limit_is_broadcast(no_auto_broadcast):
    spark = no_auto_broadcast
    big, small = spark.range(1000), spark.range(10)
    joined = join_counted(big, small, "id", "inner", rows=10, row_bytes=16)
    assert joined.count() == 10
    assert "BroadcastHashJoin" in _plan(joined)


def test_counted_side_over_limit_is_shuffled(no_auto_broadcast):
    spark = no_auto_broadcast
    big, small = spark.range(1000), spark.range(10)
    rows = BROADCAST_LIMIT_BYTES // 16 + 1
    joined = join_counted(big, small, "id", "inner", rows=rows, row_bytes=16)
    assert joined.count() == 10
    assert "BroadcastHashJoin" not in _plan(joined)


def test_a_hot_order_is_joined_by_several_tasks(no_auto_broadcast):
    spark = no_auto_broadcast
    lines = spark.range(3000).selectExpr("id line", "case when id % 3 > 0 then 'hot' when id % 5 = 0 then null else concat('o', id % 100) end order_id")
    orders = spark.range(150).selectExpr("case when id = 100 then 'hot' else concat('o', id) end order_id", "id number")
    plain = bag(lines.join(orders, "order_id").collect())
    spread = join_spread(lines, orders, "order_id", rows=100, limit=0)
    assert spread.columns == ["order_id", "line", "number"]
    assert bag(spread.collect()) == plain
    tasks = lambda df: df.filter("order_id = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert tasks(spread) > 4 and tasks(join_spread(lines, orders, "order_id", limit=0)) == 1


@pytest.mark.parametrize("unit", ["hour", "month"])
def test_events_take_the_last_state_before_them(spark, unit):
    at = lambda hour: dt.datetime(2026, 1, 31, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    events = spark.createDataFrame([("a", at(1), 1), ("a", at(2), 2), ("a", at(2), 2), ("a", at(30), 3), ("a", at(2000), 4), ("b", at(5), 5), (None, at(5), 6), ("a", None, 7)], "k string, at timestamp, n int")
    states = spark.createDataFrame([("a", at(2), "x"), ("a", at(29), None), ("a", at(31), "z"), ("b", at(6), "late"), (None, at(1), "none")], "k string, since timestamp, s string")
    got = join_valid_at(events, "at", states, "since", "k", unit).select("n", F.col("state").isNull(), "state.s").collect()
    assert bag(got) == bag([(1, True, None), (2, False, "x"), (2, False, "x"), (3, False, None), (4, False, "z"), (5, True, None), (6, True, None), (7, True, None)])
    assert join_valid_at(events, "at", states.limit(0), "since", "k", unit).filter("state is null").count() == 8
