"""Type-2 histories, current state and per-order subtotals against brute-force
Python versions, with hot keys split into sequence ranges."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cobbler.operators import conform, history, marts
from cobbler.plans.expected_sql import expected_sql
from cobbler.plans.warehouse import Warehouse
from frames import bag, compare

FIELDS = ["order_id", "status", "amount", "note"]
SCHEMA = "order_id string, status string, amount double, note string, ts_ms bigint"


def _null_low(v):
    return (0,) if v is None else (1, v)


def brute_scd2(rows):
    """Every version per key: greatest row per (key, ts_ms), NULLs filled forward."""
    by_key = defaultdict(dict)
    for r in rows:
        k, ts = r[0], r[4]
        payload = (r[1], r[2], r[3])
        best = by_key[k].get(ts)
        if best is None or tuple(map(_null_low, payload)) > tuple(map(_null_low, best)):
            by_key[k][ts] = payload
    out = []
    for k, versions in by_key.items():
        seqs = sorted(versions)
        last = [None, None, None]
        for i, ts in enumerate(seqs):
            last = [v if v is not None else p for v, p in zip(versions[ts], last)]
            end = seqs[i + 1] if i + 1 < len(seqs) else None
            out.append((k, *last, ts, ts, end))
    return out


def _changes():
    """Made-up order changes: one key with most of the rows, NULL updates,
    exact repeats, and different rows that share a sequence value."""
    rng = random.Random(7)
    rows = []
    for i in range(400):
        rows.append(("hot", rng.choice(["new", "paid", None]), rng.choice([None, float(i)]),
                     rng.choice([None, "a", "b"]), rng.randrange(0, 300)))
    for k in range(30):
        for j in range(rng.randrange(1, 5)):
            rows.append((f"o{k}", rng.choice(["new", None]), rng.choice([None, 1.5]), None, 1000 + j))
    rows += rows[:20]  # exact repeats
    rows.append(("warm", "new", 1.0, None, 5))
    rows.append(("warm", None, None, "x", 5))  # same sequence, different row
    rows.append(("warm", None, 2.0, None, 9))
    return rows


@pytest.mark.parametrize("hot_rows", [3, 50, 1_000_000])
def test_scd2_history_matches_brute_force(spark, hot_rows):
    rows = _changes()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = history.scd2_history(df, "order_id", FIELDS, hot_rows=hot_rows)
    assert got.columns == [*FIELDS, "ts_ms", "__START_AT", "__END_AT"]
    assert bag(got.collect()) == bag(brute_scd2(rows))


def test_ranges_follow_sequence_order(spark):
    rows = _changes()
    df = spark.createDataFrame(rows, SCHEMA)
    tagged, ranges, _ = history.seq_ranges(df, "order_id", hot_rows=50)
    hot = tagged.filter(F.col("order_id") == "hot").groupBy("_range").agg(
        F.min("ts_ms").alias("lo"), F.max("ts_ms").alias("hi")
    ).orderBy("_range").collect()
    assert len(hot) > 1 and ranges >= len(hot)
    assert all(a["hi"] < b["lo"] for a, b in zip(hot, hot[1:]))
    assert tagged.filter(F.col("order_id") != "hot").filter(F.col("_range") != 0).count() == 0


def test_keys_are_counted_only_if_one_may_be_hot(spark, monkeypatch):
    df = spark.range(90).selectExpr("cast(id % 9 as string) order_id", "id ts_ms")
    counted = []
    monkeypatch.setattr(history, "shared_root", counted.append)  # asked for before keys are counted one by one
    assert history.seq_ranges(df, "order_id", hot_rows=90) is None and not counted
    monkeypatch.setattr(history, "KEY_GROUPS", 1)
    assert history.seq_ranges(df, "order_id", hot_rows=50) is None and counted  # 90 rows together, 10 for each key


def test_current_state_is_the_open_version(spark):
    rows = _changes()
    df = spark.createDataFrame(rows, SCHEMA)
    got = history.current_state(df, "order_id", FIELDS)
    expected = [r for r in brute_scd2(rows) if r[-1] is None]
    assert bag(got.collect()) == bag(expected)


def test_order_subtotals_with_a_hot_order(spark):
    # Made-up order lines: one order holds most lines; NULL order ids and totals.
    lines = [(f"i{i}", "big" if i % 4 else f"o{i % 7}", float(i % 5) if i % 9 else None) for i in range(300)]
    lines += [("n1", None, 3.0), ("n2", "lone", None)]
    df = spark.createDataFrame(lines, "order_item_id string, order_id string, line_total double")
    sums = defaultdict(float)
    seen = defaultdict(bool)
    for _, o, t in lines:
        if o is not None and t is not None:
            sums[o] += t
            seen[o] = True
    expected = [
        (i, o, t, sums[o] if seen[o] else None) for i, o, t in lines if o is not None
    ]
    got = marts.order_subtotals(df)
    assert got.columns == ["order_item_id", "order_id", "line_total", "order_subtotal"]
    assert bag(got.collect()) == bag(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name, feed, key, fields",
    [
        ("scd2_orders", "orders_change_feed", "order_id", conform.ORDER_FIELDS),
        ("scd2_customers", "customers_change_feed", "customer_id", conform.CUSTOMER_FIELDS),
    ],
)
def test_split_histories_match_statements(spark, data_dir, folder, name, feed, key, fields):
    root = f"{data_dir}/{folder}"
    changes = getattr(Warehouse(spark, root), feed)()
    got = history.scd2_history(changes, key, fields, hot_rows=2)
    diff = compare(got, root, expected_sql()[name])
    assert diff is None, diff
