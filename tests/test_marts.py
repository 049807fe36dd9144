"""Marts and table comparison on rows written out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

from cobbler.operators import marts
from cobbler.operators.compare import changed_rows, in_changed_groups
from frames import bag

UTC = dt.timezone.utc
DAY = 86_400_000


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour)


def ms(day: int, hour: int = 0) -> int:
    return int(at(day, hour).timestamp() * 1000)


def test_tier_is_that_of_the_order_time(spark):
    customers = spark.createDataFrame(
        [("a", "bronze", ms(10), ms(40)), ("a", "gold", ms(40), ms(70)), ("a", None, ms(70), None), ("b", " Silver ", ms(5), None), (None, "gold", ms(1), None)],
        "customer_id string, loyalty_tier string, __START_AT long, __END_AT long")
    orders = spark.createDataFrame(
        [("a", at(9), 1.0), ("a", at(10), 2.0), ("a", at(35), 4.0), ("a", at(40), 8.0), ("a", at(69, 23), 16.0), ("a", at(100), None),
         ("b", at(300), 32.0), ("b", None, 64.0), (None, at(12), 128.0), ("c", at(12), 256.0), ("a", at(10), 2.0)],
        "customer_id string, order_date timestamp, total_amount double")
    month = lambda m: dt.date(2026, m, 1)
    assert bag(marts.tier_revenue(orders, customers).collect()) == bag([
        (month(1), None, 3, 385.0), (month(1), "bronze", 2, 4.0), (month(2), "bronze", 1, 4.0), (month(2), "gold", 1, 8.0),
        (month(3), "gold", 1, 16.0), (month(4), None, 1, None), (month(10), " Silver ", 1, 32.0), (None, None, 1, 64.0),
    ])


def test_neighbouring_versions_with_one_status_are_one_stay(spark):
    rows = [("a", "pending", 0), ("a", "pending", 2), ("a", "shipped", 6), ("a", "pending", 7), ("a", "shipped", 10), ("b", None, 0), ("b", None, 1), ("b", "Pending", 4), ("c", "pending", 5)]
    orders = spark.createDataFrame([(o, s, ms(0, h)) for o, s, h in rows], "order_id string, order_status string, __START_AT long")
    assert bag(marts.order_status_times(orders).collect()) == bag([
        ("pending", "shipped", 2, 4.5, 6.0), ("shipped", "pending", 1, 1.0, 1.0), ("shipped", None, 1, None, None),
        (None, "Pending", 1, 4.0, 4.0), ("Pending", None, 1, None, None), ("pending", None, 1, None, None),
    ])


def test_an_order_is_credited_once_to_its_first_purchase(spark):
    events = [("e3", "purchase", at(1), "google", "o1"), ("e2", "purchase", at(1), "email", "o1"), ("e2", "purchase", at(1), None, "o1"), ("e1", "purchase", None, "bing", "o1"),
              ("e5", "purchase", None, "bing", "o2"), ("e0", "page_view", at(0), "social", "o2"), ("e6", "purchase", at(2), "bing", "gone"), ("e7", "purchase", at(2), "bing", None)]
    events = spark.createDataFrame(events * 2, "event_id string, event_type string, event_timestamp timestamp, referrer string, order_id string")
    orders = spark.createDataFrame([("o1", 5.0), ("o2", None), ("o3", 9.0)], "order_id string, total_amount double")
    assert bag(marts.referrer_revenue(events, orders).collect()) == bag([(None, 1, 5.0), ("bing", 1, None)])


def test_service_level_and_stock_thresholds(spark):
    orders = spark.createDataFrame([("delivered", at(0), at(d, 23), "NY") for d in (5, 6)] + [("shipped", at(0), at(1), "NY")],
                                   "order_status string, order_date timestamp, updated_at timestamp, shipping_state string")
    assert bag(marts.fulfillment_health(orders).collect()) == bag([(dt.date(2026, 1, 1), "NY", 2, 1, 0.5)])
    products = spark.createDataFrame([("p1", "a", "x"), ("p2", "b", "x"), ("p3", "c", "x")], "product_id string, product_name string, brand string")
    sales = spark.createDataFrame([("p1", 3, 30.0)], "product_id string, units_sold long, revenue double")
    stock = spark.createDataFrame([("p1", 19), ("p2", 20)], "product_id string, current_stock long")
    assert bag(marts.product_performance(products, sales, stock).collect()) == bag([
        ("p1", "a", "x", 3, 30.0, 19, True), ("p2", "b", "x", None, None, 20, False), ("p3", "c", "x", None, None, 0, True)])


def test_discount_is_spread_by_line_value(spark):
    items = spark.createDataFrame([("i1", "o1", "p1", 1, 30.0), ("i2", "o1", "p9", 1, 10.0), ("i3", "o2", "p1", 1, 0.0), ("i4", "gone", "p1", 1, 5.0), ("i5", "o3", "p1", 1, 7.0)],
                                  "order_item_id string, order_id string, product_id string, quantity long, line_total double")
    orders = spark.createDataFrame([("o1", 8.0), ("o2", 5.0), ("o3", None)], "order_id string, discount_amount double").selectExpr(
        "order_id", "'c' customer_id", "'shipped' order_status", "timestamp'2026-01-01' order_date", "'NY' shipping_state", "discount_amount", "0D total_amount")
    products = spark.createDataFrame([("p1", "k1")], "product_id string, category_id string")
    categories = spark.createDataFrame([("k1", "Boots")], "category_id string, category_name string")
    assert bag(marts.discount_allocation(items, orders).select("order_item_id", "allocated_discount").collect()) == bag([("i1", 6.0), ("i2", 2.0), ("i3", 0.0), ("i5", 0.0)])
    assert bag(marts.daily_revenue(items, orders, products, categories).collect()) == bag([(dt.date(2026, 1, 1), "Boots", "NY", 37.0, 6.0, 31.0)])


def test_list_price_is_that_of_the_order_time(spark):
    prices = spark.createDataFrame([("p1", at(0), "k1", 10.0), ("p1", at(31), "k2", 20.0), ("p2", at(40), "k1", None)], "product_id string, landed_at timestamp, category_id string, retail_price double")
    lines = [("p1", at(0), 2, 15.0), ("p1", at(30, 23), 1, 10.0), ("p1", at(31), 1, 15.0), ("p1", at(-1), 1, 9.0), ("p2", at(41), 1, 5.0), ("p3", at(41), 1, 5.0), ("p1", None, 1, 5.0)]
    lines = spark.createDataFrame(lines, "product_id string, order_date timestamp, quantity long, line_total double")
    month = lambda m, y=2026: dt.date(y, m, 1)
    assert bag(marts.markdown_report(lines, prices).collect()) == bag([
        (month(1), "k1", 2, 0, 30.0, 25.0, 25 / 30), (month(2), "k2", 1, 0, 20.0, 15.0, 0.75), (month(12, 2025), None, 1, 1, None, None, None),
        (month(2), "k1", 1, 1, None, None, None), (month(2), None, 1, 1, None, None, None), (None, None, 1, 1, None, None, None)])


def test_carts_left_without_a_purchase(spark):
    rows = [
        ("s1", None, "page_view", at(9), None), ("s1", "c2", "add_to_cart", at(1), "p2"), ("s1", "c1", "add_to_cart", at(1), "p1"), ("s1", None, "remove_from_cart", None, "p1"),
        ("s1", None, "add_to_cart", at(2), "p3"), ("s1", None, "remove_from_cart", at(3), "p3"), ("s1", None, "add_to_cart", at(4), None),
        ("s2", None, "add_to_cart", at(1), "p1"), ("s2", None, "purchase", at(2), None), (None, None, "add_to_cart", at(1), "p1"),
        ("s3", None, "remove_from_cart", at(1), "p9"), ("s3", None, "add_to_cart", at(1), "p9"), ("s4", None, "page_view", at(1), "p1")]
    events = spark.createDataFrame(rows * 2, "session_id string, customer_id string, event_type string, event_timestamp timestamp, product_id string")
    products = spark.createDataFrame([("p1", 5.0), ("p2", 2.5), ("p3", 1.0), ("p9", None)], "product_id string, retail_price double")
    assert bag(marts.abandoned_carts(events, products).collect()) == bag([("s1", "c1", at(9), ["p1", "p2"], 7.5), ("s3", None, at(1), ["p9"], None)])


def test_products_ordered_together(spark, monkeypatch):
    monkeypatch.setattr("cobbler.operators.joins.estimated_bytes", lambda df: None)  # as for sides too large to broadcast
    lines = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o1", "b"), ("o1", "c"), ("o2", "b"), ("o2", "a"), ("o3", "b"), ("o4", "d")], "order_id string, product_id string")
    expected = bag([("a", "b", 2, 2, 3, 4 * 2 / 6), ("a", "c", 1, 2, 1, 2.0), ("b", "c", 1, 3, 1, 4 / 3)])
    for basket_rows in (1, 1000):
        assert bag(marts.bought_together(lines, basket_rows).collect()) == expected


def test_changed_rows_compares_bags(spark):
    shape = "k string, x double, y double"
    table = lambda *rows: spark.createDataFrame(rows, shape)
    first = table(("a", 1.0, None), ("a", 1.0, None), ("b", 0.3, 2.0), (None, None, None), ("c", 5.0, 5.0))
    same = table(("a", 1.0, None), ("b", 0.1 + 0.2, 2.0), ("a", 1.0, None), ("c", 5.0, 5.0), (None, None, None))
    assert changed_rows(first, same).first()[0] == 0
    other = table(("a", 1.0, None), ("b", 0.3001, 2.0), (None, None, None), ("c", 5.0, None))
    assert changed_rows(first, other).first()[0] == 5
    assert changed_rows(first.select("k"), other.select("k")).first()[0] == 1


def test_equal_tables_are_compared_without_shuffling_their_rows(spark):
    """Rows of equal groups are dropped before the aggregate over whole rows; NULLs count by column."""
    shape = "k string, l string, n long"
    rows = [(f"k{i % 50}", None, i) for i in range(3000)]
    first, same = spark.createDataFrame(rows, shape), spark.createDataFrame(rows[::-1], shape)
    both = first.selectExpr("*", "1 _side").unionByName(same.selectExpr("*", "-1 _side"))
    assert in_changed_groups(both, first.columns, first.columns).isEmpty()
    assert changed_rows(first, same).first()[0] == 0
    swapped = spark.createDataFrame([(None, k, n) for k, _, n in rows[:2]] + rows[2:], shape)
    assert changed_rows(first, swapped).first()[0] == 4
    assert changed_rows(first, spark.createDataFrame(rows[:-1] + rows[:1], shape)).first()[0] == 2
