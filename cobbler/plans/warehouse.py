"""The layered retail warehouse, derived lazily from the landed tables.

``Warehouse`` names every dataset of the platform (bronze pairs, silver change
feeds, histories and current states, gold marts) as a DataFrame built from the
landed tables under one root folder. Nothing is computed until an action runs,
so each query is one Catalyst plan from the Parquet scans to its result: filters
and column selections reach the scans, and identical sub-plans that a query uses
twice are shuffled once (exchange reuse).

The batch jobs in ``cobbler.plans.runs`` publish the same datasets as stored
tables; these definitions are the single source of their contents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.functions.ordering import latest_by
from cobbler.operators import conform, history, marts
from cobbler.operators.quality import FLAG, flag
from cobbler.operators.silver_rules import LINE_TOTAL_MATCHES
from cobbler.sources.feeds import (
    CATEGORIES,
    CLICKSTREAM,
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)
from cobbler.sources.landed import Landed

# Default clock of the customer rules and of customer recency (UTC).
DEFAULT_AS_OF = dt.datetime(2027, 1, 1)
# Default run date of the gate and the run report (UTC).
DEFAULT_RUN_DATE = dt.date(2026, 7, 1)


class Warehouse:
    """Every dataset of the platform over the landed tables under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.datetime = DEFAULT_AS_OF,
        bronze_source: Callable[[Feed], DataFrame] | None = None,
    ):
        """``bronze_source`` replaces flagging the landed rows, e.g. by stored bronze tables."""
        self.spark = spark
        self.landed = Landed(spark, root)
        self.as_of = as_of
        self.bronze_source = bronze_source

    # ---- bronze -------------------------------------------------------------

    def landed_rows(self, feed: Feed) -> DataFrame:
        return self.landed.feed(feed)

    def bronze(self, feed: Feed) -> DataFrame:
        """Landed rows of a feed, all columns unchanged, plus ``is_quarantined``."""
        if self.bronze_source is not None:
            return self.bronze_source(feed)
        return flag(self.landed_rows(feed), feed.rules)

    def bronze_valid(self, feed: Feed) -> DataFrame:
        return self.bronze(feed).filter(~F.col(FLAG))

    def bronze_quarantined(self, feed: Feed) -> DataFrame:
        return self.bronze(feed).filter(F.col(FLAG))

    # ---- silver: change feeds and histories -------------------------------

    def orders_change_feed(self) -> DataFrame:
        return conform.change_feed(self.bronze_valid(ORDERS), conform.ORDER_FIELDS, conform.ORDER_CASTS)

    def customers_change_feed(self) -> DataFrame:
        return conform.change_feed(
            self.bronze_valid(CUSTOMERS), conform.CUSTOMER_FIELDS, conform.CUSTOMER_CASTS
        )

    def order_items_change_feed(self) -> DataFrame:
        return conform.change_feed(
            self.bronze_valid(ORDER_ITEMS), conform.ORDER_ITEM_FIELDS, conform.NO_CASTS
        )

    def silver_orders(self) -> DataFrame:
        """Type-2 order history (scd2_orders)."""
        return history.scd2_history(self.orders_change_feed(), "order_id", conform.ORDER_FIELDS)

    def silver_customers(self) -> DataFrame:
        """Type-2 customer history (scd2_customers)."""
        return history.scd2_history(self.customers_change_feed(), "customer_id", conform.CUSTOMER_FIELDS)

    def current_orders(self) -> DataFrame:
        """Open version of each order, computed as one keyed aggregate."""
        return history.current_state(self.orders_change_feed(), "order_id", conform.ORDER_FIELDS)

    def current_customers(self) -> DataFrame:
        return history.current_state(self.customers_change_feed(), "customer_id", conform.CUSTOMER_FIELDS)

    def order_items_current(self) -> DataFrame:
        """Type-1 current state of every order item (scd1_order_items)."""
        return history.scd1_latest(self.order_items_change_feed(), "order_item_id", conform.ORDER_ITEM_FIELDS)

    def order_items_split(self) -> DataFrame:
        """Current items with ``is_quarantined`` from the line-total rule."""
        return flag(self.order_items_current(), (LINE_TOTAL_MATCHES,))

    def silver_order_items(self) -> DataFrame:
        """Clean current items: the only item table the marts read."""
        return self.order_items_split().filter(~F.col(FLAG)).drop(FLAG)

    def silver_order_items_quarantined(self) -> DataFrame:
        return self.order_items_split().filter(F.col(FLAG)).drop(FLAG)

    # ---- silver: exports and event logs -------------------------------------

    def products_entering_silver(self) -> DataFrame:
        """Bronze-valid product rows with the launch date typed, lineage kept for ordering."""
        rows = self.bronze_valid(PRODUCTS)
        return rows.select(
            *conform.typed(conform.PRODUCT_FIELDS, conform.PRODUCT_CASTS), "source_file", "landed_at"
        )

    def silver_products(self) -> DataFrame:
        return history.snapshot_upsert(self.products_entering_silver(), "product_id", conform.PRODUCT_FIELDS)

    def silver_categories(self) -> DataFrame:
        rows = self.bronze_valid(CATEGORIES).select(*conform.CATEGORY_FIELDS, "source_file", "landed_at")
        return history.snapshot_upsert(rows, "category_id", conform.CATEGORY_FIELDS)

    def silver_clickstream(self) -> DataFrame:
        return conform.conform_rows(
            self.bronze_valid(CLICKSTREAM), conform.CLICKSTREAM_FIELDS, conform.CLICKSTREAM_CASTS
        )

    def silver_inventory(self) -> DataFrame:
        return conform.conform_rows(
            self.bronze_valid(INVENTORY), conform.INVENTORY_FIELDS, conform.INVENTORY_CASTS
        )

    # ---- gold ------------------------------------------------------------

    def latest_snapshot(self) -> DataFrame:
        return history.latest_snapshot(
            self.silver_inventory(), ["product_id", "warehouse_id"], "snapshot_date", conform.INVENTORY_FIELDS
        )

    def current_stock(self) -> DataFrame:
        return marts.current_stock(self.latest_snapshot())

    def product_sales(self) -> DataFrame:
        return marts.product_sales(self.silver_order_items())

    def daily_revenue(self) -> DataFrame:
        return marts.daily_revenue(
            self.silver_order_items(), self.current_orders(), self.silver_products(), self.silver_categories()
        )

    def customer_360(self) -> DataFrame:
        return marts.customer_360(self.current_customers(), self.current_orders(), self.as_of.date())

    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.silver_products(), self.product_sales(), self.current_stock())

    def session_outcomes(self) -> DataFrame:
        return marts.session_outcomes(self.silver_clickstream())

    def funnel_analysis(self) -> DataFrame:
        return marts.funnel_analysis(self.session_outcomes())

    def fulfillment_health(self) -> DataFrame:
        return marts.fulfillment_health(self.current_orders())

    def tier_revenue(self) -> DataFrame:
        return marts.tier_revenue(self.current_orders(), self.silver_customers())

    def order_status_times(self) -> DataFrame:
        return marts.order_status_times(self.silver_orders())

    def referrer_revenue(self) -> DataFrame:
        return marts.referrer_revenue(self.silver_clickstream(), self.current_orders())

    def items_with_current_order(self) -> DataFrame:
        return marts.items_with_current_order(self.silver_order_items(), self.current_orders())

    def price_history(self) -> DataFrame:
        """The catalogue row of each product from every export that has it (``landed_at``) on."""
        payload = [f for f in conform.PRODUCT_FIELDS if f != "product_id"]
        rows = latest_by(self.products_entering_silver(), ["product_id", "landed_at"], ["source_file"], payload)
        return rows.select("product_id", "landed_at", "category_id", "retail_price")

    def markdown_report(self) -> DataFrame:
        return marts.markdown_report(self.items_with_current_order(), self.price_history())

    def abandoned_carts(self) -> DataFrame:
        return marts.abandoned_carts(self.silver_clickstream(), self.silver_products())

    def bought_together(self) -> DataFrame:
        return marts.bought_together(self.items_with_current_order())

    @cached_property
    def tables(self) -> dict[str, Callable[[], DataFrame]]:
        """Published table name -> builder, in report order."""
        out = {f.bronze: (lambda f=f: self.bronze(f)) for f in FEEDS}
        out.update(
            {
                "silver_orders": self.silver_orders,
                "silver_customers": self.silver_customers,
                "silver_order_items": self.silver_order_items,
                "silver_products": self.silver_products,
                "silver_categories": self.silver_categories,
                "silver_clickstream": self.silver_clickstream,
                "silver_inventory": self.silver_inventory,
                "gold_daily_revenue": self.daily_revenue,
                "gold_customer_360": self.customer_360,
                "gold_product_performance": self.product_performance,
                "gold_funnel_analysis": self.funnel_analysis,
                "gold_fulfillment_health": self.fulfillment_health,
            }
        )
        return out
