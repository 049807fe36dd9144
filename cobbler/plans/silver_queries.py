"""Silver queries: change feeds, histories, current state, conformed logs and silver rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.operators import conform, silver_rules
from cobbler.operators.monitoring import key_check, union_all
from cobbler.operators.quality import rule_metrics
from cobbler.plans.warehouse import DEFAULT_AS_OF, Warehouse
from cobbler.sources.feeds import CLICKSTREAM, CUSTOMERS, INVENTORY, ORDERS, PRODUCTS


def orders_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed after-images of bronze-valid order envelopes, with op and ts_ms."""
    return Warehouse(spark, root).orders_change_feed()


def customers_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed after-images of bronze-valid customer envelopes, with op and ts_ms."""
    return Warehouse(spark, root).customers_change_feed()


def order_items_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """After-images of bronze-valid order-item envelopes, with op and ts_ms."""
    return Warehouse(spark, root).order_items_change_feed()


def scd2_orders(spark: SparkSession, root: str) -> DataFrame:
    """Full type-2 order history with partial updates filled forward."""
    return Warehouse(spark, root).silver_orders()


def scd2_customers(spark: SparkSession, root: str) -> DataFrame:
    """Full type-2 customer history with partial updates filled forward."""
    return Warehouse(spark, root).silver_customers()


def scd1_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order item; the latest change replaces the whole row."""
    return Warehouse(spark, root).order_items_current()


def line_total_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current items flagged where the line total disagrees with quantity times price."""
    return Warehouse(spark, root).order_items_split()


def current_order_state(spark: SparkSession, root: str) -> DataFrame:
    """The open version of each order."""
    return Warehouse(spark, root).current_orders()


def snapshot_upsert_products(spark: SparkSession, root: str) -> DataFrame:
    """Current product catalogue: the latest export row per product."""
    return Warehouse(spark, root).silver_products()


def snapshot_upsert_categories(spark: SparkSession, root: str) -> DataFrame:
    """Current category list: the latest export row per category."""
    return Warehouse(spark, root).silver_categories()


def silver_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Conformed clickstream log: typed event time, every valid event kept."""
    return Warehouse(spark, root).silver_clickstream()


def silver_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Conformed inventory snapshots: typed snapshot date, every valid snapshot kept."""
    return Warehouse(spark, root).silver_inventory()


def conform_types_report(spark: SparkSession, root: str) -> DataFrame:
    """Date and time strings that fail to parse, per silver table and column."""
    wh = Warehouse(spark, root)
    orders = wh.bronze_valid(ORDERS).filter(F.col("after").isNotNull())
    customers = wh.bronze_valid(CUSTOMERS).filter(F.col("after").isNotNull())
    return union_all(
        [
            conform.cast_failure_counts(orders, "silver_orders", conform.ORDER_CASTS, "after."),
            conform.cast_failure_counts(customers, "silver_customers", conform.CUSTOMER_CASTS, "after."),
            conform.cast_failure_counts(wh.bronze_valid(PRODUCTS), "silver_products", conform.PRODUCT_CASTS),
            conform.cast_failure_counts(
                wh.bronze_valid(CLICKSTREAM), "silver_clickstream", conform.CLICKSTREAM_CASTS
            ),
            conform.cast_failure_counts(
                wh.bronze_valid(INVENTORY), "silver_inventory", conform.INVENTORY_CASTS
            ),
        ]
    )


def schema_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Key checks of the three silver tables that declare a primary key."""
    wh = Warehouse(spark, root)
    return union_all(
        [
            key_check("silver_order_items", wh.silver_order_items(), "order_item_id"),
            key_check("silver_products", wh.silver_products(), "product_id"),
            key_check("silver_categories", wh.silver_categories(), "category_id"),
        ]
    )


def rules_silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver order rules over every order version."""
    return rule_metrics(Warehouse(spark, root).silver_orders(), silver_rules.ORDER_RULES)


def rules_silver_customers(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver customer rules over every customer version, against the ``as_of`` clock."""
    return rule_metrics(Warehouse(spark, root).silver_customers(), silver_rules.customer_rules(as_of))


def rules_silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Silver item rules over current order items."""
    return rule_metrics(Warehouse(spark, root).order_items_current(), silver_rules.ORDER_ITEM_RULES)


def rules_silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Retail above cost over every product row entering silver, before the upsert."""
    return rule_metrics(Warehouse(spark, root).products_entering_silver(), silver_rules.PRODUCT_RULES)


def rules_silver_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Silver event rules over every conformed clickstream row."""
    return rule_metrics(Warehouse(spark, root).silver_clickstream(), silver_rules.CLICKSTREAM_RULES)


def rules_silver_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Silver stock rules over every conformed inventory row."""
    return rule_metrics(Warehouse(spark, root).silver_inventory(), silver_rules.INVENTORY_RULES)
