"""Gold queries: the five marts and the steps they are built from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cobbler.operators import marts
from cobbler.plans.warehouse import DEFAULT_AS_OF, Warehouse


def items_with_current_order(spark: SparkSession, root: str) -> DataFrame:
    """Clean items with the current version of their order; orphans drop out."""
    return Warehouse(spark, root).items_with_current_order()


def order_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines with the sum of their order's clean line totals."""
    return marts.order_subtotals(Warehouse(spark, root).silver_order_items())


def discount_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each order's discount spread over its clean lines by line value."""
    wh = Warehouse(spark, root)
    return marts.discount_allocation(wh.silver_order_items(), wh.current_orders())


def item_category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a current order resolved to their product's current category."""
    wh = Warehouse(spark, root)
    return marts.item_category_lookup(
        wh.silver_order_items(), wh.current_orders(), wh.silver_products(), wh.silver_categories()
    )


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Gross, discount and net revenue per order day, category and shipping state."""
    return Warehouse(spark, root).daily_revenue()


def customer_360(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime value, order count and recency of every current customer."""
    return Warehouse(spark, root, as_of).customer_360()


def fulfillment_health(spark: SparkSession, root: str) -> DataFrame:
    """Share of delivered orders within the five-day SLA per order day and state."""
    return Warehouse(spark, root).fulfillment_health()


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and gross revenue per product over all clean lines."""
    return Warehouse(spark, root).product_sales()


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest inventory snapshot per product and warehouse."""
    return Warehouse(spark, root).latest_snapshot()


def current_stock(spark: SparkSession, root: str) -> DataFrame:
    """Latest available quantity per product, summed over warehouses."""
    return Warehouse(spark, root).current_stock()


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Every current product with sales, stock and a stock-out risk flag."""
    return Warehouse(spark, root).product_performance()


def session_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each (session, referrer) pair contains a purchase."""
    return Warehouse(spark, root).session_outcomes()


def funnel_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, conversions and conversion rate per referrer."""
    return Warehouse(spark, root).funnel_analysis()


def tier_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order value per month by the loyalty tier held when ordering."""
    return Warehouse(spark, root).tier_revenue()


def order_status_times(spark: SparkSession, root: str) -> DataFrame:
    """Time that orders spend in each status and the status that follows."""
    return Warehouse(spark, root).order_status_times()


def referrer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and order value by the referrer of each order's first purchase event."""
    return Warehouse(spark, root).referrer_revenue()


def markdown_report(spark: SparkSession, root: str) -> DataFrame:
    """What customers paid against the list price when they ordered, per month and category."""
    return Warehouse(spark, root).markdown_report()


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that left products in the cart without buying, for reminders."""
    return Warehouse(spark, root).abandoned_carts()


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products ordered together and their lift over chance, for recommendations."""
    return Warehouse(spark, root).bought_together()
