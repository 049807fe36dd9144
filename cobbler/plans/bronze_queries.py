"""Bronze queries: flagged feeds, rule counts, the landing audit and row conservation.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame over all landed rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import PySparkException

from cobbler.operators.monitoring import union_all
from cobbler.operators.quality import FLAG, rule_metrics
from cobbler.plans.warehouse import Warehouse
from cobbler.sources.feeds import (
    AUDIT_ORDER,
    CATEGORIES,
    CLICKSTREAM,
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)


def bronze_orders_quality(spark: SparkSession, root: str) -> DataFrame:
    """Order change envelopes flagged by the three structural order rules."""
    return Warehouse(spark, root).bronze(ORDERS)


def bronze_order_items_quality(spark: SparkSession, root: str) -> DataFrame:
    """Order-item change envelopes flagged by the four structural item rules."""
    return Warehouse(spark, root).bronze(ORDER_ITEMS)


def bronze_customers_quality(spark: SparkSession, root: str) -> DataFrame:
    """Customer change envelopes flagged by the three structural customer rules."""
    return Warehouse(spark, root).bronze(CUSTOMERS)


def bronze_products_quality(spark: SparkSession, root: str) -> DataFrame:
    """Product export rows flagged by the three structural product rules."""
    return Warehouse(spark, root).bronze(PRODUCTS)


def bronze_categories_quality(spark: SparkSession, root: str) -> DataFrame:
    """Category export rows flagged by the two structural category rules."""
    return Warehouse(spark, root).bronze(CATEGORIES)


def bronze_clickstream_quality(spark: SparkSession, root: str) -> DataFrame:
    """Clickstream events flagged by the three structural event rules."""
    return Warehouse(spark, root).bronze(CLICKSTREAM)


def bronze_inventory_quality(spark: SparkSession, root: str) -> DataFrame:
    """Inventory snapshot rows flagged by the three structural inventory rules."""
    return Warehouse(spark, root).bronze(INVENTORY)


def bronze_rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed rows of all 21 bronze rules; one aggregate (one scan) per feed."""
    wh = Warehouse(spark, root)
    return union_all([rule_metrics(wh.landed_rows(f), f.rules, f.bronze) for f in FEEDS])


def _row_count(spark: SparkSession, path: str) -> DataFrame:
    """One-row count of a Parquet table; a missing or unreadable table counts 0."""
    try:
        return spark.read.option("ignoreCorruptFiles", True).parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
    except PySparkException:
        return spark.range(1).select(F.lit(0).cast("bigint").alias("row_count"))


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw row count per landing source, all-NULL rows and repeats included.

    Counting needs no schema and reads no column (Parquet answers from footers).
    """
    wh = Warehouse(spark, root)
    parts = [
        _row_count(spark, wh.landed.path(f.landed)).select(
            F.lit(f.source).alias("source"), F.lit(f.fmt).alias("format"), "row_count"
        )
        for f in AUDIT_ORDER
    ]
    return union_all(parts)


def conservation_counts(feed_name: str, landed_rows: DataFrame, flagged: DataFrame) -> DataFrame:
    """One audit row from a count of landed rows and the flagged bronze rows.

    Both inputs are reduced to one row first, so joining them moves one row.
    """
    landed = landed_rows.agg(F.count(F.lit(1)).alias("landed_rows")).withColumn("_k", F.lit(1))
    split = flagged.agg(
        F.count_if(~F.col(FLAG)).alias("valid_rows"), F.count_if(F.col(FLAG)).alias("quarantined_rows")
    ).withColumn("_k", F.lit(1))
    return landed.join(split, "_k").select(
        F.lit(feed_name).alias("feed"), "landed_rows", "valid_rows", "quarantined_rows",
        (F.col("landed_rows") == F.col("valid_rows") + F.col("quarantined_rows")).alias("conserved"),
    )


def row_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows against valid plus quarantined bronze rows, per feed."""
    wh = Warehouse(spark, root)
    return union_all([conservation_counts(f.bronze, wh.landed_rows(f), wh.bronze(f)) for f in FEEDS])
