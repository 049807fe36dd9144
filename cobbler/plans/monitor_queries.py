"""Monitoring queries: rule history and alerts, quarantine and orphan counts, the
ingestion gate and the run report.

The run-date figures of every bronze feed come from one conditional aggregate per
feed (``bronze_day_counts``), so the gate and the report scan each table once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.operators import monitoring as mon
from cobbler.operators.quality import FLAG
from cobbler.plans.warehouse import DEFAULT_RUN_DATE, Warehouse
from cobbler.sources.feeds import FEEDS


#: What reading a missing table or a broken file raises, when it is planned or when it runs.
UNREADABLE = (PySparkException, Py4JJavaError)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).landed.table("flow_events")


def expectations_history(spark: SparkSession, root: str) -> DataFrame:
    """Rule pass and fail counts of completed flows of both pipelines, with failure percentage."""
    return mon.expectations_history(_events(spark, root))


def expectation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Failure percentage points by rule and UTC day."""
    return mon.expectation_trend(mon.expectations_history(_events(spark, root)))


def expectation_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per completed flow and rule failing more than 25% of its rows."""
    return mon.expectation_alerts(_events(spark, root))


def relationships(wh: Warehouse) -> list[tuple[str, DataFrame, str, DataFrame, str, bool]]:
    """The eight checked relationships: (name, child, child key, parent, parent key, NULL is orphan)."""
    orders_all = wh.silver_orders()
    items = wh.silver_order_items()
    products = wh.silver_products()
    current_orders = wh.current_orders()
    current_customers = wh.current_customers()
    clicks = wh.silver_clickstream()
    return [
        ("orders_to_customers", orders_all, "customer_id", current_customers, "customer_id", True),
        ("order_items_to_orders", items, "order_id", current_orders, "order_id", True),
        ("order_items_to_products", items, "product_id", products, "product_id", True),
        ("products_to_categories", products, "category_id", wh.silver_categories(), "category_id", True),
        ("inventory_to_products", wh.silver_inventory(), "product_id", products, "product_id", True),
        ("clickstream_to_products", clicks, "product_id", products, "product_id", False),
        ("clickstream_to_customers", clicks, "customer_id", current_customers, "customer_id", False),
        ("clickstream_to_orders", clicks, "order_id", current_orders, "order_id", False),
    ]


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned child rows for each of the eight relationships."""
    return mon.referential_integrity(relationships(Warehouse(spark, root)))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched child keys behind each orphan count, with their row counts."""
    return mon.orphan_rows(relationships(Warehouse(spark, root)))


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time quarantined rows of the seven bronze feeds and the silver order items."""
    wh = Warehouse(spark, root)
    sources = [(f.bronze, wh.bronze(f)) for f in FEEDS] + [("silver_order_items", wh.order_items_split())]
    now = F.current_timestamp()
    return mon.union_all(
        [
            df.agg(F.count_if(F.col(FLAG)).alias("quarantined_count")).select(
                F.lit(name).alias("source"), "quarantined_count", now.alias("checked_at")
            )
            for name, df in sources
        ]
    )


def day_counts(wh: Warehouse, run_date: dt.date) -> DataFrame:
    """Run-date counts of every bronze feed; the day's range reaches the scans."""
    return mon.union_all([mon.bronze_day_counts(f.bronze, wh.bronze(f).filter(mon.lands_on(run_date)), run_date) for f in FEEDS])


ALL_FEEDS = tuple(f.bronze for f in FEEDS)


def gate_freshness(
    spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE,
    required: Sequence[str] = ALL_FEEDS,
) -> DataFrame:
    """Each required bronze feed and whether it ingested no row on the run date."""
    return mon.gate_freshness(day_counts(Warehouse(spark, root), run_date), required)


def gate_quarantine_rate(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Each bronze feed's run-date quarantine rate and whether it exceeds one half."""
    return mon.gate_quarantine_rate(day_counts(Warehouse(spark, root), run_date))


def quality_gate(
    spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE,
    required: Sequence[str] = ALL_FEEDS,
) -> DataFrame:
    """Every failed gate check of the run date; no rows means the gate passes.

    ``gate_report`` words them, and ``cobbler.operators.monitoring.enforce_gate`` fails a
    job with all of the messages.
    """
    counts = day_counts(Warehouse(spark, root), run_date)
    return mon.gate_failures(mon.gate_freshness(counts, required), mon.gate_quarantine_rate(counts))


def gate_report(
    spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE, required: Sequence[str] = ALL_FEEDS,
) -> DataFrame:
    """The failed gate checks of the run date as the messages that a stopped run prints."""
    return mon.gate_report(quality_gate(spark, root, run_date, required), run_date, ALL_FEEDS)


def readable_rows(spark: SparkSession, parts: Sequence[tuple[Callable[[], DataFrame], tuple]], schema: str) -> DataFrame:
    """The rows of all parts, with a part's stand-in row where its table can't be read.

    A part is one row of figures about a table. All are read in one job; only if that
    fails, as with a missing table or a broken file, each is tried on its own.
    """
    try:
        rows = mon.union_all([build() for build, _ in parts]).collect()
    except UNREADABLE:
        rows = []
        for build, stand_in in parts:
            try:
                rows += build().collect()
            except UNREADABLE:
                rows.append(stand_in)
    return spark.createDataFrame(rows, schema)


def summary_rows(
    spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], run_date: dt.date
) -> DataFrame:
    """Row counts of the 19 published tables; unreadable ones give -1 in both counts."""

    def counted(name: str, layer: str, build: Callable[[], DataFrame]) -> DataFrame:
        today = F.count_if(mon.lands_on(run_date)) if layer == "bronze" else F.lit(None).cast("bigint")
        counts = build().agg(F.count(F.lit(1)).alias("total_rows"), today.alias("run_date_rows"))
        return counts.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")

    parts = []
    for name, build in tables.items():
        layer = name.split("_", 1)[0]
        parts.append((partial(counted, name, layer, build), (layer, name, -1, -1)))
    return readable_rows(spark, parts, "layer string, table_name string, total_rows bigint, run_date_rows bigint")


def run_summary(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Total rows of all bronze, silver and gold tables; run-date rows for bronze."""
    wh = Warehouse(spark, root)
    return summary_rows(spark, wh.tables, run_date)


def rate_rows(
    spark: SparkSession, pairs: Sequence[tuple[str, str, Callable[[], DataFrame]]], run_date: dt.date
) -> DataFrame:
    """Quarantined, total and rate for each flagged table; unreadable ones give NULLs."""

    def rated(name: str, scope: str, build: Callable[[], DataFrame]) -> DataFrame:
        rows = build().filter(mon.lands_on(run_date)) if scope == "run_date" else build()
        counts = rows.agg(F.count_if(F.col(FLAG)).alias("quarantined_rows"), F.count(F.lit(1)).alias("total_rows"))
        rate = F.when(F.col("total_rows") > 0, F.col("quarantined_rows").cast("double") / F.col("total_rows")).otherwise(F.lit(0.0))
        return counts.select(F.lit(name).alias("table_name"), F.lit(scope).alias("scope"), "*", rate.alias("rate"))

    parts = [(partial(rated, name, scope, build), (name, scope, None, None, None)) for name, scope, build in pairs]
    return readable_rows(spark, parts, "table_name string, scope string, quarantined_rows bigint, total_rows bigint, rate double")


def quarantine_pairs(wh: Warehouse) -> list[tuple[str, str, Callable[[], DataFrame]]]:
    pairs = [(f.quarantined, "run_date", (lambda f=f: wh.bronze(f))) for f in FEEDS]
    pairs.append(("silver_order_items_quarantined", "all", wh.order_items_split))
    return pairs


def quarantine_rates(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Run-date quarantine rates of the bronze pairs and the all-time silver item rate."""
    return rate_rows(spark, quarantine_pairs(Warehouse(spark, root)), run_date)


def report_rows(summary: DataFrame, rates: DataFrame) -> DataFrame:
    """The summary rows followed by the quarantine-rate rows, in one report shape."""
    s = summary.select(
        F.col("layer").alias("section"), "table_name", "total_rows", "run_date_rows",
        F.lit(None).cast("bigint").alias("quarantined_rows"), F.lit(None).cast("double").alias("rate"),
    )
    r = rates.select(
        F.concat(F.lit("quarantine_"), F.when(F.col("scope") == "all", "silver").otherwise("bronze")).alias(
            "section"
        ),
        "table_name", "total_rows", F.lit(None).cast("bigint").alias("run_date_rows"),
        "quarantined_rows", "rate",
    )
    return s.unionByName(r)


def run_report(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Row counts of every table and the current quarantine rates."""
    return report_rows(run_summary(spark, root, run_date), quarantine_rates(spark, root, run_date))
