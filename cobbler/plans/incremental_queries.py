"""Incremental maintenance of the keyed silver tables, window by window of arrival.

``cdc_incremental_merge`` keeps the order and customer histories and the current
order items; ``snapshot_incremental_upsert`` keeps the product and category
tables. Both feed the landed rows of each arrival window (``landed_at``, one day
by default) through the bronze rules into ``KeyedMerge``s, so after the last
window the tables equal the one-shot definitions in ``Warehouse``, whatever the
arrival order of changes, replays included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobbler.functions.timeparse import utc_literal
from cobbler.operators import conform, history, silver_rules
from cobbler.operators.quality import FLAG, flag, rule_metrics
from cobbler.plans.warehouse import DEFAULT_AS_OF, Warehouse
from cobbler.sources.feeds import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from cobbler.streaming.merge import DEFAULT_BUCKETS, FileLedger, KeyedMerge, KeyedTable, window_of
from cobbler.streaming.storage import BATCH, Workspace

DAY = dt.timedelta(days=1)


@dataclass(frozen=True)
class MergedFeed:
    """A landed feed, how its valid rows become changes, and the table they maintain."""

    feed: Feed
    to_changes: Callable[..., DataFrame]
    table: KeyedTable
    rules: tuple
    per_change: bool = False  # rules are counted over all changes instead of the table's rows


def _valid(feed: Feed, rows: DataFrame) -> DataFrame:
    return flag(rows, feed.rules).filter(~F.col(FLAG))


def cdc_feeds(as_of: dt.datetime = DEFAULT_AS_OF) -> list[MergedFeed]:
    return [
        MergedFeed(
            ORDERS,
            lambda v, keep=(): conform.change_feed(v, conform.ORDER_FIELDS, conform.ORDER_CASTS, keep),
            KeyedTable("silver_orders", "order_id",
                       lambda log: history.scd2_history(log, "order_id", conform.ORDER_FIELDS)),
            silver_rules.ORDER_RULES,
        ),
        MergedFeed(
            CUSTOMERS,
            lambda v, keep=(): conform.change_feed(v, conform.CUSTOMER_FIELDS, conform.CUSTOMER_CASTS, keep),
            KeyedTable("silver_customers", "customer_id",
                       lambda log: history.scd2_history(log, "customer_id", conform.CUSTOMER_FIELDS)),
            silver_rules.customer_rules(as_of),
        ),
        MergedFeed(
            ORDER_ITEMS,
            lambda v, keep=(): conform.change_feed(v, conform.ORDER_ITEM_FIELDS, conform.NO_CASTS, keep),
            KeyedTable("silver_order_items_all", "order_item_id",
                       lambda log: history.scd1_latest(log, "order_item_id", conform.ORDER_ITEM_FIELDS)),
            silver_rules.ORDER_ITEM_RULES,
        ),
    ]


def snapshot_feeds() -> list[MergedFeed]:
    return [
        MergedFeed(
            PRODUCTS,
            lambda v, keep=(): v.select(
                *conform.typed(conform.PRODUCT_FIELDS, conform.PRODUCT_CASTS), "source_file", "landed_at", *keep
            ),
            KeyedTable("silver_products", "product_id",
                       lambda log: history.snapshot_upsert(log, "product_id", conform.PRODUCT_FIELDS)),
            silver_rules.PRODUCT_RULES, True,
        ),
        MergedFeed(
            CATEGORIES,
            lambda v, keep=(): v.select(*conform.CATEGORY_FIELDS, "source_file", "landed_at", *keep),
            KeyedTable("silver_categories", "category_id",
                       lambda log: history.snapshot_upsert(log, "category_id", conform.CATEGORY_FIELDS)),
            (),
        ),
    ]


def apply_batches(
    ws: Workspace, m: MergedFeed, rows: DataFrame, pending: list[int], buckets: int = DEFAULT_BUCKETS, run_id: str = "merge",
) -> KeyedMerge:
    """Merge the pending batches of a feed into its keyed table.

    ``rows`` are the feed's bronze rows (all columns, ``is_quarantined`` not required)
    tagged with ``batch_id``; only the pending batches are read, all in one pass, and each
    is its own partition of the change log. What the run adds to the table's rule counts
    goes to the quality log: for exports over all rows entering silver, else over the table.
    """
    changes = m.to_changes(_valid(m.feed, rows), (BATCH,))
    merge = KeyedMerge(ws, m.table, changes.drop(BATCH).schema, buckets)
    if not pending:
        merge.create()
        return merge
    merge.apply(changes.filter(F.col(BATCH).isin(pending)), pending)
    merge.create()
    if m.rules:
        counted = merge.changes() if m.per_change else merge.current()
        ws.log_rule_totals(rule_metrics(counted, m.rules, m.table.name), m.table.name, max(pending), run_id)
    return merge


def maintain(
    spark: SparkSession, root: str, ws: Workspace, flow: str, merged: list[MergedFeed],
    window: dt.timedelta = DAY, buckets: int = DEFAULT_BUCKETS, until: dt.datetime | None = None,
    reprocess: tuple[int, ...] = (),
) -> dict[str, KeyedMerge]:
    """Apply every arrival window that holds new rows (and any in ``reprocess``) to the keyed tables.

    A window is a batch, and one with late rows is applied again as a whole, which replaces
    its changes. Each table has a ledger of its own, committed after its merge. ``until``
    leaves out rows that landed at or after it.
    """
    wh = Warehouse(spark, root)
    merges = {}
    for m in merged:
        rows = wh.landed_rows(m.feed)
        if until is not None:
            rows = rows.filter(F.col("landed_at") < utc_literal(until))
        ledger = FileLedger(ws, f"{flow}_{m.table.name}")
        windows = ledger.take(rows).select(window_of(window)).distinct().collect()  # bounded by the time span, not by the rows
        pending = sorted({r[0] for r in windows} | set(reprocess))
        merges[m.table.name] = apply_batches(ws, m, rows.withColumn(BATCH, window_of(window)), pending, buckets, flow)
        if windows:
            ledger.commit()
    return merges


def cdc_incremental_merge(
    spark: SparkSession, root: str, window: dt.timedelta = DAY, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Maintain the order and customer histories and current items window by window;
    return the final order history."""
    ws = Workspace(spark, label="cdc-merge")
    merges = maintain(spark, root, ws, "cdc_merge", cdc_feeds(), window, buckets)
    return merges["silver_orders"].current()


def snapshot_incremental_upsert(
    spark: SparkSession, root: str, window: dt.timedelta = DAY, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Maintain the product and category tables window by window; return the products."""
    ws = Workspace(spark, label="snapshot-upsert")
    merges = maintain(spark, root, ws, "snapshot_upsert", snapshot_feeds(), window, buckets)
    return merges["silver_products"].current()
