"""The seven retail feeds described as data: schemas, keys, landing format and rules.

One code path serves every feed; adding a feed means adding a ``Feed`` here.
Row schemas are fixed: landed files are read with them, never inferred, so a
drifting file cannot change a table's types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cobbler.functions.rules import Rule, not_null, null_or


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, L, B = StringType(), DoubleType(), LongType(), BooleanType()

ORDER_ROW = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S), ("order_date", S),
    ("updated_at", S), ("shipping_address_id", S), ("shipping_city", S),
    ("shipping_state", S), ("shipping_country", S), ("payment_method", S),
    ("discount_code", S), ("discount_amount", D), ("total_amount", D),
)
ORDER_ITEM_ROW = _schema(
    ("order_item_id", S), ("order_id", S), ("product_id", S), ("sku", S),
    ("quantity", L), ("unit_price", D), ("line_total", D),
    ("return_requested", B), ("return_reason", S),
)
CUSTOMER_ROW = _schema(
    ("customer_id", S), ("email", S), ("first_name", S), ("last_name", S),
    ("phone", S), ("date_of_birth", S), ("gender", S), ("registration_date", S),
    ("loyalty_tier", S), ("address_line1", S), ("address_line2", S), ("city", S),
    ("state", S), ("zip_code", S), ("country", S), ("is_active", B), ("updated_at", S),
)
CATEGORY_ROW = _schema(
    ("category_id", S), ("category_name", S), ("parent_category_id", S), ("is_active", B),
)
PRODUCT_ROW = _schema(
    ("product_id", S), ("sku", S), ("product_name", S), ("brand", S), ("category_id", S),
    ("gender_target", S), ("size_uk", D), ("colour", S), ("material", S),
    ("cost_price", D), ("retail_price", D), ("is_active", B), ("launch_date", S),
)
INVENTORY_ROW = _schema(
    ("snapshot_id", S), ("snapshot_date", S), ("product_id", S), ("sku", S),
    ("warehouse_id", S), ("quantity_on_hand", L), ("quantity_reserved", L),
    ("quantity_available", L), ("reorder_point", L), ("days_of_supply", L),
)
CLICKSTREAM_ROW = _schema(
    ("event_id", S), ("session_id", S), ("customer_id", S), ("event_type", S),
    ("event_timestamp", S), ("product_id", S), ("page_url", S), ("referrer", S),
    ("device_type", S), ("search_term", S), ("order_id", S),
)

# Lineage every landed row carries: the landed file's name and its arrival time.
LINEAGE = _schema(("source_file", S), ("landed_at", TimestampType()))


#: Raw text of a landed record that could not be read whole, in bronze tables.
CORRUPT = "_corrupt_record"
#: Number of the line that a record of a raw file came from, in bronze tables.
LINE_NO = "_line_no"


def envelope(row: StructType) -> StructType:
    """Change-data-capture envelope around a row image."""
    return StructType(
        [
            StructField("op", S, True),
            StructField("ts_ms", L, True),
            StructField("before", row, True),
            StructField("after", row, True),
        ]
    )


LOYALTY_TIERS = ["bronze", "silver", "gold", "platinum"]


@dataclass(frozen=True)
class Feed:
    """One landed feed and how it enters bronze."""

    bronze: str  # bronze dataset name, e.g. bronze_orders
    landed: str  # landed table name, e.g. order_changes
    source: str  # landing folder name, e.g. orders_cdc
    fmt: str  # landing file format: json or csv
    row: StructType  # row image (CDC) or row (exports, clickstream)
    cdc: bool
    rules: tuple[Rule, ...]

    @property
    def schema(self) -> StructType:
        """Schema of a landed row without lineage."""
        return envelope(self.row) if self.cdc else self.row

    @property
    def landed_schema(self) -> StructType:
        return StructType(self.schema.fields + LINEAGE.fields)

    @property
    def valid(self) -> str:
        return f"{self.bronze}_valid"

    @property
    def quarantined(self) -> str:
        return f"{self.bronze}_quarantined"


# The 21 structural bronze rules; CDC rules look at the after image, so a delete
# (NULL after image) fails its id rules.
ORDERS = Feed(
    "bronze_orders", "order_changes", "orders_cdc", "json", ORDER_ROW, True,
    (
        not_null("valid_order_id", "after.order_id"),
        not_null("valid_customer_id", "after.customer_id"),
        null_or("valid_total_amount", "after.total_amount", lambda c: c >= 0),
    ),
)
ORDER_ITEMS = Feed(
    "bronze_order_items", "order_item_changes", "order_items_cdc", "json", ORDER_ITEM_ROW, True,
    (
        not_null("valid_order_item_id", "after.order_item_id"),
        not_null("valid_order_ref", "after.order_id"),
        not_null("valid_product_ref", "after.product_id"),
        null_or("valid_quantity", "after.quantity", lambda c: c > 0),
    ),
)
CUSTOMERS = Feed(
    "bronze_customers", "customer_changes", "customers_cdc", "json", CUSTOMER_ROW, True,
    (
        not_null("valid_customer_id", "after.customer_id"),
        not_null("valid_email", "after.email"),
        null_or("valid_loyalty_tier", "after.loyalty_tier", lambda c: c.isin(LOYALTY_TIERS)),
    ),
)
PRODUCTS = Feed(
    "bronze_products", "products", "products", "csv", PRODUCT_ROW, False,
    (
        not_null("valid_product_id", "product_id"),
        not_null("valid_sku", "sku"),
        null_or("valid_retail_price", "retail_price", lambda c: c > 0),
    ),
)
CATEGORIES = Feed(
    "bronze_categories", "categories", "categories", "csv", CATEGORY_ROW, False,
    (
        not_null("valid_category_id", "category_id"),
        not_null("valid_category_name", "category_name"),
    ),
)
CLICKSTREAM = Feed(
    "bronze_clickstream", "clickstream", "clickstream", "json", CLICKSTREAM_ROW, False,
    (
        not_null("valid_event_id", "event_id"),
        not_null("valid_event_type", "event_type"),
        not_null("valid_event_timestamp", "event_timestamp"),
    ),
)
INVENTORY = Feed(
    "bronze_inventory", "inventory_snapshots", "inventory", "csv", INVENTORY_ROW, False,
    (
        not_null("valid_snapshot_id", "snapshot_id"),
        not_null("valid_product_ref", "product_id"),
        null_or("valid_quantity_on_hand", "quantity_on_hand", lambda c: c >= 0),
    ),
)

# Report order used by every per-feed output.
FEEDS: tuple[Feed, ...] = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS, CATEGORIES, CLICKSTREAM, INVENTORY)
FEEDS_BY_BRONZE = {f.bronze: f for f in FEEDS}

# Landing audit order: the JSON sources first, then the CSV exports.
AUDIT_ORDER: tuple[Feed, ...] = (ORDERS, ORDER_ITEMS, CUSTOMERS, CLICKSTREAM, PRODUCTS, CATEGORIES, INVENTORY)
