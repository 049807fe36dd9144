"""DuckDB statements of what the queries return, used to test the Spark plans.

Every statement reads the landed tables registered as views under their own
names (order_changes, products, flow_events, ...) and spells the rules out
independently of the Spark code: flags as plain predicates, histories with
``row_number``/``last_value`` windows, orphans with ``NOT EXISTS``.

All statements share one ``WITH`` prelude of layer definitions; DuckDB only
evaluates the CTEs a statement uses.
"""

from __future__ import annotations

from cobbler.operators.conform import (
    CATEGORY_FIELDS,
    CLICKSTREAM_FIELDS,
    CUSTOMER_FIELDS,
    INVENTORY_FIELDS,
    ORDER_FIELDS,
    ORDER_ITEM_FIELDS,
    PRODUCT_FIELDS,
)

# Shape of an accepted timestamp string: day, optional clock, optional zone.
TS_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def ts(expr: str) -> str:
    """SQL that parses an ISO-like string to a UTC timestamp, NULL otherwise."""
    p = TS_PATTERN
    return (
        f"CASE WHEN regexp_matches({expr}, '{p}') THEN timezone('UTC', try_cast("
        f"regexp_extract({expr}, '{p}', 1) || 'T' || "
        f"coalesce(nullif(regexp_extract({expr}, '{p}', 2), ''), '00:00:00') || "
        f"coalesce(nullif(regexp_extract({expr}, '{p}', 3), ''), 'Z') AS TIMESTAMPTZ)) END"
    )


def dt(expr: str) -> str:
    """SQL that parses a 'YYYY-MM-DD' string to a date, NULL otherwise."""
    return f"CASE WHEN regexp_matches({expr}, '{DATE_PATTERN}') THEN try_cast({expr} AS DATE) END"


def desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def ok(pred: str) -> str:
    """A rule passes only when TRUE."""
    return f"coalesce(({pred}), false)"


ORDER_CASTS = {"order_date": ts, "updated_at": ts}
CUSTOMER_CASTS = {"date_of_birth": dt, "registration_date": ts, "updated_at": ts}


def typed_after(fields, casts) -> str:
    return ", ".join(
        f"{casts[f](chr(34) + 'after' + chr(34) + '.' + f)} AS {f}" if f in casts else f'"after".{f} AS {f}'
        for f in fields
    )


def fill_forward(key: str, fields) -> str:
    win = f"OVER (PARTITION BY {key} ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    cols = [key] + [f"last_value({f} IGNORE NULLS) {win} AS {f}" for f in fields if f != key]
    return ", ".join(cols) + f", ts_ms, ts_ms AS __START_AT, lead(ts_ms) OVER (PARTITION BY {key} ORDER BY ts_ms) AS __END_AT"


def dedupe(key: str, fields) -> str:
    rest = [f for f in fields if f != key] + ["op"]
    return f"row_number() OVER (PARTITION BY {key}, ts_ms ORDER BY {desc(rest)})"


ORDER_LIST = ", ".join(ORDER_FIELDS)
CUSTOMER_LIST = ", ".join(CUSTOMER_FIELDS)
ITEM_LIST = ", ".join(ORDER_ITEM_FIELDS)
PRODUCT_LIST = ", ".join(PRODUCT_FIELDS)
INVENTORY_LIST = ", ".join(INVENTORY_FIELDS)
CLICK_LIST = ", ".join(CLICKSTREAM_FIELDS)
CATEGORY_LIST = ", ".join(CATEGORY_FIELDS)

PRELUDE = f"""
WITH
b_orders AS (
  SELECT *, NOT ({ok('"after".order_id IS NOT NULL')} AND {ok('"after".customer_id IS NOT NULL')}
    AND {ok('"after".total_amount IS NULL OR "after".total_amount >= 0')}) AS is_quarantined
  FROM order_changes),
b_order_items AS (
  SELECT *, NOT ({ok('"after".order_item_id IS NOT NULL')} AND {ok('"after".order_id IS NOT NULL')}
    AND {ok('"after".product_id IS NOT NULL')} AND {ok('"after".quantity IS NULL OR "after".quantity > 0')})
    AS is_quarantined
  FROM order_item_changes),
b_customers AS (
  SELECT *, NOT ({ok('"after".customer_id IS NOT NULL')} AND {ok('"after".email IS NOT NULL')}
    AND {ok('''"after".loyalty_tier IS NULL OR "after".loyalty_tier IN ('bronze', 'silver', 'gold', 'platinum')''')})
    AS is_quarantined
  FROM customer_changes),
b_products AS (
  SELECT *, NOT ({ok('product_id IS NOT NULL')} AND {ok('sku IS NOT NULL')}
    AND {ok('retail_price IS NULL OR retail_price > 0')}) AS is_quarantined
  FROM products),
b_categories AS (
  SELECT *, NOT ({ok('category_id IS NOT NULL')} AND {ok('category_name IS NOT NULL')}) AS is_quarantined
  FROM categories),
b_clickstream AS (
  SELECT *, NOT ({ok('event_id IS NOT NULL')} AND {ok('event_type IS NOT NULL')}
    AND {ok('event_timestamp IS NOT NULL')}) AS is_quarantined
  FROM clickstream),
b_inventory AS (
  SELECT *, NOT ({ok('snapshot_id IS NOT NULL')} AND {ok('product_id IS NOT NULL')}
    AND {ok('quantity_on_hand IS NULL OR quantity_on_hand >= 0')}) AS is_quarantined
  FROM inventory_snapshots),
orders_feed AS (
  SELECT {typed_after(ORDER_FIELDS, ORDER_CASTS)}, op, ts_ms
  FROM b_orders WHERE NOT is_quarantined AND "after" IS NOT NULL),
customers_feed AS (
  SELECT {typed_after(CUSTOMER_FIELDS, CUSTOMER_CASTS)}, op, ts_ms
  FROM b_customers WHERE NOT is_quarantined AND "after" IS NOT NULL),
items_feed AS (
  SELECT {typed_after(ORDER_ITEM_FIELDS, {})}, op, ts_ms
  FROM b_order_items WHERE NOT is_quarantined AND "after" IS NOT NULL),
orders_kept AS (
  SELECT * FROM (SELECT *, {dedupe('order_id', ORDER_FIELDS)} AS _rn FROM orders_feed) WHERE _rn = 1),
silver_orders AS (SELECT {fill_forward('order_id', ORDER_FIELDS)} FROM orders_kept),
current_orders AS (SELECT * FROM silver_orders WHERE __END_AT IS NULL),
customers_kept AS (
  SELECT * FROM (SELECT *, {dedupe('customer_id', CUSTOMER_FIELDS)} AS _rn FROM customers_feed) WHERE _rn = 1),
silver_customers AS (SELECT {fill_forward('customer_id', CUSTOMER_FIELDS)} FROM customers_kept),
current_customers AS (SELECT * FROM silver_customers WHERE __END_AT IS NULL),
items_current AS (
  SELECT {ITEM_LIST}, ts_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ts_ms DESC NULLS LAST,
      {desc([f for f in ORDER_ITEM_FIELDS if f != 'order_item_id'] + ['op'])}) AS _rn
    FROM items_feed) WHERE _rn = 1),
items_split AS (
  SELECT *, NOT {ok('abs(line_total - quantity * unit_price) < 0.01')} AS is_quarantined FROM items_current),
clean_items AS (SELECT {ITEM_LIST}, ts_ms FROM items_split WHERE NOT is_quarantined),
products_in AS (
  SELECT {', '.join(f if f != 'launch_date' else dt('launch_date') + ' AS launch_date' for f in PRODUCT_FIELDS)},
    source_file, landed_at
  FROM b_products WHERE NOT is_quarantined),
silver_products AS (
  SELECT {PRODUCT_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, source_file DESC,
      {desc([f for f in PRODUCT_FIELDS if f != 'product_id'])}) AS _rn FROM products_in) WHERE _rn = 1),
silver_categories AS (
  SELECT {CATEGORY_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY landed_at DESC, source_file DESC,
      {desc([f for f in CATEGORY_FIELDS if f != 'category_id'])}) AS _rn
    FROM b_categories WHERE NOT is_quarantined) WHERE _rn = 1),
silver_clickstream AS (
  SELECT {', '.join(f if f != 'event_timestamp' else ts('event_timestamp') + ' AS event_timestamp' for f in CLICKSTREAM_FIELDS)}
  FROM b_clickstream WHERE NOT is_quarantined),
silver_inventory AS (
  SELECT {', '.join(f if f != 'snapshot_date' else dt('snapshot_date') + ' AS snapshot_date' for f in INVENTORY_FIELDS)}
  FROM b_inventory WHERE NOT is_quarantined),
items_with_order AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.line_total, o.customer_id, o.order_status,
    o.order_date, o.shipping_state, o.discount_amount, o.total_amount
  FROM clean_items i JOIN current_orders o ON i.order_id = o.order_id),
subtotals AS (
  SELECT order_id, sum(line_total) AS order_subtotal FROM clean_items
  WHERE order_id IS NOT NULL GROUP BY order_id),
allocation AS (
  SELECT w.*, s.order_subtotal,
    CASE WHEN s.order_subtotal > 0 AND w.discount_amount IS NOT NULL
      THEN w.line_total / s.order_subtotal * w.discount_amount ELSE 0.0 END AS allocated_discount
  FROM items_with_order w JOIN subtotals s ON w.order_id = s.order_id),
category_lookup AS (
  SELECT a.order_item_id, a.product_id, p.category_id, c.category_name
  FROM items_with_order a JOIN silver_products p ON a.product_id = p.product_id
  JOIN silver_categories c ON p.category_id = c.category_id),
latest_snapshot AS (
  SELECT {INVENTORY_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date DESC NULLS LAST,
      {desc(INVENTORY_FIELDS)}) AS _rn FROM silver_inventory) WHERE _rn = 1),
current_stock AS (
  SELECT product_id, CAST(sum(quantity_available) AS BIGINT) AS current_stock
  FROM latest_snapshot GROUP BY product_id),
product_sales AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, sum(line_total) AS revenue
  FROM clean_items GROUP BY product_id),
session_outcomes AS (
  SELECT session_id, referrer, CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS converted
  FROM silver_clickstream GROUP BY session_id, referrer),
g_daily_revenue AS (
  SELECT CAST(a.order_date AS DATE) AS revenue_date, l.category_name, a.shipping_state AS region,
    sum(a.line_total) AS gross_revenue, sum(a.allocated_discount) AS total_discount,
    sum(a.line_total) - sum(a.allocated_discount) AS net_revenue
  FROM allocation a JOIN category_lookup l ON a.order_item_id = l.order_item_id
  GROUP BY 1, 2, 3),
g_customer_360 AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.loyalty_tier, o.lifetime_value, o.order_count,
    o.last_order_date, CAST(date_diff('day', CAST(o.last_order_date AS DATE), DATE '2027-01-01') AS INTEGER)
      AS days_since_last_order
  FROM current_customers c LEFT JOIN (
    SELECT customer_id, sum(total_amount) AS lifetime_value, CAST(count(*) AS BIGINT) AS order_count,
      max(order_date) AS last_order_date
    FROM current_orders GROUP BY customer_id) o ON c.customer_id = o.customer_id),
g_product_performance AS (
  SELECT p.product_id, p.product_name, p.brand, s.units_sold, s.revenue,
    CAST(coalesce(k.current_stock, 0) AS BIGINT) AS current_stock, coalesce(k.current_stock, 0) < 20 AS stockout_risk
  FROM silver_products p LEFT JOIN product_sales s ON p.product_id = s.product_id
  LEFT JOIN current_stock k ON p.product_id = k.product_id),
g_funnel_analysis AS (
  SELECT referrer, CAST(count(session_id) AS BIGINT) AS total_sessions,
    CAST(sum(converted) AS BIGINT) AS converted_sessions,
    CASE WHEN count(session_id) > 0 THEN CAST(sum(converted) AS DOUBLE) / count(session_id) END AS conversion_rate
  FROM session_outcomes GROUP BY referrer),
g_fulfillment_health AS (
  SELECT CAST(order_date AS DATE) AS order_date, shipping_state AS region, CAST(count(*) AS BIGINT) AS delivered_orders,
    CAST(count(*) FILTER (WHERE date_diff('day', CAST(order_date AS DATE), CAST(updated_at AS DATE)) <= 5) AS BIGINT)
      AS within_sla_orders,
    CAST(count(*) FILTER (WHERE date_diff('day', CAST(order_date AS DATE), CAST(updated_at AS DATE)) <= 5) AS DOUBLE)
      / count(*) AS sla_compliance_rate
  FROM current_orders WHERE order_status = 'delivered' GROUP BY 1, 2),
flow_rules AS (
  SELECT id AS event_id, origin.pipeline_name AS pipeline_name, origin.flow_name AS table_name, "timestamp",
    unnest(from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
      '[{{"name": "VARCHAR", "dataset": "VARCHAR", "passed_records": "BIGINT", "failed_records": "BIGINT"}}]'),
      recursive := true)
  FROM flow_events WHERE event_type = 'flow_progress'),
rules_history AS (
  SELECT pipeline_name, table_name, "timestamp", name AS rule_name, dataset, passed_records, failed_records,
    CASE WHEN passed_records + failed_records <> 0
      THEN ((failed_records * 20000 + (passed_records + failed_records)) // (2 * (passed_records + failed_records)))
        / 100.0 END AS failure_rate_pct
  FROM flow_rules),
day_counts AS (
  SELECT feed, ord, CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE on_day) AS BIGINT) AS run_date_rows,
    CAST(count(*) FILTER (WHERE on_day AND is_quarantined) AS BIGINT) AS run_date_quarantined
  FROM (
    SELECT 'bronze_orders' AS feed, 1 AS ord, is_quarantined, CAST(timezone('UTC', landed_at) AS DATE) = DATE '2026-07-01' AS on_day FROM b_orders
    UNION ALL SELECT 'bronze_order_items', 2, is_quarantined, CAST(timezone('UTC', landed_at) AS DATE) = DATE '2026-07-01' FROM b_order_items
    UNION ALL SELECT 'bronze_customers', 3, is_quarantined, CAST(timezone('UTC', landed_at) AS DATE) = DATE '2026-07-01' FROM b_customers
    UNION ALL SELECT 'bronze_products', 4, is_quarantined, CAST(timezone('UTC', landed_at) AS DATE) = DATE '2026-07-01' FROM b_products
    UNION ALL SELECT 'bronze_categories', 5, is_quarantined, CAST(timezone('UTC', landed_at) AS DATE) = DATE '2026-07-01' FROM b_categories
    UNION ALL SELECT 'bronze_clickstream', 6, is_quarantined, CAST(timezone('UTC', landed_at) AS DATE) = DATE '2026-07-01' FROM b_clickstream
    UNION ALL SELECT 'bronze_inventory', 7, is_quarantined, CAST(timezone('UTC', landed_at) AS DATE) = DATE '2026-07-01' FROM b_inventory
  ) GROUP BY feed, ord)
"""


def _q(body: str) -> str:
    return PRELUDE + body


def _bronze(table: str) -> str:
    return _q(f"SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at) FROM {table}")


def _rule_counts(dataset: str | None, source: str, rules: list[tuple[str, str]]) -> str:
    lead = f"'{dataset}' AS dataset, " if dataset else ""
    parts = [
        f"SELECT {lead}'{name}' AS rule_name, CAST(count(*) FILTER (WHERE {ok(pred)}) AS BIGINT) AS passed_records, "
        f"CAST(count(*) FILTER (WHERE NOT {ok(pred)}) AS BIGINT) AS failed_records FROM {source}"
        for name, pred in rules
    ]
    return "\nUNION ALL ".join(parts)


BRONZE_RULES = [
    ("bronze_orders", "b_orders", [
        ("valid_order_id", '"after".order_id IS NOT NULL'),
        ("valid_customer_id", '"after".customer_id IS NOT NULL'),
        ("valid_total_amount", '"after".total_amount IS NULL OR "after".total_amount >= 0')]),
    ("bronze_order_items", "b_order_items", [
        ("valid_order_item_id", '"after".order_item_id IS NOT NULL'),
        ("valid_order_ref", '"after".order_id IS NOT NULL'),
        ("valid_product_ref", '"after".product_id IS NOT NULL'),
        ("valid_quantity", '"after".quantity IS NULL OR "after".quantity > 0')]),
    ("bronze_customers", "b_customers", [
        ("valid_customer_id", '"after".customer_id IS NOT NULL'),
        ("valid_email", '"after".email IS NOT NULL'),
        ("valid_loyalty_tier",
         """"after".loyalty_tier IS NULL OR "after".loyalty_tier IN ('bronze', 'silver', 'gold', 'platinum')""")]),
    ("bronze_products", "b_products", [
        ("valid_product_id", "product_id IS NOT NULL"), ("valid_sku", "sku IS NOT NULL"),
        ("valid_retail_price", "retail_price IS NULL OR retail_price > 0")]),
    ("bronze_categories", "b_categories", [
        ("valid_category_id", "category_id IS NOT NULL"), ("valid_category_name", "category_name IS NOT NULL")]),
    ("bronze_clickstream", "b_clickstream", [
        ("valid_event_id", "event_id IS NOT NULL"), ("valid_event_type", "event_type IS NOT NULL"),
        ("valid_event_timestamp", "event_timestamp IS NOT NULL")]),
    ("bronze_inventory", "b_inventory", [
        ("valid_snapshot_id", "snapshot_id IS NOT NULL"), ("valid_product_ref", "product_id IS NOT NULL"),
        ("valid_quantity_on_hand", "quantity_on_hand IS NULL OR quantity_on_hand >= 0")]),
]

BRONZE_RULE_METRICS = _q("\nUNION ALL ".join(_rule_counts(d, s, r) for d, s, r in BRONZE_RULES))

LANDING_AUDIT = """
SELECT 'orders_cdc' AS source, 'json' AS format, CAST(count(*) AS BIGINT) AS row_count FROM order_changes
UNION ALL SELECT 'order_items_cdc', 'json', count(*) FROM order_item_changes
UNION ALL SELECT 'customers_cdc', 'json', count(*) FROM customer_changes
UNION ALL SELECT 'clickstream', 'json', count(*) FROM clickstream
UNION ALL SELECT 'products', 'csv', count(*) FROM products
UNION ALL SELECT 'categories', 'csv', count(*) FROM categories
UNION ALL SELECT 'inventory', 'csv', count(*) FROM inventory_snapshots
"""

_FEED_TABLES = [
    ("bronze_orders", "b_orders"), ("bronze_order_items", "b_order_items"), ("bronze_customers", "b_customers"),
    ("bronze_products", "b_products"), ("bronze_categories", "b_categories"),
    ("bronze_clickstream", "b_clickstream"), ("bronze_inventory", "b_inventory"),
]

ROW_CONSERVATION = _q("\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST(count(*) AS BIGINT) AS landed_rows, "
    f"CAST(count(*) FILTER (WHERE NOT is_quarantined) AS BIGINT) AS valid_rows, "
    f"CAST(count(*) FILTER (WHERE is_quarantined) AS BIGINT) AS quarantined_rows, "
    f"count(*) = count(*) FILTER (WHERE NOT is_quarantined) + count(*) FILTER (WHERE is_quarantined) AS conserved "
    f"FROM {table}"
    for feed, table in _FEED_TABLES
))

INGESTION_RUN = _q("\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST(count(*) AS BIGINT) AS landed_rows, "
    f"CAST(count(*) FILTER (WHERE NOT is_quarantined) AS BIGINT) AS valid_rows, "
    f"CAST(count(*) FILTER (WHERE is_quarantined) AS BIGINT) AS quarantined_rows FROM {table}"
    for feed, table in _FEED_TABLES
))

ORDERS_CHANGE_FEED = _q("SELECT * FROM orders_feed")
CUSTOMERS_CHANGE_FEED = _q("SELECT * FROM customers_feed")
ORDER_ITEMS_CHANGE_FEED = _q("SELECT * FROM items_feed")
SCD2_ORDERS = _q("SELECT * FROM silver_orders")
SCD2_CUSTOMERS = _q("SELECT * FROM silver_customers")
SCD1_ORDER_ITEMS = _q("SELECT * FROM items_current")
LINE_TOTAL_QUARANTINE = _q("SELECT * FROM items_split")
CURRENT_ORDER_STATE = _q("SELECT * FROM current_orders")
SNAPSHOT_UPSERT_PRODUCTS = _q("SELECT * FROM silver_products")
SNAPSHOT_UPSERT_CATEGORIES = _q("SELECT * FROM silver_categories")
SILVER_CLICKSTREAM = _q("SELECT * FROM silver_clickstream")
SILVER_INVENTORY = _q("SELECT * FROM silver_inventory")


def _cast_check(table: str, column: str, source: str, src_expr: str, parser) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count({src_expr}) AS BIGINT) AS checked_rows, "
        f"CAST(count(*) FILTER (WHERE {src_expr} IS NOT NULL AND ({parser(src_expr)}) IS NULL) AS BIGINT) AS failed_casts "
        f"FROM {source}"
    )


CONFORM_TYPES_REPORT = _q("\nUNION ALL ".join([
    _cast_check("silver_orders", "order_date", "(SELECT * FROM b_orders WHERE NOT is_quarantined AND \"after\" IS NOT NULL)", '"after".order_date', ts),
    _cast_check("silver_orders", "updated_at", "(SELECT * FROM b_orders WHERE NOT is_quarantined AND \"after\" IS NOT NULL)", '"after".updated_at', ts),
    _cast_check("silver_customers", "date_of_birth", "(SELECT * FROM b_customers WHERE NOT is_quarantined AND \"after\" IS NOT NULL)", '"after".date_of_birth', dt),
    _cast_check("silver_customers", "registration_date", "(SELECT * FROM b_customers WHERE NOT is_quarantined AND \"after\" IS NOT NULL)", '"after".registration_date', ts),
    _cast_check("silver_customers", "updated_at", "(SELECT * FROM b_customers WHERE NOT is_quarantined AND \"after\" IS NOT NULL)", '"after".updated_at', ts),
    _cast_check("silver_products", "launch_date", "(SELECT * FROM b_products WHERE NOT is_quarantined)", "launch_date", dt),
    _cast_check("silver_clickstream", "event_timestamp", "(SELECT * FROM b_clickstream WHERE NOT is_quarantined)", "event_timestamp", ts),
    _cast_check("silver_inventory", "snapshot_date", "(SELECT * FROM b_inventory WHERE NOT is_quarantined)", "snapshot_date", dt),
]))


def _key_check(name: str, table: str, key: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS null_keys, "
        f"CAST((SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} "
        f"HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys FROM {table}"
    )


SCHEMA_CONTRACT_CHECK = _q("\nUNION ALL ".join([
    _key_check("silver_order_items", "clean_items", "order_item_id"),
    _key_check("silver_products", "silver_products", "product_id"),
    _key_check("silver_categories", "silver_categories", "category_id"),
]))

RULES_SILVER_ORDERS = _q(_rule_counts(None, "silver_orders", [
    ("valid_order_status", "order_status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned')"),
    ("discount_consistency", "(discount_code IS NULL AND discount_amount IS NULL) OR "
                             "(discount_code IS NOT NULL AND discount_amount IS NOT NULL AND discount_amount > 0)"),
]))
RULES_SILVER_CUSTOMERS = _q(_rule_counts(None, "silver_customers", [
    ("valid_loyalty_tier", "loyalty_tier IN ('bronze', 'silver', 'gold', 'platinum')"),
    ("registration_not_future", "registration_date <= TIMESTAMP '2027-01-01 00:00:00'"),
    ("customer_min_age", "date_of_birth + INTERVAL 216 MONTH <= TIMESTAMP '2027-01-01 00:00:00'"),
]))
RULES_SILVER_ORDER_ITEMS = _q(_rule_counts(None, "items_current", [
    ("return_has_reason", "NOT (return_requested AND return_reason IS NULL)"),
    ("line_total_matches", "abs(line_total - quantity * unit_price) < 0.01"),
]))
RULES_SILVER_PRODUCTS = _q(_rule_counts(None, "products_in", [("retail_above_cost", "retail_price > cost_price")]))
RULES_SILVER_CLICKSTREAM = _q(_rule_counts(None, "silver_clickstream", [
    ("purchase_has_order", "NOT (event_type = 'purchase' AND order_id IS NULL)"),
    ("product_event_has_product", "NOT (event_type IN ('product_view', 'add_to_cart') AND product_id IS NULL)"),
]))
RULES_SILVER_INVENTORY = _q(_rule_counts(None, "silver_inventory", [
    ("available_matches", "quantity_available = quantity_on_hand - quantity_reserved"),
    ("reserved_not_exceeding", "quantity_reserved <= quantity_on_hand"),
]))

ITEMS_WITH_CURRENT_ORDER = _q("SELECT * FROM items_with_order")
ORDER_SUBTOTALS = _q(
    "SELECT i.order_item_id, i.order_id, i.line_total, s.order_subtotal "
    "FROM clean_items i JOIN subtotals s ON i.order_id = s.order_id"
)
DISCOUNT_ALLOCATION = _q(
    "SELECT order_item_id, order_id, product_id, line_total, order_subtotal, allocated_discount FROM allocation"
)
ITEM_CATEGORY_LOOKUP = _q("SELECT * FROM category_lookup")
DAILY_REVENUE = _q("SELECT * FROM g_daily_revenue")
CUSTOMER_360 = _q("SELECT * FROM g_customer_360")
FULFILLMENT_HEALTH = _q("SELECT * FROM g_fulfillment_health")
PRODUCT_SALES = _q("SELECT * FROM product_sales")
LATEST_SNAPSHOT = _q("SELECT * FROM latest_snapshot")
CURRENT_STOCK = _q("SELECT * FROM current_stock")
PRODUCT_PERFORMANCE = _q("SELECT * FROM g_product_performance")
SESSION_OUTCOMES = _q("SELECT * FROM session_outcomes")
FUNNEL_ANALYSIS = _q("SELECT * FROM g_funnel_analysis")

EXPECTATIONS_HISTORY = _q(
    "SELECT pipeline_name, table_name, timezone('UTC', \"timestamp\") AS \"timestamp\", rule_name, dataset, passed_records, failed_records, "
    "failure_rate_pct FROM rules_history"
)
EXPECTATION_TREND = _q(
    "SELECT rule_name, date_trunc('day', timezone('UTC', \"timestamp\")) AS day, failure_rate_pct FROM rules_history"
)
EXPECTATION_ALERTS = _q("""
SELECT event_id, pipeline_name, rule_name, dataset, failed_records, total_records, failure_rate_pct,
  printf('[%s] Expectation ''%s'' on ''%s'' is failing %.1f%% of rows (%d of %d) — above the 25.0%% threshold.',
    pipeline_name, rule_name, dataset, failure_rate_pct, failed_records, total_records) AS message
FROM (
  SELECT event_id, pipeline_name, name AS rule_name, dataset, coalesce(failed_records, 0) AS failed_records,
    coalesce(passed_records, 0) + coalesce(failed_records, 0) AS total_records,
    coalesce(failed_records, 0) / (coalesce(passed_records, 0) + coalesce(failed_records, 0)) * 100
      AS failure_rate_pct
  FROM flow_rules WHERE coalesce(passed_records, 0) + coalesce(failed_records, 0) <> 0)
WHERE failure_rate_pct > 25
""")

_RELATIONSHIPS = [
    ("orders_to_customers", "silver_orders", "customer_id", "current_customers", "customer_id", True),
    ("order_items_to_orders", "clean_items", "order_id", "current_orders", "order_id", True),
    ("order_items_to_products", "clean_items", "product_id", "silver_products", "product_id", True),
    ("products_to_categories", "silver_products", "category_id", "silver_categories", "category_id", True),
    ("inventory_to_products", "silver_inventory", "product_id", "silver_products", "product_id", True),
    ("clickstream_to_products", "silver_clickstream", "product_id", "silver_products", "product_id", False),
    ("clickstream_to_customers", "silver_clickstream", "customer_id", "current_customers", "customer_id", False),
    ("clickstream_to_orders", "silver_clickstream", "order_id", "current_orders", "order_id", False),
]

ORPHAN_ROWS = _q("\nUNION ALL ".join(
    f"SELECT '{name}' AS relationship, c.{ck} AS child_key, CAST(count(*) AS BIGINT) AS orphan_rows "
    f"FROM {child} c WHERE {'' if nulls else f'c.{ck} IS NOT NULL AND '}"
    f"NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{ck}) GROUP BY c.{ck}"
    for name, child, ck, parent, pk, nulls in _RELATIONSHIPS
))

GATE_FRESHNESS = _q(
    "SELECT feed, run_date_rows AS rows_on_run_date, run_date_rows = 0 AS failed FROM day_counts ORDER BY ord"
)
GATE_QUARANTINE_RATE = _q("""
SELECT feed, run_date_quarantined AS quarantined_rows, run_date_rows AS total_rows,
  CASE WHEN run_date_rows > 0 THEN CAST(run_date_quarantined AS DOUBLE) / run_date_rows END AS rate,
  run_date_rows > 0 AND CAST(run_date_quarantined AS DOUBLE) / run_date_rows > 0.5 AS failed
FROM day_counts ORDER BY ord
""")
_QUALITY_GATE_BODY = """
SELECT 'freshness' AS "check", feed, CAST(0 AS BIGINT) AS quarantined_rows, CAST(0 AS BIGINT) AS total_rows
FROM day_counts WHERE run_date_rows = 0
UNION ALL
SELECT 'quarantine_rate', feed, run_date_quarantined, run_date_rows FROM day_counts
WHERE run_date_rows > 0 AND CAST(run_date_quarantined AS DOUBLE) / run_date_rows > 0.5
"""
QUALITY_GATE = _q(_QUALITY_GATE_BODY)

# A gated day: ingestion succeeds; transform and report run only when the gate finds no failure.
DAILY_GATED_RUN = _q(f"""
SELECT stage, CASE
  WHEN stage = 'ingest' THEN 'succeeded'
  WHEN stage = 'gate' THEN CASE WHEN failures > 0 THEN 'failed' ELSE 'succeeded' END
  ELSE CASE WHEN failures > 0 THEN 'skipped' ELSE 'succeeded' END END AS status
FROM (VALUES ('ingest'), ('gate'), ('transform'), ('report')) AS s(stage),
  (SELECT count(*) AS failures FROM ({_QUALITY_GATE_BODY}))
""")


_SUMMARY_TABLES = [
    ("silver", "silver_orders", "silver_orders"), ("silver", "silver_customers", "silver_customers"),
    ("silver", "silver_order_items", "clean_items"), ("silver", "silver_products", "silver_products"),
    ("silver", "silver_categories", "silver_categories"), ("silver", "silver_clickstream", "silver_clickstream"),
    ("silver", "silver_inventory", "silver_inventory"), ("gold", "gold_daily_revenue", "g_daily_revenue"),
    ("gold", "gold_customer_360", "g_customer_360"), ("gold", "gold_product_performance", "g_product_performance"),
    ("gold", "gold_funnel_analysis", "g_funnel_analysis"), ("gold", "gold_fulfillment_health", "g_fulfillment_health"),
]

_RUN_SUMMARY_BODY = (
    "SELECT 'bronze' AS layer, feed AS table_name, total_rows, run_date_rows FROM day_counts\nUNION ALL "
    + "\nUNION ALL ".join(
        f"SELECT '{layer}', '{name}', CAST(count(*) AS BIGINT), CAST(NULL AS BIGINT) FROM {cte}"
        for layer, name, cte in _SUMMARY_TABLES
    )
)
RUN_SUMMARY = _q(_RUN_SUMMARY_BODY)

_QUARANTINE_RATES_BODY = """
SELECT feed || '_quarantined' AS table_name, 'run_date' AS scope, run_date_quarantined AS quarantined_rows,
  run_date_rows AS total_rows,
  CASE WHEN run_date_rows > 0 THEN CAST(run_date_quarantined AS DOUBLE) / run_date_rows ELSE 0.0 END AS rate
FROM day_counts
UNION ALL
SELECT 'silver_order_items_quarantined', 'all', CAST(count(*) FILTER (WHERE is_quarantined) AS BIGINT),
  CAST(count(*) AS BIGINT),
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE is_quarantined) AS DOUBLE) / count(*) ELSE 0.0 END
FROM items_split
"""
QUARANTINE_RATES = _q(_QUARANTINE_RATES_BODY)

# The report: summary rows, then rate rows (bronze on the run date, silver over all time).
RUN_REPORT = _q(f"""
SELECT layer AS section, table_name, total_rows, run_date_rows,
  CAST(NULL AS BIGINT) AS quarantined_rows, CAST(NULL AS DOUBLE) AS rate
FROM ({_RUN_SUMMARY_BODY})
UNION ALL
SELECT CASE WHEN scope = 'all' THEN 'quarantine_silver' ELSE 'quarantine_bronze' END, table_name,
  total_rows, CAST(NULL AS BIGINT), quarantined_rows, rate
FROM ({_QUARANTINE_RATES_BODY})
""")

_PUBLISHED = [
    ("silver_orders", "silver_orders"), ("silver_customers", "silver_customers"),
    ("silver_order_items", "clean_items"),
    ("silver_order_items_quarantined", "(SELECT * FROM items_split WHERE is_quarantined)"),
    ("silver_products", "silver_products"), ("silver_categories", "silver_categories"),
    ("silver_clickstream", "silver_clickstream"), ("silver_inventory", "silver_inventory"),
    ("gold_daily_revenue", "g_daily_revenue"), ("gold_customer_360", "g_customer_360"),
    ("gold_product_performance", "g_product_performance"), ("gold_funnel_analysis", "g_funnel_analysis"),
    ("gold_fulfillment_health", "g_fulfillment_health"),
]

# A transformation publishes exactly the rows of the one-shot queries.
TRANSFORMATION_RUN = _q("\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {source} AS t"
    for name, source in _PUBLISHED
))


GATE_REPORT = _q(f"""
SELECT CAST(row_number() OVER (ORDER BY g."check", d.ord) AS INTEGER) AS position, g."check", g.feed, g.quarantined_rows, g.total_rows,
  CASE WHEN g."check" = 'freshness'
    THEN g.feed || ' has zero rows for run_date=2026-07-01 — ingestion may have failed silently.'
    ELSE g.feed || '_quarantined quarantine rate for run_date=2026-07-01 is '
      || CAST(CAST(round_even(g.quarantined_rows * 100.0 / g.total_rows, 0) AS BIGINT) AS VARCHAR) || '% (threshold 50%) — '
      || g.quarantined_rows || ' of ' || g.total_rows || ' rows.' END AS message
FROM ({_QUALITY_GATE_BODY}) g JOIN (VALUES {", ".join(f"('{f}', {k})" for k, (f, _) in enumerate(_FEED_TABLES))}) AS d(feed, ord) ON g.feed = d.feed
""")

# The version of the customer that was valid at the order's date; a tier is joined only where there is one.
TIER_REVENUE = _q("""
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, c.loyalty_tier,
  CAST(count(*) AS BIGINT) AS order_count, sum(o.total_amount) AS order_value
FROM current_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
  AND c.__START_AT <= epoch_ms(o.order_date) AND (c.__END_AT IS NULL OR epoch_ms(o.order_date) < c.__END_AT)
GROUP BY 1, 2
""")

ORDER_STATUS_TIMES = _q("""
SELECT status, next_status, CAST(count(*) AS BIGINT) AS stay_count,
  avg((next_at - __START_AT) / 3600000.0) AS mean_hours, max((next_at - __START_AT) / 3600000.0) AS max_hours
FROM (
  SELECT order_status AS status, __START_AT, lead(order_status) OVER w AS next_status, lead(__START_AT) OVER w AS next_at
  FROM (
    SELECT *, lag(order_status) OVER v AS before, row_number() OVER v AS version FROM silver_orders
    WINDOW v AS (PARTITION BY order_id ORDER BY __START_AT))
  WHERE version = 1 OR order_status IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY order_id ORDER BY __START_AT))
GROUP BY 1, 2
""")

REFERRER_REVENUE = _q("""
SELECT e.referrer, CAST(count(*) AS BIGINT) AS order_count, sum(o.total_amount) AS order_value
FROM current_orders o JOIN (
  SELECT order_id, referrer, row_number() OVER (PARTITION BY order_id
    ORDER BY event_timestamp NULLS LAST, event_id, referrer NULLS FIRST) AS place
  FROM silver_clickstream WHERE event_type = 'purchase') e ON o.order_id = e.order_id AND e.place = 1
GROUP BY 1
""")

# The last export row of the product at the order's date; an item has at most one.
MARKDOWN_REPORT = _q(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category_id, CAST(count(*) AS BIGINT) AS line_count,
  CAST(count(*) FILTER (WHERE retail_price IS NULL) AS BIGINT) AS unpriced_lines, sum(quantity * retail_price) AS list_value,
  sum(line_total) FILTER (WHERE retail_price IS NOT NULL) AS paid_value,
  sum(line_total) FILTER (WHERE retail_price IS NOT NULL) / sum(quantity * retail_price) AS paid_share
FROM (
  SELECT i.*, p.category_id, p.retail_price, row_number() OVER (PARTITION BY i.order_item_id
    ORDER BY {desc(["p.landed_at", "p.source_file", *(f"p.{f}" for f in PRODUCT_FIELDS)])}) AS place
  FROM items_with_order i LEFT JOIN products_in p ON i.product_id = p.product_id AND timezone('UTC', p.landed_at) <= i.order_date)
WHERE place = 1 GROUP BY 1, 2
""")

ABANDONED_CARTS = _q("""
, moves AS (
  SELECT session_id, product_id, event_type, row_number() OVER (PARTITION BY session_id, product_id
    ORDER BY event_timestamp DESC NULLS LAST, event_type) AS place
  FROM silver_clickstream WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND product_id IS NOT NULL AND session_id IS NOT NULL)
SELECT s.session_id, min(s.customer_id) AS customer_id, max(s.event_timestamp) AS last_event_at,
  any_value(c.product_ids) AS product_ids, any_value(c.cart_value) AS cart_value
FROM silver_clickstream s JOIN (
  SELECT m.session_id, list(m.product_id ORDER BY m.product_id) AS product_ids, sum(p.retail_price) AS cart_value
  FROM moves m LEFT JOIN silver_products p ON m.product_id = p.product_id
  WHERE m.place = 1 AND m.event_type = 'add_to_cart' GROUP BY 1) c ON s.session_id = c.session_id
GROUP BY 1 HAVING count(*) FILTER (WHERE s.event_type = 'purchase') = 0
""")

BOUGHT_TOGETHER = _q("""
, baskets AS (SELECT DISTINCT order_id, product_id FROM items_with_order),
orders_with AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_id_a, product_id_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items_with_order) / (a.orders * b.orders) AS lift
FROM pairs JOIN orders_with a ON product_id_a = a.product_id JOIN orders_with b ON product_id_b = b.product_id
""")

_SILVER_RULES = [
    ("silver_orders", RULES_SILVER_ORDERS), ("silver_customers", RULES_SILVER_CUSTOMERS),
    ("silver_order_items_all", RULES_SILVER_ORDER_ITEMS), ("silver_products", RULES_SILVER_PRODUCTS),
    ("silver_clickstream", RULES_SILVER_CLICKSTREAM), ("silver_inventory", RULES_SILVER_INVENTORY),
]
RUN_RULE_HISTORY = _q(
    "SELECT *, CASE WHEN passed_records + failed_records > 0 THEN failed_records / (passed_records + failed_records) * 100 END"
    " AS failure_rate_pct, coalesce(failed_records / nullif(passed_records + failed_records, 0) * 100 > 25, false) AS alert FROM (\n"
    f"SELECT 'ingestion' AS stage, * FROM ({BRONZE_RULE_METRICS.removeprefix(PRELUDE)})\n"
    + "\n".join(f"UNION ALL SELECT 'transformation', '{name}', * FROM ({sql.removeprefix(PRELUDE)})" for name, sql in _SILVER_RULES)
    + ")"
)


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, for the queries whose result SQL can state exactly."""
    out = {
        "bronze_orders_quality": _bronze("b_orders"),
        "bronze_order_items_quality": _bronze("b_order_items"),
        "bronze_customers_quality": _bronze("b_customers"),
        "bronze_products_quality": _bronze("b_products"),
        "bronze_categories_quality": _bronze("b_categories"),
        "bronze_clickstream_quality": _bronze("b_clickstream"),
        "bronze_inventory_quality": _bronze("b_inventory"),
        "bronze_rule_metrics": BRONZE_RULE_METRICS,
        "landing_audit": LANDING_AUDIT,
        "row_conservation": ROW_CONSERVATION,
        "orders_change_feed": ORDERS_CHANGE_FEED,
        "customers_change_feed": CUSTOMERS_CHANGE_FEED,
        "order_items_change_feed": ORDER_ITEMS_CHANGE_FEED,
        "scd2_orders": SCD2_ORDERS,
        "scd2_customers": SCD2_CUSTOMERS,
        "scd1_order_items": SCD1_ORDER_ITEMS,
        "line_total_quarantine": LINE_TOTAL_QUARANTINE,
        "current_order_state": CURRENT_ORDER_STATE,
        "snapshot_upsert_products": SNAPSHOT_UPSERT_PRODUCTS,
        "snapshot_upsert_categories": SNAPSHOT_UPSERT_CATEGORIES,
        "silver_clickstream": SILVER_CLICKSTREAM,
        "silver_inventory": SILVER_INVENTORY,
        "conform_types_report": CONFORM_TYPES_REPORT,
        "schema_contract_check": SCHEMA_CONTRACT_CHECK,
        "rules_silver_orders": RULES_SILVER_ORDERS,
        "rules_silver_customers": RULES_SILVER_CUSTOMERS,
        "rules_silver_order_items": RULES_SILVER_ORDER_ITEMS,
        "rules_silver_products": RULES_SILVER_PRODUCTS,
        "rules_silver_clickstream": RULES_SILVER_CLICKSTREAM,
        "rules_silver_inventory": RULES_SILVER_INVENTORY,
        "items_with_current_order": ITEMS_WITH_CURRENT_ORDER,
        "order_subtotals": ORDER_SUBTOTALS,
        "discount_allocation": DISCOUNT_ALLOCATION,
        "item_category_lookup": ITEM_CATEGORY_LOOKUP,
        "daily_revenue": DAILY_REVENUE,
        "customer_360": CUSTOMER_360,
        "fulfillment_health": FULFILLMENT_HEALTH,
        "product_sales": PRODUCT_SALES,
        "latest_snapshot": LATEST_SNAPSHOT,
        "current_stock": CURRENT_STOCK,
        "product_performance": PRODUCT_PERFORMANCE,
        "session_outcomes": SESSION_OUTCOMES,
        "funnel_analysis": FUNNEL_ANALYSIS,
        "expectations_history": EXPECTATIONS_HISTORY,
        "expectation_trend": EXPECTATION_TREND,
        "expectation_alerts": EXPECTATION_ALERTS,
        "orphan_rows": ORPHAN_ROWS,
        "gate_freshness": GATE_FRESHNESS,
        "gate_quarantine_rate": GATE_QUARANTINE_RATE,
        "quality_gate": QUALITY_GATE,
        "gate_report": GATE_REPORT,
        "tier_revenue": TIER_REVENUE,
        "order_status_times": ORDER_STATUS_TIMES,
        "referrer_revenue": REFERRER_REVENUE,
        "markdown_report": MARKDOWN_REPORT,
        "abandoned_carts": ABANDONED_CARTS,
        "bought_together": BOUGHT_TOGETHER,
        "run_rule_history": RUN_RULE_HISTORY,
        "run_summary": RUN_SUMMARY,
        "quarantine_rates": QUARANTINE_RATES,
        "run_report": RUN_REPORT,
        "transformation_run": TRANSFORMATION_RUN,
        "daily_gated_run": DAILY_GATED_RUN,
        "ingestion_run": INGESTION_RUN,
        "clickstream_stream_append": SILVER_CLICKSTREAM,
        "inventory_stream_append": SILVER_INVENTORY,
        "expectation_alert_stream": EXPECTATION_ALERTS,
        "cdc_incremental_merge": SCD2_ORDERS,
        "snapshot_incremental_upsert": SNAPSHOT_UPSERT_PRODUCTS,
    }
    return out
