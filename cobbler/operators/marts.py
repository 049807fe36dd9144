"""Gold marts: revenue, customers, products, conversion and fulfillment.

Each mart is a pure function of DataFrames. Aggregates are taken below joins
wherever the result allows, so joins see one row per key rather than one per
order line, and hot keys (a customer with a large share of orders, a product on
a large share of lines) are combined map-side before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobbler.operators.history import END, START
from cobbler.operators.joins import HOT_ROWS, join_small, join_spread, join_valid_at

SLA_DAYS = 5
STOCKOUT_THRESHOLD = 20


def items_with_current_order(items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Clean items matched to the current version of their order (any status)."""
    orders = current_orders.select(
        "order_id", "customer_id", "order_status", "order_date", "shipping_state",
        "discount_amount", "total_amount",
    )
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "line_total")
    return join_spread(lines, orders, "order_id").select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total", "customer_id",
        "order_status", "order_date", "shipping_state", "discount_amount", "total_amount",
    )


def subtotals_by_order(items: DataFrame) -> DataFrame:
    """One row per non-NULL order id: the sum of its clean lines' totals (order_subtotal).

    Summed as an aggregate, so it is combined map-side and an
    order with a huge number of lines reaches its reducer as one row per map task.
    """
    return (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("order_subtotal"))
    )


def with_order_subtotal(items: DataFrame) -> DataFrame:
    """Clean lines with a non-NULL order id, each with the sum of its order's line totals.

    The per-order sums are joined back rather than computed by a window over
    ``order_id``, so the lines of an order are never sorted or buffered together.
    """
    lines = items.filter(F.col("order_id").isNotNull())
    return join_spread(lines, subtotals_by_order(items), "order_id")


def order_subtotals(items: DataFrame) -> DataFrame:
    """Each clean line with a non-NULL order id, with its order's subtotal."""
    return with_order_subtotal(items).select("order_item_id", "order_id", "line_total", "order_subtotal")


def allocate_discount(lines: DataFrame) -> DataFrame:
    """Add allocated_discount = line_total / order_subtotal * discount_amount.

    It is 0 when the subtotal is not positive or NULL, or the discount is NULL.
    """
    share = F.col("line_total") / F.col("order_subtotal") * F.col("discount_amount")
    return lines.withColumn(
        "allocated_discount",
        F.when((F.col("order_subtotal") > 0) & F.col("discount_amount").isNotNull(), share).otherwise(
            F.lit(0.0)
        ),
    )


def allocated_lines(items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Lines with a current order, their order subtotal and allocated discount.

    The subtotal is taken over all clean lines of the order before the join, so
    lines of unknown products still carry their share. Subtotals and current
    orders (one row per order each) are joined first, so the lines take part in
    a single join.
    """
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "line_total").filter(
        F.col("order_id").isNotNull()
    )
    orders = current_orders.select(
        "order_id", "customer_id", "order_status", "order_date", "shipping_state",
        "discount_amount", "total_amount",
    )
    per_order = subtotals_by_order(items).join(orders, "order_id", "inner")
    return allocate_discount(join_spread(lines, per_order, "order_id"))


def discount_allocation(items: DataFrame, current_orders: DataFrame) -> DataFrame:
    return allocated_lines(items, current_orders).select(
        "order_item_id", "order_id", "product_id", "line_total", "order_subtotal", "allocated_discount"
    )


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products resolved to their current category (inner: unknown ones drop out)."""
    cats = categories.select("category_id", "category_name")
    return join_small(products.select("product_id", "category_id"), cats, "category_id", "inner")


def item_category_lookup(
    items: DataFrame, current_orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    lines = items_with_current_order(items, current_orders).select("order_item_id", "product_id")
    return join_small(lines, product_categories(products, categories), "product_id", "inner").select(
        "order_item_id", "product_id", "category_id", "category_name"
    )


def daily_revenue(
    items: DataFrame, current_orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Gross, allocated discount and net revenue by order day, category and state.

    Discounts are allocated over all clean lines of an order before lines are
    resolved to categories, so a line with an unknown product takes its share out
    of the report. Lines are first summed per (day, state, product), which makes
    the dimension join see one row per product and day instead of one per line.
    """
    lines = allocated_lines(items, current_orders)
    per_product = lines.groupBy(
        F.to_date("order_date").alias("revenue_date"),
        F.col("shipping_state").alias("region"),
        "product_id",
    ).agg(
        F.sum("line_total").alias("gross"),
        F.sum("allocated_discount").alias("discount"),
    )
    resolved = join_small(per_product, product_categories(products, categories), "product_id", "inner")
    out = resolved.groupBy("revenue_date", "category_name", "region").agg(
        F.sum("gross").alias("gross"), F.sum("discount").alias("discount")
    )
    gross, discount = F.col("gross"), F.col("discount")
    return out.select(
        "revenue_date", "category_name", "region", gross.alias("gross_revenue"),
        discount.alias("total_discount"), (gross - discount).alias("net_revenue"),
    )


def customer_360(current_customers: DataFrame, current_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Lifetime value, order count and recency per current customer.

    Customers without current orders get NULL in all four measures.
    """
    per_customer = current_orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("lifetime_value"),
        F.count(F.lit(1)).alias("order_count"),
        F.max("order_date").alias("last_order_date"),
    )
    people = current_customers.select("customer_id", "first_name", "last_name", "loyalty_tier")
    joined = people.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "first_name", "last_name", "loyalty_tier", "lifetime_value", "order_count",
        "last_order_date",
        F.datediff(F.lit(as_of), F.to_date("last_order_date")).cast("int").alias("days_since_last_order"),
    )


def fulfillment_health(current_orders: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    """Share of delivered orders delivered within the SLA, per order day and state."""
    delivered = current_orders.filter(F.col("order_status") == "delivered")
    days = F.datediff(F.to_date("updated_at"), F.to_date("order_date"))
    out = delivered.groupBy(
        F.to_date("order_date").alias("order_date"), F.col("shipping_state").alias("region")
    ).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(days <= sla_days).alias("within_sla_orders"),
    )
    return out.withColumn(
        "sla_compliance_rate", F.col("within_sla_orders").cast("double") / F.col("delivered_orders")
    )


def product_sales(items: DataFrame) -> DataFrame:
    """Units and gross revenue per product over all clean lines, whether or not the order exists."""
    return items.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("line_total").alias("revenue")
    )


def current_stock(latest: DataFrame) -> DataFrame:
    """Sum of each product's latest available quantity across warehouses."""
    return latest.groupBy("product_id").agg(F.sum("quantity_available").alias("current_stock"))


def product_performance(
    products: DataFrame, sales: DataFrame, stock: DataFrame, threshold: int = STOCKOUT_THRESHOLD
) -> DataFrame:
    """Every current product with sales (NULL when unsold), stock (0 when unknown) and risk."""
    base = products.select("product_id", "product_name", "brand")
    joined = base.join(sales, "product_id", "left").join(stock, "product_id", "left")
    stock_col = F.coalesce(F.col("current_stock"), F.lit(0).cast("bigint"))
    return joined.select(
        "product_id", "product_name", "brand", "units_sold", "revenue",
        stock_col.alias("current_stock"), (stock_col < threshold).alias("stockout_risk"),
    )


def session_outcomes(events: DataFrame) -> DataFrame:
    """1 for each (session, referrer) pair containing a purchase, else 0."""
    return events.groupBy("session_id", "referrer").agg(
        F.max(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).cast("int").alias("converted")
    )


def funnel_analysis(outcomes: DataFrame) -> DataFrame:
    """Sessions, converted sessions and conversion rate per referrer.

    total_sessions counts pairs with a session id, converted_sessions counts all
    converted pairs, so the rate is NULL without sessions and may exceed 1.
    """
    out = outcomes.groupBy("referrer").agg(
        F.count("session_id").alias("total_sessions"),
        F.sum("converted").cast("bigint").alias("converted_sessions"),
    )
    rate = F.when(
        F.col("total_sessions") > 0, F.col("converted_sessions").cast("double") / F.col("total_sessions")
    )
    return out.withColumn("conversion_rate", rate)


def _by_group(orders: DataFrame, *groups: Column | str) -> DataFrame:
    """Number of orders and sum of their values per group."""
    return orders.groupBy(*groups).agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("order_value"))


def tier_when_ordering(current_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with the ``loyalty_tier`` of the customer version that was valid at its ``order_date``.

    NULL without a date, a customer or a valid version.
    """
    orders = current_orders.select("customer_id", "order_date", "total_amount")
    versions = customers.select("customer_id", F.timestamp_millis(START).alias("since"), F.timestamp_millis(END).alias("until"), "loyalty_tier")
    placed = join_valid_at(orders, "order_date", versions, "since", "customer_id")
    open_then = F.col("state.until").isNull() | (F.col("order_date") < F.col("state.until"))
    return placed.select("order_date", "total_amount", F.when(open_then, F.col("state.loyalty_tier")).alias("loyalty_tier"))


def tier_revenue(current_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and their value per month and the tier that the customer held when ordering."""
    month = F.trunc(F.to_date("order_date"), "month").alias("order_month")
    return _by_group(tier_when_ordering(current_orders, customers), month, "loyalty_tier")


def order_status_times(orders: DataFrame) -> DataFrame:
    """How long orders stay in each status, per next status, from their history.

    Neighbouring versions with one status are one stay, which lasts until the next stay
    begins; an order's last stay is open and has no length. NULL is a status of its own.
    """
    way = Window.partitionBy("order_id").orderBy(START)
    before = F.lag(F.struct("order_status")).over(way)
    starts = orders.select("order_id", "order_status", START, before.alias("before")).filter(
        F.col("before").isNull() | ~F.col("order_status").eqNullSafe(F.col("before.order_status"))
    )
    stays = starts.select(
        F.col("order_status").alias("status"), F.lead("order_status").over(way).alias("next_status"),
        ((F.lead(START).over(way) - F.col(START)) / 3_600_000).alias("hours"),
    )
    return stays.groupBy("status", "next_status").agg(
        F.count(F.lit(1)).alias("stay_count"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours")
    )


def referrer_revenue(events: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Orders and their value per referrer of the earliest purchase event of each order.

    The earliest event is an aggregate per order, so repeated events change nothing and a
    hot order is combined before the shuffle. Events without a time come last; ties go to the
    smallest event id, then to the smallest referrer, NULL first.
    """
    purchases = events.filter((F.col("event_type") == "purchase") & F.col("order_id").isNotNull())
    late = lambda c: F.col(c).isNull().alias(f"no_{c}")
    first = F.min(F.struct(late("event_timestamp"), "event_timestamp", late("event_id"), "event_id", "referrer"))
    credited = purchases.groupBy("order_id").agg(first.alias("first")).select("order_id", F.col("first.referrer").alias("referrer"))
    return _by_group(credited.join(current_orders.select("order_id", "total_amount"), "order_id"), "referrer")


def markdown_report(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """What customers paid and the list price in force when they ordered, per month and category.

    ``lines`` are items with their order; ``prices`` has the ``category_id`` and ``retail_price``
    of each product from every ``landed_at`` on. Lines ordered before their product's first
    export, or without a price then, count as unpriced and add no value. Lines are placed on
    the catalogue's time line day by day, so a product that is in many orders is spread over tasks.
    """
    sold = join_valid_at(lines.select("product_id", "order_date", "quantity", "line_total"), "order_date", prices, "landed_at", "product_id", "day")
    price = F.col("state.retail_price")
    out = sold.groupBy(F.trunc(F.to_date("order_date"), "month").alias("order_month"), F.col("state.category_id").alias("category_id")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(price.isNull()).alias("unpriced_lines"),
        F.sum(F.col("quantity") * price).alias("list_value"), F.sum(F.when(price.isNotNull(), F.col("line_total"))).alias("paid_value"),
    )
    return out.withColumn("paid_share", F.col("paid_value") / F.col("list_value"))


def abandoned_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Sessions without a purchase that left products in the cart, with the products and their value.

    A product is left if the session's last cart event for it adds it; of events at the same
    time an addition counts, and events without a time come first. Products without a price
    add nothing to the value. All steps are aggregates that ignore repeated events.
    """
    events = events.filter(F.col("session_id").isNotNull())
    sessions = events.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"), F.max("event_timestamp").alias("last_event_at"),
        F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("bought"),
    )
    moves = events.filter(F.col("event_type").isin("add_to_cart", "remove_from_cart") & F.col("product_id").isNotNull())
    added = F.max(F.struct("event_timestamp", (F.col("event_type") == "add_to_cart").alias("added")))["added"]
    left = moves.groupBy("session_id", "product_id").agg(added.alias("added")).filter("added").select("session_id", "product_id")
    # Products without a row in the catalogue come in by the union, so the join can spread a hot product.
    priced = join_spread(left, products.filter("retail_price is not null").select("product_id", "retail_price"), "product_id")
    carts = left.withColumn("retail_price", F.lit(None).cast("double")).unionByName(priced).groupBy("session_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("product_ids"), F.sum("retail_price").alias("cart_value"))
    return sessions.filter("not bought").join(carts, "session_id").select("session_id", "customer_id", "last_event_at", "product_ids", "cart_value")


def bought_together(lines: DataFrame, basket_rows: int = HOT_ROWS // 1000) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance they do.

    ``lines`` are items with their order. A product counts once per order. The products of an
    order are matched with each other in parts of ``basket_rows``, so the pairs of a very large
    order are made by several tasks, and pairs are counted before they are shuffled.
    """
    baskets = lines.filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = lines.agg(F.count_distinct("order_id")).scalar()
    side = lambda k: baskets.select("order_id", F.col("product_id").alias(f"product_id_{k}"))
    pairs = join_spread(side("a"), side("b"), "order_id", basket_rows).filter("product_id_a < product_id_b")
    pairs = pairs.groupBy("product_id_a", "product_id_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for k in "ab":
        pairs = join_spread(pairs, orders.select(F.col("product_id").alias(f"product_id_{k}"), F.col("orders").alias(f"orders_{k}")), f"product_id_{k}")
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
