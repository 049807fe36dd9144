"""The twelve silver rules. They are counted, never used to drop rows; only
``line_total_matches`` routes rows, through ``line_total_quarantine``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cobbler.functions.rules import Rule
from cobbler.functions.timeparse import utc_literal
from cobbler.sources.feeds import LOYALTY_TIERS

ORDER_STATUSES = ["pending", "confirmed", "shipped", "delivered", "cancelled", "returned"]
ADULT_MONTHS = 18 * 12
LINE_TOTAL_TOLERANCE = 0.01

ORDER_RULES = (
    Rule("valid_order_status", lambda: F.col("order_status").isin(ORDER_STATUSES)),
    Rule(
        "discount_consistency",
        lambda: (F.col("discount_code").isNull() & F.col("discount_amount").isNull())
        | (F.col("discount_code").isNotNull() & F.col("discount_amount").isNotNull()
           & (F.col("discount_amount") > 0)),
    ),
)


def customer_rules(as_of: dt.datetime) -> tuple[Rule, ...]:
    """Tier, registration and age rules evaluated against an explicit clock (UTC)."""
    return (
        Rule("valid_loyalty_tier", lambda: F.col("loyalty_tier").isin(LOYALTY_TIERS)),
        Rule("registration_not_future", lambda: F.col("registration_date") <= utc_literal(as_of)),
        Rule(
            "customer_min_age",
            lambda: F.months_between(utc_literal(as_of), F.col("date_of_birth")) >= ADULT_MONTHS,
        ),
    )


LINE_TOTAL_MATCHES = Rule(
    "line_total_matches",
    lambda: F.abs(F.col("line_total") - F.col("quantity") * F.col("unit_price")) < LINE_TOTAL_TOLERANCE,
)
ORDER_ITEM_RULES = (
    Rule("return_has_reason", lambda: ~(F.col("return_requested") & F.col("return_reason").isNull())),
    LINE_TOTAL_MATCHES,
)
PRODUCT_RULES = (Rule("retail_above_cost", lambda: F.col("retail_price") > F.col("cost_price")),)
CLICKSTREAM_RULES = (
    Rule("purchase_has_order", lambda: ~((F.col("event_type") == "purchase") & F.col("order_id").isNull())),
    Rule(
        "product_event_has_product",
        lambda: ~(F.col("event_type").isin("product_view", "add_to_cart") & F.col("product_id").isNull()),
    ),
)
INVENTORY_RULES = (
    Rule(
        "available_matches",
        lambda: F.col("quantity_available") == F.col("quantity_on_hand") - F.col("quantity_reserved"),
    ),
    Rule("reserved_not_exceeding", lambda: F.col("quantity_reserved") <= F.col("quantity_on_hand")),
)
