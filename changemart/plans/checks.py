"""The 94 declared checks of the layered build, and their delete-aware variant.

A delete carries only its key, so in the declared form deleted orders and
lines fail four not-null checks and block the build. The delete-aware variant
skips delete rows in those four checks and points the transitions' customer
relationship at the staged customers, which still hold deleted customers.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from changemart.functions.text import DELETED_STATUS, ORDER_STATUSES, TRANSITION_TYPES
from changemart.operators.quality import ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, UNIQUE, Check

OPERATIONS = ("r", "c", "u", "d")


def _key(model: str, column: str) -> list[Check]:
    return [Check(model, UNIQUE, column), Check(model, NOT_NULL, column)]


def _nn(model: str, *columns: str) -> list[Check]:
    return [Check(model, NOT_NULL, c) for c in columns]


def staging_checks() -> list[Check]:
    out: list[Check] = []
    for model, key in (
        ("stg_customers_cdc", "customer_id"),
        ("stg_products_cdc", "product_id"),
        ("stg_orders_cdc", "order_id"),
        ("stg_order_items_cdc", "order_item_id"),
    ):
        out += _key(model, "cdc_event_id")
        out += _nn(model, key)
        if model == "stg_orders_cdc":
            out += _nn(model, "customer_id")
        if model == "stg_order_items_cdc":
            out += _nn(model, "order_id", "product_id")
        out += _nn(model, "cdc_operation")
        out.append(Check(model, ACCEPTED_VALUES, "cdc_operation", OPERATIONS))
        if model == "stg_orders_cdc":
            out.append(Check(model, RELATIONSHIPS, "customer_id", parent=("stg_customers_cdc", "customer_id")))
        if model == "stg_order_items_cdc":
            out.append(Check(model, RELATIONSHIPS, "product_id", parent=("stg_products_cdc", "product_id")))
    return out


def silver_checks() -> list[Check]:
    out: list[Check] = []
    out += _key("customers_current", "customer_id")
    out += _key("products_current", "product_id")
    out += _key("orders_current", "order_id")
    out += _nn("orders_current", "customer_id", "status")
    out.append(Check("orders_current", ACCEPTED_VALUES, "status", ORDER_STATUSES))
    out.append(Check("orders_current", RELATIONSHIPS, "customer_id", parent=("customers_current", "customer_id")))
    out += _key("order_items_current", "order_item_id")
    out += _nn("order_items_current", "order_id", "product_id", "quantity", "line_amount")
    out.append(Check("order_items_current", RELATIONSHIPS, "order_id", parent=("orders_current", "order_id")))
    out.append(
        Check("order_items_current", RELATIONSHIPS, "product_id", parent=("products_current", "product_id"))
    )
    out += _key("order_status_history", "cdc_event_id")
    out += _nn("order_status_history", "order_id", "order_status", "transition_type", "transition_sequence")
    out.append(
        Check("order_status_history", ACCEPTED_VALUES, "order_status", (*ORDER_STATUSES, DELETED_STATUS))
    )
    out.append(Check("order_status_history", ACCEPTED_VALUES, "transition_type", TRANSITION_TYPES))
    return out


def gold_checks() -> list[Check]:
    out: list[Check] = []
    out += _key("dim_customers", "customer_id")
    out += _nn("dim_customers", "full_name", "country_name")
    out += _key("dim_products", "product_id")
    out += _nn("dim_products", "product_name", "product_category", "current_unit_price")
    out += _key("fct_orders", "order_id")
    out += _nn("fct_orders", "customer_id", "order_date", "order_status", "order_amount")
    out.append(Check("fct_orders", ACCEPTED_VALUES, "order_status", ORDER_STATUSES))
    out.append(Check("fct_orders", RELATIONSHIPS, "customer_id", parent=("dim_customers", "customer_id")))
    out += _key("fct_order_items", "order_item_id")
    out += _nn(
        "fct_order_items",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "order_status",
        "quantity",
        "unit_price",
        "line_amount",
    )
    out.append(Check("fct_order_items", RELATIONSHIPS, "order_id", parent=("fct_orders", "order_id")))
    out.append(Check("fct_order_items", RELATIONSHIPS, "customer_id", parent=("dim_customers", "customer_id")))
    out.append(Check("fct_order_items", RELATIONSHIPS, "product_id", parent=("dim_products", "product_id")))
    t = "fct_order_status_transitions"
    out += _key(t, "order_status_transition_id")
    out += _nn(
        t, "order_id", "customer_id", "new_order_status", "transition_sequence", "transition_type", "status_started_at"
    )
    out.append(Check(t, ACCEPTED_VALUES, "new_order_status", (*ORDER_STATUSES, DELETED_STATUS)))
    out.append(Check(t, ACCEPTED_VALUES, "transition_type", TRANSITION_TYPES))
    out.append(Check(t, RELATIONSHIPS, "customer_id", parent=("dim_customers", "customer_id")))
    out += _key("time_spine_daily", "date_day")
    return out


def _not_deleted():
    return ~F.coalesce(F.col("is_deleted"), F.lit(False))


def _not_deletion():
    return F.coalesce(F.col("transition_type") != "deletion", F.lit(True))


def delete_aware(checks: list[Check]) -> list[Check]:
    """The declared checks with the five delete-tolerant changes."""
    skip_deletes = {
        ("stg_orders_cdc", "customer_id"): _not_deleted,
        ("stg_order_items_cdc", "order_id"): _not_deleted,
        ("stg_order_items_cdc", "product_id"): _not_deleted,
        ("fct_order_status_transitions", "customer_id"): _not_deletion,
    }
    out = []
    for c in checks:
        if c.kind == NOT_NULL and (c.model, c.column) in skip_deletes:
            c = Check(c.model, c.kind, c.column, where=skip_deletes[(c.model, c.column)])
        elif c.kind == RELATIONSHIPS and (c.model, c.column) == ("fct_order_status_transitions", "customer_id"):
            c = Check(c.model, c.kind, c.column, parent=("stg_customers_cdc", "customer_id"))
        out.append(c)
    return out


LAYER_CHECKS = {"staging": staging_checks, "silver": silver_checks, "gold": gold_checks}
