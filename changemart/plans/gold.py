"""Gold: dimensions, facts, the wide reporting table and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.functions.dates import time_of_day, utc_date
from changemart.functions.text import full_name, product_category


def dim_customers(customers_current: DataFrame) -> DataFrame:
    c = customers_current
    return c.select(
        "customer_id",
        "first_name",
        "last_name",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email",
        "country_name",
        utc_date(F.col("created_at")).alias("customer_since_date"),
        F.col("created_at").alias("customer_created_at"),
        F.col("updated_at").alias("customer_updated_at"),
        F.col("last_changed_at").alias("source_last_changed_at"),
        "ingested_at",
    )


def dim_products(products_current: DataFrame) -> DataFrame:
    return products_current.select(
        "product_id",
        "product_name",
        product_category(F.col("category")).alias("product_category"),
        F.col("unit_price").alias("current_unit_price"),
        utc_date(F.col("created_at")).alias("product_created_date"),
        F.col("created_at").alias("product_created_at"),
        F.col("updated_at").alias("product_updated_at"),
        F.col("last_changed_at").alias("source_last_changed_at"),
        "ingested_at",
    )


def fct_orders(orders_current: DataFrame) -> DataFrame:
    status = F.col("status")
    return orders_current.select(
        "order_id",
        "customer_id",
        utc_date(F.col("order_date")).alias("order_date"),
        F.col("order_date").alias("order_placed_at"),
        status.alias("order_status"),
        F.col("total_amount").alias("order_amount"),
        (status == "CANCELLED").alias("is_cancelled"),
        (status == "DELIVERED").alias("is_delivered"),
        F.col("created_at").alias("order_created_at"),
        F.col("updated_at").alias("order_updated_at"),
        F.col("last_changed_at").alias("source_last_changed_at"),
        "ingested_at",
    )


def fct_order_items(order_items_current: DataFrame, orders_current: DataFrame) -> DataFrame:
    """Each live line with its live order's customer, date and status (inner join)."""
    lines = order_items_current.alias("l")
    orders = orders_current.select(
        "order_id",
        "customer_id",
        F.col("order_date").alias("_placed_at"),
        F.col("status").alias("_status"),
    ).alias("o")
    joined = lines.join(orders, F.col("l.order_id") == F.col("o.order_id"), "inner")
    return joined.select(
        F.col("l.order_item_id").alias("order_item_id"),
        F.col("l.order_id").alias("order_id"),
        F.col("o.customer_id").alias("customer_id"),
        F.col("l.product_id").alias("product_id"),
        utc_date(F.col("o._placed_at")).alias("order_date"),
        F.col("o._placed_at").alias("order_placed_at"),
        F.col("o._status").alias("order_status"),
        F.col("l.quantity").alias("quantity"),
        F.col("l.unit_price").alias("unit_price"),
        F.col("l.line_amount").alias("line_amount"),
        F.col("l.created_at").alias("order_item_created_at"),
        F.col("l.updated_at").alias("order_item_updated_at"),
        F.col("l.last_changed_at").alias("source_last_changed_at"),
        F.col("l.ingested_at").alias("ingested_at"),
    )


def fct_order_status_transitions(order_status_history: DataFrame) -> DataFrame:
    return order_status_history.select(
        F.col("cdc_event_id").alias("order_status_transition_id"),
        "order_id",
        "customer_id",
        utc_date(F.col("order_date")).alias("order_date"),
        F.col("order_date").alias("order_placed_at"),
        F.col("previous_status").alias("previous_order_status"),
        F.col("order_status").alias("new_order_status"),
        "transition_sequence",
        "transition_type",
        "previous_status_started_at",
        "status_started_at",
        "seconds_in_previous_status",
        F.col("total_amount").alias("order_amount"),
        F.col("created_at").alias("order_created_at"),
        F.col("updated_at").alias("order_updated_at"),
        "cdc_operation_code",
        "cdc_operation_name",
        "source_lsn",
        "ingested_at",
        "processing_latency_ms",
    )


def wide_order_items_analytics(
    order_items_current: DataFrame,
    fct_orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
) -> DataFrame:
    """Line-grain table joining line, order, customer and product (inner joins).

    Its rows are the order-line fact's rows whose order, customer and product
    are published. The line fact is current lines joined to current orders,
    so the lines are joined to the order fact directly: current orders are
    resolved once for both the line's order attributes and the order columns.

    All joins are many-to-one onto tables unique in their key. No side is
    forced to broadcast, since every side grows with the shop; adaptive
    execution switches a side to broadcast when its measured size allows and
    splits skewed keys (a marketplace customer) otherwise.
    """
    li = order_items_current.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        F.col("unit_price").alias("product_unit_price"),
        "line_amount",
        F.col("created_at").alias("line_item_created_at"),
        F.col("updated_at").alias("line_item_updated_at"),
        F.col("ingested_at").alias("line_item_ingested_at"),
    )
    o = fct_orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_placed_at",
        "order_status",
        F.col("order_amount").alias("total_amount"),
        "is_cancelled",
        "is_delivered",
        "order_created_at",
        "order_updated_at",
        F.col("ingested_at").alias("order_ingested_at"),
    )
    c = dim_customers.select(
        "customer_id",
        F.col("full_name").alias("customer_full_name"),
        "email",
        "country_name",
        "customer_created_at",
        "customer_updated_at",
    )
    p = dim_products.select(
        "product_id", "product_name", "product_category", "product_created_at", "product_updated_at"
    )
    joined = li.join(o, "order_id", "inner").join(c, "customer_id", "inner").join(p, "product_id", "inner")
    return joined.select(
        "order_id",
        "customer_id",
        "customer_full_name",
        "email",
        "country_name",
        "customer_created_at",
        "customer_updated_at",
        "order_date",
        time_of_day(F.col("order_placed_at")).alias("order_time"),
        "order_placed_at",
        "order_status",
        "total_amount",
        "is_cancelled",
        "is_delivered",
        "order_created_at",
        "order_updated_at",
        "order_ingested_at",
        "order_item_id",
        "quantity",
        "product_unit_price",
        "line_amount",
        "line_item_created_at",
        "line_item_updated_at",
        "line_item_ingested_at",
        "product_id",
        "product_name",
        "product_category",
        "product_created_at",
        "product_updated_at",
    )


def order_value_from_wide(wide: DataFrame) -> DataFrame:
    """Order count and value from the line-grain table, each order counted once.

    Per-order values are first reduced to one row per order (a partial
    aggregate on order_id), so the order total is summed once per order.
    """
    per_order = wide.groupBy("order_id").agg(
        F.max("total_amount").alias("total_amount"), F.sum("line_amount").alias("line_total")
    )
    return per_order.agg(
        F.count("order_id").alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("order_value"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(38,2)").alias("line_total"),
    )
