"""The retail semantic model: entities, dimensions and the 19 named metrics."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemart.operators.metrics import (
    AVERAGE,
    COUNT,
    COUNT_DISTINCT,
    SUM,
    Dimension,
    Entity,
    Metric,
    Ratio,
    SemanticModel,
)

MONEY = "decimal(38,2)"
MEAN = "decimal(38,9)"


def _status(value: str) -> Callable[[], Column]:
    return lambda: F.col("order_status") == value


def _live() -> Column:
    return F.col("order_status") != "CANCELLED"


ORDER_METRICS = [
    Metric("order_count", "orders", COUNT),
    Metric("distinct_customer_count", "orders", COUNT_DISTINCT, "customer_id"),
    Metric("gross_order_value", "orders", SUM, "order_amount", result_type=MONEY),
    Metric("non_cancelled_order_value", "orders", SUM, "order_amount", _live, result_type=MONEY),
    Metric(
        "average_non_cancelled_order_value",
        "orders",
        AVERAGE,
        "order_amount",
        _live,
        fill_nulls_with=None,
        result_type=MEAN,
    ),
    Metric("processing_order_count", "orders", COUNT, None, _status("PROCESSING")),
    Metric("processing_order_value", "orders", SUM, "order_amount", _status("PROCESSING"), result_type=MONEY),
    Metric("shipped_order_count", "orders", COUNT, None, _status("SHIPPED")),
    Metric("shipped_order_value", "orders", SUM, "order_amount", _status("SHIPPED"), result_type=MONEY),
    Metric("delivered_order_count", "orders", COUNT, None, _status("DELIVERED")),
    Metric("cancelled_order_count", "orders", COUNT, None, _status("CANCELLED")),
]

ITEM_METRICS = [
    Metric("line_item_count", "order_items", COUNT),
    Metric("non_cancelled_units", "order_items", SUM, "quantity", _live),
    Metric("delivered_units", "order_items", SUM, "quantity", _status("DELIVERED")),
    Metric("product_order_value", "order_items", SUM, "line_amount", _live, result_type=MONEY),
    Metric("product_order_count", "order_items", COUNT_DISTINCT, "order_id", _live),
    Metric("product_customer_count", "order_items", COUNT_DISTINCT, "customer_id", _live),
]

RATIOS = [
    Ratio("cancellation_rate", "cancelled_order_count", "order_count"),
    Ratio("delivery_rate", "delivered_order_count", "order_count"),
]

ORDER_FACT_METRICS = [
    "order_count",
    "distinct_customer_count",
    "gross_order_value",
    "non_cancelled_order_value",
    "average_non_cancelled_order_value",
    "processing_order_count",
    "processing_order_value",
    "shipped_order_count",
    "shipped_order_value",
    "delivered_order_count",
    "cancelled_order_count",
    "cancellation_rate",
    "delivery_rate",
]
ITEM_FACT_METRICS = [m.name for m in ITEM_METRICS]

ENTITIES = {
    "customer": Entity("customer", "customer_id", "dim_customers"),
    "product": Entity("product", "product_id", "dim_products"),
    "retail_order": Entity("retail_order", "order_id", "fct_orders"),
    "order_item": Entity("order_item", "order_item_id", "fct_order_items"),
}

# Entities that each fact names; it holds one row for each of the first.
FACT_ENTITIES = {
    "orders": ("retail_order", "customer"),
    "order_items": ("order_item", "retail_order", "customer", "product"),
}

# Dimensions, named as they appear in reports.
COUNTRY = Dimension("country_name", lambda: F.col("country_name"), "customer")
CUSTOMER_SINCE_MONTH = Dimension(
    "customer__customer_since_month",
    lambda: F.trunc(F.col("customer_since_date"), "month"),
    "customer",
)
CATEGORY = Dimension("product_category", lambda: F.col("product_category"), "product")
PRODUCT_NAME = Dimension("product_name", lambda: F.col("product_name"), "product")
PRODUCT_ID = Dimension("product_id", lambda: F.col("product_id"))
ORDER_STATUS = Dimension("order_status", lambda: F.col("order_status"))
METRIC_DAY = Dimension("metric_time__day", lambda: F.col("order_date"))
METRIC_MONTH = Dimension("metric_time__month", lambda: F.trunc(F.col("order_date"), "month"))

# Columns of each entity's table that requests may group by, as <entity>__<column>.
ENTITY_DIMENSIONS = {
    "retail_order": ("order_date", "order_status", "is_cancelled", "is_delivered"),
    "order_item": ("order_date", "order_status"),
    "customer": ("customer_since_date", "full_name", "country_name"),
    "product": ("product_created_date", "product_name", "product_category"),
}

TIME_GRAINS = ("day", "week", "month", "quarter", "year")


def metric_time(grain: str) -> Dimension:
    """The facts' default time dimension (order date) at a calendar grain."""
    if grain not in TIME_GRAINS:
        raise ValueError(f"grain must be one of {TIME_GRAINS}")
    if grain == "day":
        return METRIC_DAY
    return Dimension(f"metric_time__{grain}", lambda: F.date_trunc(grain, F.col("order_date")).cast("date"))


def declared_dimensions() -> dict[str, Dimension]:
    """Every dimension that a request can name: those of the entities, and the order date at each grain."""
    of_entities = [
        Dimension(f"{entity}__{column}", lambda column=column: F.col(column), entity)
        for entity, columns in ENTITY_DIMENSIONS.items()
        for column in columns
    ]
    return {d.name: d for d in [*of_entities, *map(metric_time, TIME_GRAINS)]}


def retail_model(
    fct_orders: DataFrame,
    fct_order_items: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
) -> SemanticModel:
    """The semantic model over one build of the star schema."""
    return SemanticModel(
        facts={"orders": lambda: fct_orders, "order_items": lambda: fct_order_items},
        fact_entities=FACT_ENTITIES,
        entities=ENTITIES,
        entity_tables={
            "customer": lambda: dim_customers,
            "product": lambda: dim_products,
            "retail_order": lambda: fct_orders,
            "order_item": lambda: fct_order_items,
        },
        metrics={m.name: m for m in [*ORDER_METRICS, *ITEM_METRICS]},
        ratios={r.name: r for r in RATIOS},
        dimensions=declared_dimensions(),
    )
