"""The layered retail build over one data folder, as lazy DataFrames.

Each layer is derived from the landed change records: Bronze (decoded log),
staging, current state and status history, then the star schema and the
semantic model. Nothing is computed until a job acts on a result, and Catalyst
plans each job as one query, pruning the columns and records it does not need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from changemart.functions.dates import time_spine_daily
from changemart.operators.metrics import SemanticModel
from changemart.plans import gold, silver
from changemart.plans.bronze import bronze_history
from changemart.plans.semantic import retail_model
from changemart.plans.staging import stage
from changemart.schemas import DEFAULT_TOPIC_PREFIX
from changemart.session import use_utc
from changemart.sources.tables import SourceTables

DEFAULT_SPINE_AS_OF = "2026-12-01"


class RetailBuild:
    """All layers of one build, derived from one data folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        topic_prefix: str = DEFAULT_TOPIC_PREFIX,
        spine_as_of: str = DEFAULT_SPINE_AS_OF,
        ingested_at=None,
    ):
        """``ingested_at`` fixes every processing-time column, so a rebuild repeats exactly."""
        self.spark = use_utc(spark)
        self.ingested_at = ingested_at
        self.tables = SourceTables(spark, data_dir)
        self.topic_prefix = topic_prefix
        self.spine_as_of = spine_as_of

    @cached_property
    def records(self) -> DataFrame:
        return self.tables.change_records()

    def bronze(self, entity: str, drop_copies: bool = True) -> DataFrame:
        return bronze_history(self.records, entity, drop_copies, self.topic_prefix, self.ingested_at)

    def staged(self, entity: str, drop_copies: bool = True) -> DataFrame:
        return stage(self.bronze(entity, drop_copies), entity)

    def current(self, entity: str) -> DataFrame:
        return silver.current_state(self.staged(entity, drop_copies=False), entity, self.ingested_at)

    @cached_property
    def customers_current(self) -> DataFrame:
        return self.current("customers")

    @cached_property
    def products_current(self) -> DataFrame:
        return self.current("products")

    @cached_property
    def orders_current(self) -> DataFrame:
        return self.current("orders")

    @cached_property
    def order_items_current(self) -> DataFrame:
        return self.current("order_items")

    @cached_property
    def order_status_history(self) -> DataFrame:
        return silver.order_status_history(self.staged("orders", drop_copies=False), ingested_at=self.ingested_at)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers_current)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products_current)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return gold.fct_orders(self.orders_current)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return gold.fct_order_items(self.order_items_current, self.orders_current)

    @cached_property
    def fct_order_status_transitions(self) -> DataFrame:
        return gold.fct_order_status_transitions(self.order_status_history)

    @cached_property
    def wide_order_items_analytics(self) -> DataFrame:
        return gold.wide_order_items_analytics(
            self.order_items_current, self.fct_orders, self.dim_customers, self.dim_products
        )

    @cached_property
    def time_spine_daily(self) -> DataFrame:
        return time_spine_daily(self.spark, self.spine_as_of)

    @cached_property
    def model(self) -> SemanticModel:
        return retail_model(self.fct_orders, self.fct_order_items, self.dim_customers, self.dim_products)
