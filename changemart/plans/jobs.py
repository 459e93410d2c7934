"""Named batch jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

The data folder holds the landed change records, heartbeats and snapshot
tables as ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changemart.plans import gold, silver
from changemart.plans.build import RetailBuild
from changemart.plans.layers import write_table
from changemart.plans.semantic_checks import validate
from changemart.session import new_run_folder, use_utc
from changemart.sources.records import envelope_metadata
from changemart.sources.tables import SourceTables

DEFAULT_HISTORY_AS_OF = "2026-11-15T00:00:00Z"


# Decoding and staging


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change metadata of every record of the four change topics."""
    use_utc(spark)
    return envelope_metadata(SourceTables(spark, data_dir).change_records())


def stg_customers_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers history: business columns, country name and change-data columns."""
    return RetailBuild(spark, data_dir).staged("customers")


def stg_products_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products history: business columns (raw category) and change-data columns."""
    return RetailBuild(spark, data_dir).staged("products")


def stg_orders_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders history: business columns (raw status) and change-data columns."""
    return RetailBuild(spark, data_dir).staged("orders")


def stg_order_items_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order-line history: business columns, line amount and change-data columns."""
    return RetailBuild(spark, data_dir).staged("order_items")


# Current state and history


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers: the newest event per customer unless it is a delete."""
    return RetailBuild(spark, data_dir).customers_current


def customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's profile, with the time in which it held."""
    return silver.customer_versions(RetailBuild(spark, data_dir).staged("customers", drop_copies=False))


def products_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products: the newest event per product unless it is a delete."""
    return RetailBuild(spark, data_dir).products_current


def orders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders: the newest event per order unless it is a delete, status normalized."""
    return RetailBuild(spark, data_dir).orders_current


def order_items_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines: the newest event per line unless it is a delete."""
    return RetailBuild(spark, data_dir).order_items_current


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's status timeline: one row per status change, with dwell seconds."""
    return RetailBuild(spark, data_dir).order_status_history


def current_state_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_HISTORY_AS_OF) -> DataFrame:
    """Current orders as they stood at ``as_of`` (commit time)."""
    build = RetailBuild(spark, data_dir)
    staged = silver.as_of_cut(build.staged("orders", drop_copies=False), as_of)
    return silver.current_state(staged, "orders")


# Star schema


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension: one row per live customer with full name and country name."""
    return RetailBuild(spark, data_dir).dim_customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension: one row per live product with a cleaned category."""
    return RetailBuild(spark, data_dir).dim_products


def order_value_from_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and value from the wide line-grain table, each order counted once."""
    return gold.order_value_from_wide(RetailBuild(spark, data_dir).wide_order_items_analytics)


# Published star-schema tables (written with their layout, then read back)


def _published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    build = RetailBuild(spark, data_dir)
    return write_table(spark, name, getattr(build, name), f"{new_run_folder(spark, name)}/{name}")


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact, written partitioned by order date and clustered within each day."""
    return _published(spark, data_dir, "fct_orders")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line fact, written partitioned by order date and clustered within each day."""
    return _published(spark, data_dir, "fct_order_items")


def fct_order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status-transition fact, written in integer ranges of customer_id."""
    return _published(spark, data_dir, "fct_order_status_transitions")


def wide_order_items_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide line-grain reporting table, written partitioned by order date."""
    return _published(spark, data_dir, "wide_order_items_analytics")


def semantic_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every declared entity, dimension and metric on the star schema."""
    return validate(RetailBuild(spark, data_dir).model)
