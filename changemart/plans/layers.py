"""Layer-by-layer build: staging, Silver, Gold, each written in full and read back.

Each layer is built from the written tables of the layer before it, so a
layer's checks and the next layer read Parquet instead of re-deriving the whole
lineage from the change log, and a lost executor recomputes at most one layer.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from changemart.functions.dates import time_spine_daily
from changemart.plans import gold, silver
from changemart.plans.build import DEFAULT_SPINE_AS_OF, RetailBuild
from changemart.tables.layout import read_partitioned, write_clustered, write_range_partitioned

LAYER_MODELS = {
    "staging": ("stg_customers_cdc", "stg_products_cdc", "stg_orders_cdc", "stg_order_items_cdc"),
    "silver": (
        "customers_current",
        "products_current",
        "orders_current",
        "order_items_current",
        "order_status_history",
    ),
    "gold": (
        "dim_customers",
        "dim_products",
        "fct_orders",
        "fct_order_items",
        "fct_order_status_transitions",
        "wide_order_items_analytics",
        "time_spine_daily",
    ),
}
LAYERS = tuple(LAYER_MODELS)

STAGED_ENTITY = {
    "stg_customers_cdc": "customers",
    "stg_products_cdc": "products",
    "stg_orders_cdc": "orders",
    "stg_order_items_cdc": "order_items",
}


@dataclass(frozen=True)
class Layout:
    """How a published table is laid out on storage."""

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    unique_key: str | None = None
    integer_range: tuple[int, int, int] | None = None  # (start, end, interval)


LAYOUTS = {
    "fct_orders": Layout("order_date", ("customer_id", "order_status"), "order_id"),
    "fct_order_items": Layout("order_date", ("customer_id", "product_id", "order_status"), "order_item_id"),
    "fct_order_status_transitions": Layout(
        "customer_id",
        ("status_started_at", "new_order_status", "transition_type"),
        "order_status_transition_id",
        integer_range=(1, 140001, 10000),
    ),
    "wide_order_items_analytics": Layout(
        "order_date", ("order_id", "customer_id", "product_id", "order_status"), "order_item_id"
    ),
}


def build_layer(
    layer: str,
    spark: SparkSession,
    data_dir: str,
    upstream: dict[str, DataFrame],
    spine_as_of: str = DEFAULT_SPINE_AS_OF,
    ingested_at=None,
) -> dict[str, DataFrame]:
    """The lazy tables of one layer, from the written tables of the layers before it.

    ``ingested_at`` fixes the processing-time columns (default: the wall clock).
    """
    if layer == "staging":
        build = RetailBuild(spark, data_dir, ingested_at=ingested_at)
        return {m: build.staged(e) for m, e in STAGED_ENTITY.items()}
    if layer == "silver":
        at = ingested_at
        return {
            "customers_current": silver.current_state(upstream["stg_customers_cdc"], "customers", at),
            "products_current": silver.current_state(upstream["stg_products_cdc"], "products", at),
            "orders_current": silver.current_state(upstream["stg_orders_cdc"], "orders", at),
            "order_items_current": silver.current_state(upstream["stg_order_items_cdc"], "order_items", at),
            "order_status_history": silver.order_status_history(
                upstream["stg_orders_cdc"], copies_removed=True, ingested_at=at
            ),
        }
    if layer == "gold":
        fo = gold.fct_orders(upstream["orders_current"])
        foi = gold.fct_order_items(upstream["order_items_current"], upstream["orders_current"])
        dc = gold.dim_customers(upstream["customers_current"])
        dp = gold.dim_products(upstream["products_current"])
        return {
            "dim_customers": dc,
            "dim_products": dp,
            "fct_orders": fo,
            "fct_order_items": foi,
            "fct_order_status_transitions": gold.fct_order_status_transitions(upstream["order_status_history"]),
            "wide_order_items_analytics": gold.wide_order_items_analytics(
                upstream["order_items_current"], fo, dc, dp
            ),
            "time_spine_daily": time_spine_daily(spark, spine_as_of),
        }
    raise ValueError(layer)


def write_table(spark: SparkSession, name: str, df: DataFrame, path: str, with_layout: bool = True) -> DataFrame:
    """Write one table in full and return the written rows.

    ``with_layout=False`` writes plain Parquet, for scratch copies that only
    cut lineage (checks read them once) and need no clustering.
    """
    layout = LAYOUTS.get(name) if with_layout else None
    if layout is None:
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    if layout.integer_range:
        start, end, interval = layout.integer_range
        write_range_partitioned(
            df, path, layout.partition_by, start, end, interval, layout.cluster_by, layout.unique_key
        )
        return spark.read.parquet(path).select(*df.columns)
    write_clustered(df, path, layout.partition_by, layout.cluster_by, layout.unique_key)
    return read_partitioned(spark, path, df.schema, df.columns)


def write_layer(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, with_layout: bool = True
) -> dict[str, DataFrame]:
    """Write a layer's tables, each as its own Spark job, submitted together.

    The tables of one layer do not depend on each other, so their jobs run
    side by side and share the cluster instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {
            name: pool.submit(write_table, spark, name, df, f"{folder}/{name}", with_layout)
            for name, df in tables.items()
        }
        return {name: f.result() for name, f in futures.items()}
