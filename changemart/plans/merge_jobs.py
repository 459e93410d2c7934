"""Bring published tables up to date with new changes, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.plans.build import RetailBuild
from changemart.plans.silver import current_rows
from changemart.schemas import ENTITIES
from changemart.session import new_run_folder
from changemart.tables.latest import LatestEvents

DEFAULT_CUTOFF = "2026-11-21T14:21:00Z"


def current_orders_store(spark: SparkSession, root: str, buckets: int = 64) -> LatestEvents:
    return LatestEvents(spark, root, ENTITIES["orders"].key, buckets)


def published_current_orders(store: LatestEvents, staged_schema) -> DataFrame:
    """Current orders as last merged: the stored events that are not deletes."""
    return current_rows(store.read(staged_schema).filter(~F.col("is_deleted")), "orders")


def merge_orders(store: LatestEvents, staged: DataFrame) -> DataFrame:
    """Merge staged order changes into the published current orders; one row per order that changed.

    ``action`` is insert (current only after the merge), delete (only before) or update
    (both, with another latest event). Orders created and deleted by the same merge have
    no row. Merging the same changes again changes nothing.
    """
    changed = store.merge(staged)
    was, is_ = (F.coalesce(~F.col(f"{event}.is_deleted"), F.lit(False)) for event in ("old", "new"))
    action = F.when(was & is_, "update").when(is_, "insert").when(was, "delete")
    reported = changed.select(action.alias("action"), "new.*").filter("action is not null")
    current = current_rows(reported, "orders", extra=("action",))
    only_current = lambda c: F.when(F.col("action") != "delete", F.col(c)).alias(c)
    return current.select(
        "order_id", "action", *map(only_current, ("latest_cdc_event_id", "status", "total_amount", "last_changed_at"))
    )


def merge_current_orders(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Publish current orders as of ``cutoff`` (arrival time), merge what arrived later, and report what changed."""
    staged = RetailBuild(spark, data_dir).staged("orders", drop_copies=False)
    store = current_orders_store(spark, new_run_folder(spark, "current_orders"))
    arrived_before = F.col("kafka_timestamp") <= F.lit(cutoff).cast("timestamp")
    merge_orders(store, staged.filter(arrived_before))
    return merge_orders(store, staged.filter(~arrived_before))
