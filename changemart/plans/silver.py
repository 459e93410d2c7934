"""Silver: current state per key (SCD type 1) and the order status timeline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.functions.cdc import processing_time
from changemart.functions.dates import seconds_between
from changemart.functions.text import history_status, normalize_order_status, transition_type
from changemart.operators.state import ascending_events, drop_landed_copies, keep_changes, latest_per_key, timeline
from changemart.schemas import CURRENT_LINEAGE_COLUMNS, ENTITIES


def _lineage(ingested_at=None) -> dict:
    return {
        "latest_cdc_event_id": F.col("cdc_event_id"),
        "latest_cdc_operation_code": F.col("cdc_operation"),
        "latest_cdc_operation_name": F.col("cdc_operation_name"),
        "latest_source_lsn": F.col("source_lsn"),
        "last_changed_at": F.col("source_event_at"),
        "ingested_at": processing_time(ingested_at),
    }


def current_columns(entity: str) -> list[str]:
    spec = ENTITIES[entity]
    business = spec.column_names
    if entity == "customers":
        business = [("country_name" if c == "country" else c) for c in business]
    if entity == "order_items":
        i = business.index("unit_price") + 1
        business = business[:i] + ["line_amount"] + business[i:]
    return [*business, *CURRENT_LINEAGE_COLUMNS]


def current_state(staged: DataFrame, entity: str, ingested_at=None) -> DataFrame:
    """Latest live row per key of an entity's staged history.

    Orders get their status normalized. Staged rows may still hold landed
    copies: the latest-per-key ranking is indifferent to them.
    """
    return current_rows(latest_per_key(staged, ENTITIES[entity].key), entity, ingested_at)


def current_rows(latest: DataFrame, entity: str, ingested_at=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current-state columns, and those named in ``extra``, of staged events that are the latest of their keys."""
    derived = _lineage(ingested_at)
    if entity == "orders":
        derived["status"] = normalize_order_status(F.col("status"))
    return latest.select(*[derived.get(c, F.col(c)).alias(c) for c in (*current_columns(entity), *extra)])


def as_of_cut(staged: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Staged events committed at or before ``as_of``; later ones are ignored."""
    moment = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)
    return staged.filter(F.col("source_event_at") <= moment)


HISTORY_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "previous_status",
    "order_status",
    "transition_sequence",
    "previous_status_started_at",
    "status_started_at",
    "seconds_in_previous_status",
    "transition_type",
    "total_amount",
    "created_at",
    "updated_at",
    "cdc_event_id",
    "cdc_operation_code",
    "cdc_operation_name",
    "source_lsn",
    "ingested_at",
    "processing_latency_ms",
]


def order_status_history(staged_orders: DataFrame, copies_removed: bool = False, ingested_at=None) -> DataFrame:
    """One row per status change of each order, deletes shown as DELETED.

    Copies are removed, repeats collapsed and the timeline numbered over one
    shuffle by order_id and one sort; pass ``copies_removed=True`` when the
    input is already one row per record.
    """
    events = staged_orders if copies_removed else drop_landed_copies(staged_orders, "order_id")
    kept = keep_changes(
        events, "order_id", history_status(F.col("is_deleted"), F.col("status")), "order_status"
    )
    rows = timeline(kept, "order_id", "order_status", "source_event_at")
    derived = {
        "previous_status": F.col("previous_order_status"),
        "previous_status_started_at": F.col("previous_started_at"),
        "status_started_at": F.col("source_event_at"),
        "seconds_in_previous_status": seconds_between(
            F.col("previous_started_at"), F.col("source_event_at")
        ),
        "transition_type": transition_type(F.col("previous_order_status"), F.col("is_deleted")),
        "cdc_event_id": F.md5(F.col("cdc_event_id")),
        "cdc_operation_code": F.col("cdc_operation"),
        "ingested_at": processing_time(ingested_at),
    }
    return rows.select(*[derived.get(c, F.col(c)).alias(c) for c in HISTORY_COLUMNS])


PROFILE_COLUMNS = ("first_name", "last_name", "email", "country_name")


def customer_versions(staged_customers: DataFrame) -> DataFrame:
    """Every version of each customer's profile, and when it held.

    A version starts with the event that brought it and ends with the next one
    that differs, deletes included. Copies and repeated changes add none. All
    steps use one shuffle by customer and one sort.
    """
    events = ascending_events("customer_id")
    exists = F.coalesce(F.col("cdc_operation") != "d", F.lit(False))
    states = staged_customers.withColumn("_profile", F.when(exists, F.struct(*PROFILE_COLUMNS)))
    starts = (
        states.withColumn("_number", F.row_number().over(events))
        .withColumn("_before", F.lag("_profile").over(events))
        .filter((F.col("_number") == 1) | ~F.col("_before").eqNullSafe(F.col("_profile")))
    )
    return (
        starts.withColumn("valid_to", F.lead("source_event_at").over(events))
        .withColumn("is_current", F.lead(F.lit(True)).over(events).isNull())
        .filter(F.col("_profile").isNotNull())
        .select(
            "customer_id",
            F.row_number().over(events).alias("version_number"),
            *PROFILE_COLUMNS,
            F.col("source_event_at").alias("valid_from"),
            "valid_to",
            "is_current",
        )
    )
