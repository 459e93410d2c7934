"""Five-minute event-time order metrics, shared by the stream and the batch rebuild.

Order change events and heartbeats are merged into one event stream. A window
has a row as soon as it holds any event; only new orders (operation 'c') are
counted, so snapshot reads, updates and deletes merely open windows, and
heartbeats let windows close when no order arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemart.functions.cdc import processing_time
from changemart.schemas import AMOUNT

WINDOW = "5 minutes"
WATERMARK_DELAY = "30 seconds"

METRIC_COLUMNS = [
    "window_start",
    "window_end",
    "order_count",
    "gross_revenue",
    "average_order_value",
    "unique_customers",
    "watermark_advanced_at",
    "metric_generated_at",
]


def order_metric_events(order_changes: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Order events and heartbeats as one stream of (kind, operation, customer, amount, time).

    ``order_changes`` has Bronze order columns; ``heartbeats`` has
    ``heartbeat_event_at``. Works on batch and streaming inputs.
    """
    orders = order_changes.select(
        F.lit("order").alias("event_kind"),
        "operation",
        "customer_id",
        F.col("total_amount").cast(AMOUNT).alias("total_amount"),
        "source_event_at",
    )
    beats = heartbeats.select(
        F.lit("heartbeat").alias("event_kind"),
        F.col("heartbeat_event_at").alias("source_event_at"),
    )
    return orders.unionByName(beats, allowMissingColumns=True)


def _is_new_order() -> Column:
    return (F.col("event_kind") == "order") & (F.col("operation") == "c")


def _revenue(new: Column) -> Column:
    return F.sum(F.when(new, F.col("total_amount")).otherwise(F.lit(0).cast(AMOUNT)))


def _last_heartbeat(event_at: str) -> Column:
    return F.max(F.when(F.col("event_kind") == "heartbeat", F.col(event_at)))


def streamed_window_aggregates(events: DataFrame, window: str, event_at: str) -> DataFrame:
    """The metrics of each window of a stream, from events that carry their ``window``.

    Streaming aggregation has no distinct count. So events are first aggregated per window
    and customer, then per window: a state row stays small however many customers order.
    """
    new = _is_new_order()
    per_customer = events.groupBy(window, F.when(new, F.col("customer_id")).alias("_customer")).agg(
        F.count_if(new).alias("_orders"),
        _revenue(new).alias("_revenue"),
        F.count(F.when(new, F.col("total_amount"))).alias("_amounts"),
        _last_heartbeat(event_at).alias("_heartbeat"),
    )
    # Of these types, a quotient has six decimal places, like an average of amounts.
    mean = F.sum("_revenue").cast("decimal(36,2)") / F.nullif(F.sum("_amounts"), F.lit(0)).cast("decimal(20,0)")
    return per_customer.groupBy(window).agg(
        F.sum("_orders").alias("order_count"),
        F.sum("_revenue").cast("decimal(31,2)").alias("gross_revenue"),
        mean.cast("decimal(31,2)").alias("average_order_value"),
        F.count("_customer").alias("unique_customers"),
        F.max("_heartbeat").alias("watermark_advanced_at"),
    )


def window_metrics(events: DataFrame, generated_at=None) -> DataFrame:
    """One row per five-minute window [start, start + 5 min) holding any event.

    ``generated_at`` fixes the emission time (default: the wall clock).
    """
    new = _is_new_order()
    grouped = events.groupBy(F.window("source_event_at", WINDOW).alias("w")).agg(
        F.count_if(new).alias("order_count"),
        _revenue(new).cast("decimal(31,2)").alias("gross_revenue"),
        F.avg(F.when(new, F.col("total_amount"))).cast("decimal(31,2)").alias("average_order_value"),
        F.count_distinct(F.when(new, F.col("customer_id"))).alias("unique_customers"),
        _last_heartbeat("source_event_at").alias("watermark_advanced_at"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "order_count",
        "gross_revenue",
        "average_order_value",
        "unique_customers",
        "watermark_advanced_at",
        processing_time(generated_at).alias("metric_generated_at"),
    )
