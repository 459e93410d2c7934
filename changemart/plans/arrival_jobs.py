"""What the order of arrival does to live metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changemart.operators.windows import WATERMARK_DELAY, WINDOW
from changemart.plans.build import RetailBuild
from changemart.plans.event_time import heartbeats


def with_closing_time(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Add ``closed_before``: windows that end by then had closed when the event arrived.

    That is the latest ``event_at`` among all events that arrived (``arrived_at``) earlier, less
    the delay; NULL for the first. The running maximum is taken within every minute of
    arrival, and over one row per minute for what came before, so no task sees
    the whole log.
    """
    cut = events.withColumn("_minute", F.date_trunc("minute", "arrived_at"))
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (
        cut.groupBy("_minute").agg(F.max("event_at").alias("_latest"))
        .select("_minute", F.max("_latest").over(earlier).alias("_before"))
    )
    within = Window.partitionBy("_minute").orderBy(F.unix_micros("arrived_at")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn("_within", F.max("event_at").over(within))
        .join(minutes, "_minute")
        .withColumn("closed_before", F.greatest("_within", "_before") - F.expr(f"interval '{delay}'"))
        .drop("_minute", "_within", "_before")
    )


def orders_missed_by_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that the live metrics never counted, since they arrived after their window had closed.

    An order that was also recorded in time is not listed. The columns describe the first
    arrival of the order.
    """
    build = RetailBuild(spark, data_dir)
    orders = build.bronze("orders", drop_copies=False).dropDuplicates(["kafka_topic", "kafka_partition", "kafka_offset"])
    place = ("kafka_partition", "kafka_offset")
    events = orders.select(
        "order_id", "total_amount", F.col("operation") == "c", *place, F.col("source_event_at"), F.col("kafka_timestamp")
    ).toDF("order_id", "total_amount", "is_new", *place, "event_at", "arrived_at")
    beats = heartbeats(spark, data_dir).select(F.col("heartbeat_event_at").alias("event_at"), F.col("kafka_timestamp").alias("arrived_at"))
    window = F.window("event_at", WINDOW)
    new = (
        with_closing_time(events.unionByName(beats, allowMissingColumns=True))
        .filter("is_new and order_id is not null and event_at is not null")
        .withColumn("window", window)
        .withColumn("is_late", F.coalesce(F.col("window.end") <= F.col("closed_before"), F.lit(False)))
    )
    first = F.min(F.struct("arrived_at", *place, "event_at", F.col("window.start").alias("window_start"), "total_amount"))
    return new.groupBy("order_id").agg(F.bool_and("is_late").alias("missed"), first.alias("first")).filter("missed").select(
        "order_id", F.col("first.event_at").alias("source_event_at"), "first.window_start", "first.arrived_at", "first.total_amount"
    )
