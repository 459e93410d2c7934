"""Batch jobs over event time: merged window events, and window rebuilds.

The stream closes each five-minute window once the watermark passes it. These
jobs recompute the same windows from the stored histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.operators.windows import (
    METRIC_COLUMNS,
    WINDOW,
    order_metric_events as merge_events,
    window_metrics,
)
from changemart.plans.build import RetailBuild
from changemart.session import dataset_folder, use_utc
from changemart.sources.records import decode_heartbeats
from changemart.sources.tables import SourceTables
from changemart.schemas import DEFAULT_HEARTBEAT_TOPIC
from changemart.streaming.repairs import RepairedTable

WINDOW_TABLE = "order_metrics_5m"
WINDOW_SCHEMA = """
    window_start timestamp, window_end timestamp, order_count long, gross_revenue decimal(31,2),
    average_order_value decimal(31,2), unique_customers long, watermark_advanced_at timestamp,
    metric_generated_at timestamp, window_date date
"""


def heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded heartbeats, one per record.

    Copies are removed after decoding: every decoded column is fixed-width, so
    Spark hash-aggregates them instead of sorting the raw JSON text.
    """
    records = SourceTables(spark, data_dir).heartbeat_records()
    decoded = decode_heartbeats(records.filter(F.col("topic") == DEFAULT_HEARTBEAT_TOPIC))
    return decoded.dropDuplicates(["kafka_partition", "kafka_offset"])


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = RetailBuild(spark, data_dir).bronze("orders", drop_copies=False)
    orders = orders.dropDuplicates(["kafka_topic", "kafka_partition", "kafka_offset"])
    return merge_events(orders, heartbeats(spark, data_dir))


def order_metric_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order change events and heartbeats merged into one tagged event table."""
    use_utc(spark)
    return _events(spark, data_dir)


def rebuild_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five-minute window holding any event, open windows included."""
    use_utc(spark)
    return window_metrics(_events(spark, data_dir))


def window_table(spark: SparkSession, folder: str) -> RepairedTable:
    """The window metrics that the real-time job writes under ``folder``, and their repairs."""
    schema = T.StructType.fromDDL(WINDOW_SCHEMA)
    streamed = f"{folder}/{WINDOW_TABLE}"
    return RepairedTable(spark, streamed, f"{streamed}_repairs", schema, "window_start", "window_date", "metric_generated_at")


def repair_windows(table: RepairedTable, metrics: DataFrame) -> DataFrame:
    """Replace the days present in ``metrics`` for all readers of the window table; returns the stored rows."""
    return table.repair(metrics.withColumn("window_date", F.to_date("window_start"))).select(*METRIC_COLUMNS)


def order_metrics_5m_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the window table from the stored histories, replacing the rebuilt days."""
    use_utc(spark)
    table = window_table(spark, dataset_folder(spark, "order_metrics_5m_rebuild", data_dir))
    return repair_windows(table, rebuild_window_metrics(spark, data_dir))
