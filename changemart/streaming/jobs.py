"""Streaming jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

Each job streams the landed record tables of the folder as file streams (the
same columns a Kafka source yields), catches up with an ``availableNow``
trigger, and returns what its sink committed. Sinks and checkpoints go to a
fresh folder under the shared root; in production the same queries run with
``PRODUCTION_TRIGGER`` against the topics.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.operators.windows import METRIC_COLUMNS, WINDOW, order_metric_events as merge_events, window_metrics
from changemart.plans.event_time import heartbeats as decoded_heartbeats, order_metric_events
from changemart.schemas import DEFAULT_HEARTBEAT_TOPIC, DEFAULT_TOPIC_PREFIX, ENTITIES, RECORD_SCHEMA
from changemart.session import new_run_folder, use_utc
from changemart.sources.tables import CHANGE_RECORDS, HEARTBEAT_RECORDS, SourceTables, kafka_records
from changemart.streaming.queries import (
    CATCH_UP_TRIGGER,
    PRODUCTION_TRIGGER,
    bronze_output_columns,
    bronze_stream,
    finish,
    heartbeat_stream,
    order_metrics_stream,
    start_history_sink,
    start_parquet_sink,
    stored_rows,
)

HEARTBEAT_COLUMNS = ["ts_ms", "heartbeat_event_at", "kafka_partition", "kafka_offset", "kafka_timestamp"]
#: Records of a landed file.
FILE_RECORDS = 50_000
SINKS = ("bronze_customers", "bronze_products", "bronze_orders", "bronze_order_items", "order_metrics_5m")


def _bronze(spark: SparkSession, data_dir: str, entity: str, trigger: dict | None = None) -> DataFrame:
    use_utc(spark)
    folder = new_run_folder(spark, f"bronze_{entity}")
    stream = bronze_stream(SourceTables(spark, data_dir).stream(CHANGE_RECORDS), entity)
    q = start_history_sink(
        stream, f"{folder}/table", f"{folder}/_checkpoint", "source_event_date", trigger=trigger or CATCH_UP_TRIGGER
    )
    finish([q])
    return stored_rows(spark, f"{folder}/table", stream.schema).select(*bronze_output_columns(entity))


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders topic into its append-only typed change history."""
    return _bronze(spark, data_dir, "orders")


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customers topic into its append-only typed change history."""
    return _bronze(spark, data_dir, "customers")


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the products topic into its append-only typed change history."""
    return _bronze(spark, data_dir, "products")


def bronze_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order items topic into its append-only typed change history, with line amounts."""
    return _bronze(spark, data_dir, "order_items")


def heartbeat_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the heartbeat topic into decoded event times, one row per record."""
    use_utc(spark)
    folder = new_run_folder(spark, "heartbeats")
    stream = heartbeat_stream(SourceTables(spark, data_dir).stream(HEARTBEAT_RECORDS))
    q = start_history_sink(
        stream, f"{folder}/table", f"{folder}/_checkpoint", "heartbeat_date",
        identity=("kafka_partition", "kafka_offset"), trigger=CATCH_UP_TRIGGER,
    )
    finish([q])
    return stored_rows(spark, f"{folder}/table", stream.schema).select(*HEARTBEAT_COLUMNS)


def _streamed_windows(changes: DataFrame, heartbeats: DataFrame, folder: str) -> DataFrame:
    stream = order_metrics_stream(changes, heartbeats)
    finish([start_parquet_sink(stream, f"{folder}/table", f"{folder}/_checkpoint", "window_date", CATCH_UP_TRIGGER)])
    return stored_rows(changes.sparkSession, f"{folder}/table", stream.schema).select(*METRIC_COLUMNS)


def order_metrics_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream closed five-minute order-metric windows from order records and heartbeats."""
    src = SourceTables(use_utc(spark), data_dir)
    return _streamed_windows(src.stream(CHANGE_RECORDS), src.stream(HEARTBEAT_RECORDS), new_run_folder(spark, "order_metrics_5m"))


def land_by_arrival(
    spark: SparkSession, data_dir: str, folder: str, batches: int, file_records: int = FILE_RECORDS
) -> DataFrame:
    """Land order records and heartbeats by arrival, and stream them in ``batches`` micro-batches.

    Every micro-batch takes the same number of files, of about ``file_records`` records each, so that
    its tasks stay small however long the log is.
    """
    src = SourceTables(spark, data_dir)
    orders = src.change_records().filter(F.col("topic") == ENTITIES["orders"].topic(DEFAULT_TOPIC_PREFIX))
    log = orders.unionByName(src.heartbeat_records()).withColumn("_at", F.unix_micros("timestamp"))
    parts = [i / batches for i in range(1, batches)]
    bounds = log.approxQuantile("_at", parts, 0.001)
    number = sum(((F.col("_at") > bound).cast("int") for bound in bounds), F.lit(0))
    log.withColumn("_batch", number).drop("_at").write.partitionBy("_batch").parquet(f"{folder}/sorted")
    kinds = T.StructType([*RECORD_SCHEMA, T.StructField("_batch", T.IntegerType())])
    in_order = spark.read.schema(kinds).parquet(f"{folder}/sorted")
    files = max(1, in_order.count() // (batches * file_records))
    for i in range(len(bounds) + 1):  # a file stream takes files in the order of their times
        in_order.filter(F.col("_batch") == i).drop("_batch").repartition(files).write.mode("append").parquet(f"{folder}/log")
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files).parquet(f"{folder}/log")


def late_event_handling(spark: SparkSession, data_dir: str, batches: int = 12) -> DataFrame:
    """Per window, the new orders in the streamed history and those that the streamed metrics counted.

    Orders and heartbeats are streamed in several micro-batches, by arrival. The metrics leave
    out orders that arrive after their window has closed; the history keeps them.
    Windows that are still open have no streamed count yet.
    """
    use_utc(spark)
    folder = new_run_folder(spark, "late_events")
    arriving = land_by_arrival(spark, data_dir, folder, batches)
    streamed = _streamed_windows(arriving, arriving, f"{folder}/windows")
    landed = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{folder}/log")
    history = bronze_stream(landed, "orders")
    finish([
        start_history_sink(history, f"{folder}/orders", f"{folder}/_orders", "source_event_date", trigger=CATCH_UP_TRIGGER)
    ])
    kept = window_metrics(merge_events(stored_rows(spark, f"{folder}/orders", history.schema), decoded_heartbeats(spark, data_dir)))
    return kept.join(streamed.select("window_start", F.col("order_count").alias("streamed_order_count")), "window_start", "left").select(
        "window_start",
        "window_end",
        F.col("order_count").alias("history_order_count"),
        "streamed_order_count",
        (F.col("order_count") - F.col("streamed_order_count")).alias("late_order_count"),
    )


def idle_source_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows the stream closed although no order arrived in them, on heartbeats alone."""
    kinds = order_metric_events(spark, data_dir).groupBy(F.window("source_event_at", WINDOW).start.alias("window_start")).agg(
        F.count_if(F.col("event_kind") == "order").alias("order_events"),
        F.count_if(F.col("event_kind") == "heartbeat").alias("heartbeat_events"),
    )
    closed = order_metrics_5m(spark, data_dir).select("window_start", "window_end", "watermark_advanced_at")
    return closed.join(kinds.filter("order_events = 0"), "window_start")


def fan_out(
    spark: SparkSession, records: Callable[[str], DataFrame], folder: str, trigger: dict | None = None
) -> dict[str, str]:
    """Run the five sinks of the real-time job, each with its own checkpoint.

    ``records`` opens the stream of one topic, from files or from Kafka; a sink
    reads no topic but those it needs. Order records feed both the
    orders history and the window metrics. With the catch-up trigger the call
    returns once every sink has committed all available input; running it again
    with the same folder resumes each sink from its checkpoint without loss or
    repeats. If a sink fails, the others are stopped and its error is raised.
    Returns each sink's table path.
    """
    use_utc(spark)
    trigger = trigger or CATCH_UP_TRIGGER
    paths = {sink: f"{folder}/{sink}" for sink in SINKS}
    checkpoints = {sink: f"{folder}/_checkpoints/{sink}" for sink in SINKS}
    queries = []
    for entity, spec in ENTITIES.items():
        sink = f"bronze_{entity}"
        stream = bronze_stream(records(spec.topic(DEFAULT_TOPIC_PREFIX)), entity)
        queries.append(start_history_sink(stream, paths[sink], checkpoints[sink], "source_event_date", trigger=trigger))
    metrics = order_metrics_stream(records(ENTITIES["orders"].topic(DEFAULT_TOPIC_PREFIX)), records(DEFAULT_HEARTBEAT_TOPIC))
    sink = "order_metrics_5m"
    queries.append(start_parquet_sink(metrics, paths[sink], checkpoints[sink], "window_date", trigger))
    finish(queries)
    return paths


def run_fanout(spark: SparkSession, data_dir: str, folder: str, trigger: dict | None = None) -> dict[str, str]:
    """`fan_out` over the record tables of a data folder, in which new files are picked up."""
    src = SourceTables(spark, data_dir)
    table = lambda topic: HEARTBEAT_RECORDS if topic == DEFAULT_HEARTBEAT_TOPIC else CHANGE_RECORDS
    return fan_out(spark, lambda topic: src.stream(table(topic)), folder, trigger)


def run_topic_fanout(spark: SparkSession, servers: str, folder: str, trigger: dict | None = None) -> dict[str, str]:
    """`fan_out` over the topics of a Kafka cluster: all changes, and heartbeats from now on."""
    start = lambda topic: "latest" if topic == DEFAULT_HEARTBEAT_TOPIC else "earliest"
    records = lambda topic: kafka_records(spark, servers, [topic], start(topic))
    return fan_out(spark, records, folder, trigger or PRODUCTION_TRIGGER)


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole real-time job to catch-up and count each sink's rows."""
    paths = run_fanout(spark, data_dir, new_run_folder(spark, "fanout"))
    counts = [
        stored_rows(spark, p, T.StructType()).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("sink_name"), "row_count"
        )
        for name, p in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)
