"""Streaming DataFrames for the real-time job, and helpers to start and finish them.

Record copies (same topic, partition and offset) are removed with bounded
state. Histories keep no streaming state at all, only the highest stored offset of
every topic partition: records beyond it are new and appended as they come, others
are compared with the stored rows of their days, so a record is appended once however
late it or its copy arrives. The window-metric stream keeps identities per
five-minute window, and forgets them when the window closes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from changemart.operators.windows import WATERMARK_DELAY, WINDOW, streamed_window_aggregates
from changemart.schemas import DEFAULT_HEARTBEAT_TOPIC, DEFAULT_TOPIC_PREFIX, ENTITIES
from changemart.sources.records import STORED_IDENTITY, bronze_columns, decode_changes, decode_heartbeats

PRODUCTION_TRIGGER = {"processingTime": "15 seconds"}
CATCH_UP_TRIGGER = {"availableNow": True}


def bronze_stream(records: DataFrame, entity: str, topic_prefix: str = DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """An entity's typed change rows plus the date partition column; copies go when it is appended."""
    spec = ENTITIES[entity]
    own = records.filter(F.col("topic") == spec.topic(topic_prefix))
    return decode_changes(own, spec, topic_prefix).withColumn("source_event_date", F.to_date("source_event_at"))


def heartbeat_stream(records: DataFrame, topic: str = DEFAULT_HEARTBEAT_TOPIC) -> DataFrame:
    """Decoded heartbeats plus the date partition column; copies go when they are appended."""
    decoded = decode_heartbeats(records.filter(F.col("topic") == topic))
    return decoded.withColumn("heartbeat_date", F.to_date("heartbeat_event_at"))


def order_metrics_stream(
    order_records: DataFrame,
    heartbeat_records: DataFrame,
    topic_prefix: str = DEFAULT_TOPIC_PREFIX,
    heartbeat_topic: str = DEFAULT_HEARTBEAT_TOPIC,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Closed five-minute windows of order metrics, from order records and heartbeats.

    One watermark, placed after the union of both inputs, drives the windows:
    when orders fall silent, heartbeats alone advance event time and close
    windows. Each window is emitted once, after the watermark passes its end;
    events for an already closed window are dropped from the metrics, while an
    event behind the watermark whose window is still open still counts.
    Record copies are removed per window, so that state is dropped together
    with the window it belongs to.
    """
    spec = ENTITIES["orders"]
    orders = decode_changes(order_records.filter(F.col("topic") == spec.topic(topic_prefix)), spec, topic_prefix)
    order_events = orders.select(
        F.lit("order").alias("event_kind"),
        "operation",
        "customer_id",
        "total_amount",
        "source_event_at",
        F.col("kafka_partition").alias("_partition"),
        F.col("kafka_offset").alias("_offset"),
    )
    beats = decode_heartbeats(heartbeat_records.filter(F.col("topic") == heartbeat_topic)).select(
        F.lit("heartbeat").alias("event_kind"),
        F.col("heartbeat_event_at").alias("source_event_at"),
        F.col("kafka_partition").alias("_partition"),
        F.col("kafka_offset").alias("_offset"),
    )
    events = (
        order_events.unionByName(beats, allowMissingColumns=True)
        .withWatermark("source_event_at", delay)
        .withColumn("w", F.window("source_event_at", WINDOW))
        .withColumn("_event_at", F.timestamp_micros(F.unix_micros("source_event_at")))
        .drop("source_event_at")
        .dropDuplicates(["w", "event_kind", "_partition", "_offset"])
    )
    return streamed_window_aggregates(events, "w", "_event_at").select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "order_count",
        "gross_revenue",
        "average_order_value",
        "unique_customers",
        "watermark_advanced_at",
        F.current_timestamp().alias("metric_generated_at"),
        F.to_date(F.col("w.start")).alias("window_date"),
    )


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a sink has written; no rows if nothing has arrived yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start_parquet_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: str | None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table; the checkpoint makes restarts exactly-once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or PRODUCTION_TRIGGER)).start(path)


def start_history_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    day: str,
    identity: tuple[str, ...] = STORED_IDENTITY,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append every record of a stream to a Parquet table once, partitioned by the column ``day``.

    ``identity`` names the columns that tell records apart, the offset last. The cost of a
    micro-batch is that of its own rows: only records whose offset is not beyond the
    highest stored one of their topic partition may be stored already (copies, late
    records, a batch run again after a failure). Copies carry the same commit time, so
    these are looked up among the stored rows of their own days. The highest offsets are
    read from the table once, when the query starts.
    """
    schema, place, offset = df.schema, list(identity[:-1]), identity[-1]
    highest: dict[tuple, int] | None = None

    def append(batch: DataFrame, _: int) -> None:
        nonlocal highest
        spark = batch.sparkSession
        if highest is None:
            stored = stored_rows(spark, path, schema).groupBy(*place).agg(F.max(offset))
            highest = {tuple(at): last for *at, last in stored.collect()}
        rows = batch.dropDuplicates(list(identity)).persist()
        try:
            ranges = rows.groupBy(*place).agg(F.min(offset), F.max(offset)).collect()
            seen = F.lit(False)
            for *at, first, _last in ranges:
                if first <= highest.get(tuple(at), -1):
                    here = (F.col(c) == value for c, value in zip(place, at))
                    seen = seen | reduce(Column.__and__, here, F.col(offset) <= highest[tuple(at)])
            new = rows.filter(~seen)
            days = [r[0] for r in rows.filter(seen).select(day).distinct().collect()]
            if days:
                same_days = F.col(day).isin([d for d in days if d is not None]) | (F.col(day).isNull() & F.lit(None in days))
                stored = stored_rows(spark, path, schema).filter(same_days).select(*identity)
                new = new.unionByName(rows.filter(seen).join(stored, list(identity), "left_anti"))
            new.select(*schema.names).write.mode("append").partitionBy(day).parquet(path)
            highest.update({tuple(at): max(last, highest.get(tuple(at), -1)) for *at, _first, last in ranges})
        finally:
            rows.unpersist()

    writer = df.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or PRODUCTION_TRIGGER)).start()


def finish(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; if one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            for q in list(running):
                if q.awaitTermination(1):  # raises what the query failed with
                    running.remove(q)
    finally:
        for q in running:
            q.stop()


def bronze_output_columns(entity: str) -> list[str]:
    return bronze_columns(ENTITIES[entity])
