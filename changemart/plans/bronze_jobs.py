"""Jobs over the Bronze change history: capture lag, compaction and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.operators.state import descending_events
from changemart.schemas import ENTITIES, EVENT_ORDER
from changemart.session import new_run_folder, use_utc
from changemart.sources.records import envelope_metadata
from changemart.sources.tables import SourceTables
from changemart.streaming import jobs as stream_jobs
from changemart.tables.layout import write_clustered
from changemart.tables.publish import VersionedTables

DEFAULT_RETENTION_AS_OF = "2027-01-05"
RETENTION_DAYS = 60


def capture_latency_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lag (commit to capture) per topic and hour of commit time."""
    use_utc(spark)
    meta = envelope_metadata(SourceTables(spark, data_dir).change_records()).filter(
        F.col("source_ts_ms").isNotNull()
    )
    lag = F.col("processing_latency_ms")
    return meta.groupBy("kafka_topic", F.date_trunc("hour", "source_event_at").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.avg(lag).cast("double").alias("avg_latency_ms"),
        F.max(lag).alias("max_latency_ms"),
        F.count_if(lag > 60000).alias("over_minute_count"),
    )


def compact_bronze(spark: SparkSession, store: VersionedTables, bronze: DataFrame, entity: str) -> DataFrame:
    """Write a sorted, clustered copy of a Bronze table as a new version and switch readers to it.

    The streamed table is only read, never rewritten: its files stay under the
    stream's commit log. Rows keep their daily partitions and are ordered
    within each day by the entity's cluster keys.
    """
    spec = ENTITIES[entity]
    version = store.new_version()
    path = store.table_path(version, f"bronze_{entity}")
    columns = bronze.columns
    with_day = bronze.withColumn("source_event_date", F.to_date("source_event_at"))
    write_clustered(with_day, path, "source_event_date", spec.cluster_by, "cdc_event_id")
    store.publish(version)
    return store.read(f"bronze_{entity}").select(*columns)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders history, then rewrite it sorted and clustered under a new version."""
    bronze = stream_jobs.bronze_orders(spark, data_dir)
    store = VersionedTables(spark, new_run_folder(spark, "bronze_compacted"))
    return compact_bronze(spark, store, bronze, "orders")


def retained_history(
    bronze: DataFrame, key: str, as_of: str | dt.date = DEFAULT_RETENTION_AS_OF, days: int = RETENTION_DAYS
) -> DataFrame:
    """Rows newer than ``as_of`` minus ``days``, plus each key's newest row whatever its age.

    Keeping the newest row per key means current state rebuilt from the kept
    rows equals current state from the full history. Newest rows are found on the
    ordering columns alone; whole rows are looked up only among the expired ones.
    """
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), days)
    recent = F.coalesce(F.to_date("source_event_at") > cutoff, F.lit(False))
    newest = (
        bronze.select(key, *EVENT_ORDER, "kafka_partition", "cdc_event_id")
        .withColumn("_rank", F.row_number().over(descending_events(key)))
        .filter((F.col("_rank") == 1) & ~recent)
    )
    expired = bronze.filter(~recent).join(newest.select("cdc_event_id"), "cdc_event_id", "left_semi")
    return bronze.filter(recent).unionByName(expired)


def partition_retention(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_RETENTION_AS_OF) -> DataFrame:
    """Opt-in expiry of the orders history older than 60 days, rewritten as a new version."""
    bronze = stream_jobs.bronze_orders(spark, data_dir)
    kept = retained_history(bronze, "order_id", as_of)
    store = VersionedTables(spark, new_run_folder(spark, "bronze_retained"))
    return compact_bronze(spark, store, kept, "orders")


def capture_record_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture health per topic: landed copies and re-sent changes.

    A landed copy repeats a record at the same (topic, partition, offset); a
    re-sent change repeats a change (same key, operation and log position) at
    a new offset, as a capture restart does. Copies are dropped by Bronze;
    re-sent changes are kept as their own rows, so they show up here.
    """
    use_utc(spark)
    records = SourceTables(spark, data_dir).change_records()
    meta = envelope_metadata(records)
    per_record = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_copies"))
    landed = per_record.groupBy(F.col("topic").alias("kafka_topic")).agg(
        F.sum("_copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.col("_copies") - 1).alias("landed_copies"),
    )
    changes = meta.groupBy("kafka_topic", "entity_id", "operation", "source_lsn").agg(
        F.count(F.lit(1)).alias("_offsets")
    )
    resent = changes.groupBy("kafka_topic").agg(
        F.sum(F.col("_offsets") - 1).alias("resent_changes"),
        F.count_if(F.col("_offsets") > 1).alias("changes_resent"),
    )
    return landed.join(resent, "kafka_topic", "left").select(
        "kafka_topic",
        "records",
        "distinct_records",
        "landed_copies",
        F.coalesce(F.col("resent_changes"), F.lit(0)).alias("resent_changes"),
        F.coalesce(F.col("changes_resent"), F.lit(0)).alias("changes_resent"),
    )
