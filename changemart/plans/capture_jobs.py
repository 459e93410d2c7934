"""Jobs that watch change capture: silences, late arrivals, lost changes, and how the live figures differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.functions.cdc import is_delete
from changemart.operators.state import latest_per_key
from changemart.operators.windows import WINDOW
from changemart.plans.build import RetailBuild
from changemart.plans.event_time import heartbeats, rebuild_window_metrics
from changemart.plans.snapshot_jobs import DEFAULT_EXTRACT_AS_OF
from changemart.schemas import ENTITIES
from changemart.session import use_utc
from changemart.sources.records import RECORD_IDENTITY, drop_copies, parse_json
from changemart.sources.tables import SourceTables

HOUR_MS = 3_600_000
COMMIT_TIME = T.StructType().add("source", T.StructType().add("ts_ms", "long"))


def silences(beats: DataFrame, max_gap_ms: int) -> DataFrame:
    """``start`` and ``end`` of every gap of over ``max_gap_ms`` between consecutive values of ``ts_ms``.

    Each hour is sorted on its own; only the first and last value of the hours
    are then set in one row.
    """
    hours = beats.select("ts_ms", F.expr(f"ts_ms div {HOUR_MS}").alias("hour"))
    following = F.lead("ts_ms").over(Window.partitionBy("hour").orderBy("ts_ms"))
    within = hours.select(F.col("ts_ms").alias("start"), following.alias("end"))
    ends = hours.groupBy("hour").agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("start"))
    between = ends.select("start", F.lead("first").over(Window.orderBy("hour")).alias("end"))
    return within.unionByName(between).filter(F.col("end") - F.col("start") > max_gap_ms)


def capture_outages(spark: SparkSession, data_dir: str, max_gap_seconds: int = 60) -> DataFrame:
    """Every span without heartbeats, with the changes committed in it and when the last of them arrived."""
    use_utc(spark)
    outages = silences(heartbeats(spark, data_dir).filter("ts_ms is not null"), 1000 * max_gap_seconds)
    topics = [spec.topic() for spec in ENTITIES.values()]
    records = SourceTables(spark, data_dir).change_records().filter(F.col("topic").isin(topics))
    committed = parse_json("value", COMMIT_TIME)["source"]["ts_ms"].alias("ts_ms")
    commits = (
        drop_copies(records.select(*RECORD_IDENTITY, committed, "timestamp"))
        .groupBy("ts_ms")
        .agg(F.count("*").alias("changes"), F.max("timestamp").alias("arrived"))
        .withColumn("hour", F.expr(f"ts_ms div {HOUR_MS}"))
    )
    missed = (
        outages.withColumn("hour", F.explode(F.expr(f"sequence(start div {HOUR_MS}, end div {HOUR_MS})")))
        .join(commits, "hour")
        .filter("ts_ms > start and ts_ms < end")
        .groupBy("start")
        .agg(F.sum("changes").alias("changes"), F.max("arrived").alias("last_arrived_at"))
    )
    return outages.join(missed, "start", "left").select(
        F.timestamp_millis("start").alias("outage_start"),
        F.timestamp_millis("end").alias("outage_end"),
        F.expr("(end - start) div 1000").alias("silent_seconds"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes_committed"),
        "last_arrived_at",
    )


def window_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-minute window, how long after its end its last event arrived: what a watermark has to wait for."""
    orders = RetailBuild(spark, data_dir).bronze("orders").select("source_event_at", "kafka_timestamp")
    beats = heartbeats(spark, data_dir).select(F.col("heartbeat_event_at").alias("source_event_at"), "kafka_timestamp")
    return (
        orders.unionByName(beats)
        .groupBy(F.window("source_event_at", WINDOW).alias("w"))
        .agg(F.count("*").alias("event_count"), F.max("kafka_timestamp").alias("last_arrived_at"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_count",
            "last_arrived_at",
            (F.unix_millis("last_arrived_at") - F.unix_millis("w.end")).alias("arrival_lag_ms"),
        )
    )


def source_state_reconciliation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_EXTRACT_AS_OF) -> DataFrame:
    """Customers that differ between the source table, read at ``as_of``, and the state rebuilt from the log."""
    build, spec = RetailBuild(spark, data_dir), ENTITIES["customers"]
    known = build.bronze("customers", drop_copies=False).filter(F.col("source_event_at") <= F.lit(as_of).cast("timestamp"))
    state = latest_per_key(known.withColumn("is_deleted", is_delete(F.col("operation"))), spec.key)
    compared = [c for c in spec.column_names if c != spec.key]
    side = lambda df, name: df.select(spec.key, F.struct(*compared).alias(name))
    both = side(build.tables.customer_extract(), "source").join(side(state, "replica"), spec.key, "full")
    differs = [F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"replica.{c}")), F.lit(c)) for c in compared]
    return (
        both.withColumn(
            "difference",
            F.when(F.col("replica").isNull(), "missing").when(F.col("source").isNull(), "extra").otherwise("changed"),
        )
        .withColumn("changed_columns", F.when(F.col("difference") == "changed", F.concat_ws(",", *differs)))
        .filter("changed_columns is null or changed_columns <> ''")
        .select(
            spec.key,
            "difference",
            "changed_columns",
            F.col("source.updated_at").alias("source_updated_at"),
            F.col("replica.updated_at").alias("replica_updated_at"),
        )
    )


def realtime_vs_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, orders and revenue of the live window metrics beside those of the current order fact."""
    live = (
        rebuild_window_metrics(spark, data_dir)
        .filter("order_count > 0")
        .groupBy(F.to_date("window_start").alias("order_day"))
        .agg(F.sum("order_count").alias("live_count"), F.sum("gross_revenue").alias("live_value"))
    )
    current = (
        RetailBuild(spark, data_dir)
        .fct_orders.filter("order_date is not null")
        .groupBy(F.col("order_date").alias("order_day"))
        .agg(F.count("*").alias("current_count"), F.sum("order_amount").alias("current_value"))
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    value = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(38,2)")
    return live.join(current, "order_day", "full").select(
        "order_day",
        count("live_count").alias("realtime_order_count"),
        value("live_value").alias("realtime_revenue"),
        count("current_count").alias("current_order_count"),
        value("current_value").alias("current_order_value"),
        (count("live_count") - count("current_count")).alias("count_difference"),
        (value("live_value") - value("current_value")).cast("decimal(38,2)").alias("value_difference"),
    )
