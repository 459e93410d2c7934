"""Jobs that watch what comes in: the fields that payloads carry, and hours with unusual order volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changemart.plans.event_time import rebuild_window_metrics
from changemart.schemas import ENTITIES
from changemart.session import new_run_folder, use_utc
from changemart.sources.records import RECORD_IDENTITY, drop_copies
from changemart.sources.tables import SourceTables

DAYS_BEFORE = 7


#: Names in JSON of the types that variant values have; all others are numbers.
JSON_KINDS = {"VOID": "null"} | {name: name.lower() for name in ("STRING", "BOOLEAN", "OBJECT", "ARRAY")}


def value_kind(value: Column) -> Column:
    """The JSON type of a variant value, by its name in JSON."""
    names = F.create_map(*(F.lit(x) for pair in JSON_KINDS.items() for x in pair))
    return F.coalesce(names[F.substring_index(F.schema_of_variant(value), "<", 1)], F.lit("number"))


def payload_fields(records: DataFrame) -> DataFrame:
    """Which fields the row images of change records carry, and as what; see :func:`payload_field_drift`.

    Records of one topic with the same fields and kinds are counted together first. These
    shapes are written, so that the log is parsed once and what follows works on one row per shape.
    """
    declared = {spec.topic(): spec.column_names for spec in ENTITIES.values()}

    def parsed(value: Column) -> Column:
        fields = F.map_entries(F.try_variant_get(value, "$.after", "map<string,variant>"))
        shape = F.transform(fields, lambda f: F.struct(f["key"].alias("field"), value_kind(f["value"]).alias("kind")))
        return F.struct(F.array_sort(shape).alias("shape"), F.try_variant_get(value, "$.source.ts_ms", "long").alias("ts_ms"))

    # A generator's columns are computed once per record, however often they are used.
    decoded = records.filter(F.col("topic").isin(*declared)).select(
        *RECORD_IDENTITY, F.inline(F.transform(F.array(F.parse_json("value")), parsed))
    )
    counted = (
        drop_copies(decoded)
        .filter("shape is not null")
        .groupBy("topic", "shape")
        .agg(F.count("*").alias("records"), F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"))
    )
    folder = new_run_folder(records.sparkSession, "payload_shapes")
    counted.write.parquet(folder)
    shapes = records.sparkSession.read.schema(counted.schema).parquet(folder)
    known = F.create_map(*(x for topic, names in declared.items() for x in (F.lit(topic), F.array(*map(F.lit, names)))))
    seen = shapes.select("topic", F.explode(F.concat(F.col("shape.field"), known[F.col("topic")])).alias("field_name")).distinct()
    kind = F.coalesce(F.map_from_entries("shape")[F.col("field_name")], F.lit("missing"))
    return (
        shapes.join(seen, "topic")
        .groupBy(F.col("topic").alias("kafka_topic"), "field_name", kind.alias("value_kind"))
        .agg(
            F.sum("records").alias("record_count"),
            F.timestamp_millis(F.min("first")).alias("first_seen_at"),
            F.timestamp_millis(F.max("last")).alias("last_seen_at"),
        )
        .withColumn("is_declared", F.array_contains(known[F.col("kafka_topic")], F.col("field_name")))
        .select("kafka_topic", "field_name", "value_kind", "is_declared", "record_count", "first_seen_at", "last_seen_at")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, field and JSON type, how many row images carry the field so, and since and until when.

    Typed decoding turns a missing field into NULL and leaves out an undeclared one; this
    report shows both. ``missing`` counts the records that lack a field. Deletes have no row image.
    """
    return payload_fields(SourceTables(use_utc(spark), data_dir).change_records())


def unusual_hours(windows: DataFrame, deviation: float) -> DataFrame:
    """Hours whose order count is far from the median of that hour in the seven days before.

    Far means by more than ``deviation`` times the square root of the median (at least
    1), the spread of a count of independent orders. Hours without windows count
    as zero; hours without seven days before them are not judged.
    """
    counted = windows.groupBy(F.date_trunc("hour", "window_start").alias("hour_start")).agg(F.sum("order_count").alias("orders"))
    span = counted.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last"))
    hours = span.select(F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour_start"))
    same_hour = Window.partitionBy(F.hour("hour_start")).orderBy("hour_start")
    before = F.array(*(F.lag("order_count", day).over(same_hour) for day in range(1, DAYS_BEFORE + 1)))
    difference = F.col("order_count") - F.col("expected_count")
    return (
        hours.join(counted, "hour_start", "left")
        .select("hour_start", F.coalesce("orders", F.lit(0)).cast("long").alias("order_count"))
        .withColumn("before", before)
        .filter(F.col("before")[DAYS_BEFORE - 1].isNotNull())
        .select("hour_start", "order_count", F.array_sort("before")[DAYS_BEFORE // 2].alias("expected_count"))
        .filter(difference * difference > deviation**2 * F.greatest("expected_count", F.lit(1)))
        .withColumn("direction", F.when(difference > 0, "high").otherwise("low"))
    )


def order_volume_alerts(spark: SparkSession, data_dir: str, deviation: float = 4) -> DataFrame:
    """Hours in which far more or far fewer orders came in than is usual for that hour of the day."""
    return unusual_hours(rebuild_window_metrics(spark, data_dir), deviation)
