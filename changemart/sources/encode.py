"""Snapshot rows as change records, and backfilling snapshots into a change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.schemas import DEFAULT_TOPIC_PREFIX, EntitySpec, key_schema
from changemart.sources.records import parse_json

# Wire formats of the capture connector: ISO-8601 UTC with microseconds, and
# decimals as strings with their declared scale.
WIRE_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _wire_value(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, WIRE_TIMESTAMP)
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")
    return c


def epoch_ms(moment: str | dt.datetime) -> int:
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp() * 1000)


def snapshot_records(
    snapshot: DataFrame,
    spec: EntitySpec,
    as_of: str | dt.datetime,
    topic_prefix: str = DEFAULT_TOPIC_PREFIX,
    server: str = "shopdb",
    database: str = "shop",
    snapshot_flag: str = "true",
) -> DataFrame:
    """Each snapshot row as a snapshot-read change record (``op = 'r'``).

    The key holds the primary key only. The envelope's row image carries every
    column, NULLs written as null; decimals travel as strings and times as
    ISO-8601 UTC text with six fraction digits, as the connector writes them.
    """
    ms = epoch_ms(as_of)
    after = F.struct(*[_wire_value(n, t).alias(n) for n, t in spec.columns])
    source = F.struct(
        F.lit("postgresql").alias("connector"),
        F.lit(server).alias("name"),
        F.lit(ms).cast("long").alias("ts_ms"),
        F.lit(snapshot_flag).alias("snapshot"),
        F.lit(database).alias("db"),
        F.lit("public").alias("schema"),
        F.lit(spec.name).alias("table"),
    )
    envelope = F.struct(
        F.lit(None).cast("string").alias("before"),
        after.alias("after"),
        source.alias("source"),
        F.lit(None).cast("string").alias("transaction"),
        F.lit("r").alias("op"),
        F.lit(ms).cast("long").alias("ts_ms"),
    )
    keep_nulls = {"ignoreNullFields": "false"}
    return snapshot.select(
        F.lit(spec.topic(topic_prefix)).alias("topic"),
        F.to_json(F.struct(F.col(spec.key)), keep_nulls).alias("key"),
        F.to_json(envelope, keep_nulls).alias("value"),
    )


def backfill_records(
    snapshot: DataFrame,
    log: DataFrame,
    spec: EntitySpec,
    as_of: str | dt.datetime,
    topic_prefix: str = DEFAULT_TOPIC_PREFIX,
) -> DataFrame:
    """Snapshot reads, in the topic's record format, for snapshot keys the log never names.

    Each record goes to the partition its key hashes to, at an offset above
    the highest one already logged there (offsets may have gaps, never
    repeats), and is marked ``source.snapshot = 'incremental'`` as a backfill.
    Keys the log already names, deletes included, get no record.
    """
    topic = spec.topic(topic_prefix)
    logged = log.filter(F.col("topic") == topic)
    image = T.StructType([T.StructField("after", key_schema(spec.key))])
    named = logged.select(
        F.coalesce(
            parse_json("value", image).getField("after")[spec.key], parse_json("key", key_schema(spec.key))[spec.key]
        ).alias(spec.key)
    ).filter(F.col(spec.key).isNotNull())
    missing = snapshot.filter(F.col(spec.key).isNotNull()).dropDuplicates([spec.key]).join(named, spec.key, "left_anti")
    last = logged.groupBy("partition").agg(F.max("offset").alias("_last"))
    partitions = max(1, last.count())
    encoded = snapshot_records(missing, spec, as_of, topic_prefix, snapshot_flag="incremental")
    placed = encoded.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    return placed.join(last, "partition", "left").select(
        "key",
        "value",
        "topic",
        "partition",
        (F.coalesce(F.col("_last"), F.lit(-1)) + 1 + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
