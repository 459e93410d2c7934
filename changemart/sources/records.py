"""Decoding of landed topic records into typed change rows.

Works on batch and streaming DataFrames alike: every step is a projection or a
filter, so a stream keeps its append-only shape. JSON is parsed with a declared
schema in FAILFAST mode, so a malformed key or value fails the job, a missing
field becomes NULL and undeclared fields are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.functions.cdc import cdc_event_id, epoch_ms_to_timestamp, processing_latency_ms, processing_time
from changemart.schemas import (
    AMOUNT,
    BRONZE_METADATA_COLUMNS,
    DEFAULT_TOPIC_PREFIX,
    ENTITIES,
    HEARTBEAT_VALUE_SCHEMA,
    EntitySpec,
    envelope_schema,
    key_schema,
)

FAILFAST = {"mode": "FAILFAST"}
RECORD_IDENTITY = ("topic", "partition", "offset")
#: The same columns of decoded records.
STORED_IDENTITY = ("kafka_topic", "kafka_partition", "kafka_offset")


def parse_json(c: str | Column, schema: T.StructType) -> Column:
    """Parse one JSON object with a declared schema; anything else raises. NULL stays NULL.

    The parser itself accepts an empty text and ignores what follows an object. As
    the only element of an array, neither passes.
    """
    text = F.col(c) if isinstance(c, str) else c
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), FAILFAST)
    only = F.transform(
        F.array(parsed),
        lambda x: F.when(x.isNull() | (F.size(x) == 1), F.get(x, F.lit(0))).otherwise(
            F.raise_error(F.lit("a record's key or value is not one JSON object"))
        ),
    )
    return F.get(only, F.lit(0))


def _metadata(env: str, rec: dict[str, Column], ingested_at=None) -> dict[str, Column]:
    s = f"{env}.source"
    t = f"{env}.transaction"
    return {
        "source_version": F.col(f"{s}.version"),
        "source_connector": F.col(f"{s}.connector"),
        "source_name": F.col(f"{s}.name"),
        "source_ts_ms": F.col(f"{s}.ts_ms"),
        "source_ts_us": F.col(f"{s}.ts_us"),
        "source_ts_ns": F.col(f"{s}.ts_ns"),
        "source_snapshot": F.col(f"{s}.snapshot"),
        "source_database": F.col(f"{s}.db"),
        "source_sequence": F.col(f"{s}.sequence"),
        "source_schema": F.col(f"{s}.schema"),
        "source_table": F.col(f"{s}.table"),
        "source_transaction_id": F.col(f"{s}.txId"),
        "source_lsn": F.col(f"{s}.lsn"),
        "source_xmin": F.col(f"{s}.xmin"),
        "source_origin": F.col(f"{s}.origin"),
        "source_origin_lsn": F.col(f"{s}.origin_lsn"),
        "transaction_id": F.col(f"{t}.id"),
        "transaction_total_order": F.col(f"{t}.total_order"),
        "transaction_data_collection_order": F.col(f"{t}.data_collection_order"),
        "debezium_ts_ms": F.col(f"{env}.ts_ms"),
        "debezium_ts_us": F.col(f"{env}.ts_us"),
        "debezium_ts_ns": F.col(f"{env}.ts_ns"),
        "source_event_at": epoch_ms_to_timestamp(F.col(f"{s}.ts_ms")),
        "debezium_processed_at": epoch_ms_to_timestamp(F.col(f"{env}.ts_ms")),
        "kafka_topic": rec["topic"],
        "kafka_partition": rec["partition"],
        "kafka_offset": rec["offset"],
        "kafka_timestamp": rec["timestamp"],
        "ingested_at": processing_time(ingested_at),
        "processing_latency_ms": processing_latency_ms(
            F.col(f"{env}.ts_ms"), F.col(f"{s}.ts_ms")
        ),
    }


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price as DECIMAL(14,2); NULL if either is NULL."""
    return (quantity * unit_price).cast(AMOUNT)


def bronze_columns(spec: EntitySpec) -> list[str]:
    """Column order of an entity's Bronze table."""
    business = spec.column_names
    if spec.name == "order_items":
        i = business.index("unit_price") + 1
        business = business[:i] + ["line_amount"] + business[i:]
    return ["cdc_event_id", "operation", *business, *BRONZE_METADATA_COLUMNS]


def decode_changes(
    records: DataFrame, spec: EntitySpec, topic_prefix: str = DEFAULT_TOPIC_PREFIX, ingested_at=None
) -> DataFrame:
    """Typed Bronze rows for one entity's topic, one per input record.

    The key column comes from the row image, or from the message key when the
    image is NULL (a delete); every other business column is NULL on a delete.
    ``ingested_at`` fixes the ingest time (default: the wall clock).

    The JSON is parsed inside a generator, which later filters cannot be pushed
    below: "key is not NULL", inferred from joins, would parse every record again.
    """
    env = "_envelope"
    parsed = records.filter(F.col("topic") == spec.topic(topic_prefix)).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.explode_outer(
            F.array(
                F.struct(
                    parse_json("value", envelope_schema(spec.after_schema)).alias(env),
                    parse_json("key", key_schema(spec.key)).alias("_key"),
                )
            )
        ).alias("_record"),
    ).select("topic", "partition", "offset", "timestamp", "_record.*")
    rec = {c: F.col(c) for c in ("topic", "partition", "offset", "timestamp")}
    cols: dict[str, Column] = {
        "cdc_event_id": cdc_event_id(rec["topic"], rec["partition"], rec["offset"]),
        "operation": F.col(f"{env}.op"),
    }
    for name in spec.column_names:
        after = F.col(f"{env}.after.{name}")
        cols[name] = F.coalesce(after, F.col(f"_key.{name}")) if name == spec.key else after
    if spec.name == "order_items":
        cols["line_amount"] = line_amount(F.col(f"{env}.after.quantity"), F.col(f"{env}.after.unit_price"))
    cols.update(_metadata(env, rec, ingested_at))
    return parsed.select(*[cols[c].alias(c) for c in bronze_columns(spec)])


def drop_copies(records: DataFrame, identity: tuple[str, ...] = RECORD_IDENTITY) -> DataFrame:
    """Keep one row per record identity (topic, partition, offset, under whatever names).

    Landed copies of a record repeat every column, so which copy stays does not
    matter.
    """
    return records.dropDuplicates(list(identity))


def _id_by_topic(src: str, pairs: list[tuple[str, str]]) -> Column:
    """The id field of ``src`` that belongs to the record's topic."""
    topic = F.col("topic")
    (first_topic, first_id), *rest = pairs
    expr = F.when(topic == first_topic, F.col(f"{src}.{first_id}"))
    return reduce(lambda acc, p: acc.when(topic == p[0], F.col(f"{src}.{p[1]}")), rest, expr)


def _entity_id(after: str, key: str, topic_prefix: str) -> Column:
    pairs = [(spec.topic(topic_prefix), spec.key) for spec in ENTITIES.values()]
    return F.coalesce(_id_by_topic(after, pairs), _id_by_topic(key, pairs))


def envelope_metadata(records: DataFrame, topic_prefix: str = DEFAULT_TOPIC_PREFIX) -> DataFrame:
    """Typed change metadata of every record of the four change topics, one row per record.

    Copies are removed after decoding, so that typed rows are shuffled, not the JSON.
    """
    ids = [spec.key for spec in ENTITIES.values()]
    ids_schema = key_schema(*ids)
    topics = [spec.topic(topic_prefix) for spec in ENTITIES.values()]
    parsed = records.filter(F.col("topic").isin(topics)).select(
        "topic",
        "partition",
        "offset",
        parse_json("value", envelope_schema(ids_schema)).alias("_e"),
        parse_json("key", ids_schema).alias("_k"),
    )
    decoded = parsed.select(
        *RECORD_IDENTITY,
        cdc_event_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("cdc_event_id"),
        F.col("topic").alias("kafka_topic"),
        F.col("_e.source.table").alias("source_table"),
        _entity_id("_e.after", "_k", topic_prefix).alias("entity_id"),
        F.col("_e.op").alias("operation"),
        F.col("_e.after").isNotNull().alias("has_after"),
        F.col("_e.source.ts_ms").alias("source_ts_ms"),
        F.col("_e.source.lsn").alias("source_lsn"),
        F.col("_e.source.txId").alias("source_transaction_id"),
        F.col("_e.source.snapshot").alias("source_snapshot"),
        F.col("_e.ts_ms").alias("debezium_ts_ms"),
        epoch_ms_to_timestamp(F.col("_e.source.ts_ms")).alias("source_event_at"),
        processing_latency_ms(F.col("_e.ts_ms"), F.col("_e.source.ts_ms")).alias("processing_latency_ms"),
    )
    return drop_copies(decoded).drop(*RECORD_IDENTITY)


def decode_heartbeats(records: DataFrame) -> DataFrame:
    """Event time carried by each heartbeat record (batch or stream)."""
    value = parse_json("value", HEARTBEAT_VALUE_SCHEMA)
    return records.select(
        value.getField("ts_ms").alias("ts_ms"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    ).select(
        "ts_ms",
        epoch_ms_to_timestamp(F.col("ts_ms")).alias("heartbeat_event_at"),
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
    )
