"""Entity specifications and the schemas of the raw and decoded records.

One :class:`EntitySpec` per source table drives decoding, staging, current
state and table layout, so the four entities share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
PRICE = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(14, 2)

# Default capture server and schema: topics are "<server>.<schema>.<table>".
DEFAULT_TOPIC_PREFIX = "shopdb.public"
DEFAULT_HEARTBEAT_TOPIC = "shopdb.heartbeat"


@dataclass(frozen=True)
class EntitySpec:
    """One captured source table."""

    name: str  # source table name, e.g. "orders"
    key: str  # primary key column
    columns: tuple[tuple[str, T.DataType], ...]  # source columns in table order
    cluster_by: tuple[str, ...]  # Bronze clustering keys after the date partition
    snapshot_table: str  # name of the snapshot table among the inputs
    max_lengths: dict[str, int] = field(default_factory=dict)  # source VARCHAR limits

    def topic(self, prefix: str = DEFAULT_TOPIC_PREFIX) -> str:
        return f"{prefix}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def after_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t) for c, t in self.columns])

    @property
    def snapshot_schema(self) -> T.StructType:
        return self.after_schema


CUSTOMERS = EntitySpec(
    name="customers",
    key="customer_id",
    columns=(
        ("customer_id", LONG),
        ("first_name", STR),
        ("last_name", STR),
        ("email", STR),
        ("country", STR),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    cluster_by=("customer_id", "operation"),
    snapshot_table="shop_customers",
    max_lengths={"first_name": 100, "last_name": 100, "email": 255, "country": 100},
)

PRODUCTS = EntitySpec(
    name="products",
    key="product_id",
    columns=(
        ("product_id", LONG),
        ("product_name", STR),
        ("category", STR),
        ("unit_price", PRICE),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    cluster_by=("product_id", "operation"),
    snapshot_table="shop_products",
    max_lengths={"product_name": 255, "category": 100},
)

ORDERS = EntitySpec(
    name="orders",
    key="order_id",
    columns=(
        ("order_id", LONG),
        ("customer_id", LONG),
        ("order_date", TS),
        ("status", STR),
        ("total_amount", AMOUNT),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    cluster_by=("order_id", "customer_id", "operation"),
    snapshot_table="shop_orders",
    max_lengths={"status": 30},
)

ORDER_ITEMS = EntitySpec(
    name="order_items",
    key="order_item_id",
    columns=(
        ("order_item_id", LONG),
        ("order_id", LONG),
        ("product_id", LONG),
        ("quantity", INT),
        ("unit_price", PRICE),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    cluster_by=("order_item_id", "order_id", "product_id", "operation"),
    snapshot_table="shop_order_items",
)

ENTITIES: dict[str, EntitySpec] = {e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}

# Transport columns of a landed topic record (Kafka's record layout).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", STR),
        T.StructField("value", STR),
        T.StructField("topic", STR),
        T.StructField("partition", INT),
        T.StructField("offset", LONG),
        T.StructField("timestamp", TS),
    ]
)

# The connector's "source" block of a change envelope.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("version", STR),
        T.StructField("connector", STR),
        T.StructField("name", STR),
        T.StructField("ts_ms", LONG),
        T.StructField("snapshot", STR),
        T.StructField("db", STR),
        T.StructField("sequence", STR),
        T.StructField("ts_us", LONG),
        T.StructField("ts_ns", LONG),
        T.StructField("schema", STR),
        T.StructField("table", STR),
        T.StructField("txId", LONG),
        T.StructField("lsn", LONG),
        T.StructField("xmin", LONG),
        T.StructField("origin", STR),
        T.StructField("origin_lsn", LONG),
    ]
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("id", STR),
        T.StructField("total_order", LONG),
        T.StructField("data_collection_order", LONG),
    ]
)


def envelope_schema(after: T.StructType) -> T.StructType:
    """Schema of a change envelope whose row image has the given columns.

    ``before`` is not declared: nothing downstream reads it.
    """
    return T.StructType(
        [
            T.StructField("after", after),
            T.StructField("source", SOURCE_SCHEMA),
            T.StructField("transaction", TRANSACTION_SCHEMA),
            T.StructField("op", STR),
            T.StructField("ts_ms", LONG),
            T.StructField("ts_us", LONG),
            T.StructField("ts_ns", LONG),
        ]
    )


def key_schema(*key_columns: str) -> T.StructType:
    return T.StructType([T.StructField(c, LONG) for c in key_columns])


HEARTBEAT_VALUE_SCHEMA = T.StructType([T.StructField("ts_ms", LONG)])

# Capture metadata columns appended to every Bronze row, in table order.
BRONZE_METADATA_COLUMNS = (
    "source_version",
    "source_connector",
    "source_name",
    "source_ts_ms",
    "source_ts_us",
    "source_ts_ns",
    "source_snapshot",
    "source_database",
    "source_sequence",
    "source_schema",
    "source_table",
    "source_transaction_id",
    "source_lsn",
    "source_xmin",
    "source_origin",
    "source_origin_lsn",
    "transaction_id",
    "transaction_total_order",
    "transaction_data_collection_order",
    "debezium_ts_ms",
    "debezium_ts_us",
    "debezium_ts_ns",
    "source_event_at",
    "debezium_processed_at",
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
    "ingested_at",
    "processing_latency_ms",
)

# Change-data columns kept by the staging layer, in table order.
STAGING_CDC_COLUMNS = (
    "cdc_event_id",
    "cdc_operation",
    "cdc_operation_name",
    "is_deleted",
    "source_snapshot",
    "source_lsn",
    "source_event_at",
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
    "ingested_at",
    "processing_latency_ms",
)

# Lineage columns of a current-state row, in table order.
CURRENT_LINEAGE_COLUMNS = (
    "latest_cdc_event_id",
    "latest_cdc_operation_code",
    "latest_cdc_operation_name",
    "latest_source_lsn",
    "last_changed_at",
    "ingested_at",
)

# Event order of a key's history: commit time, then log position, then offset.
EVENT_ORDER = ("source_event_at", "source_lsn", "kafka_offset")
