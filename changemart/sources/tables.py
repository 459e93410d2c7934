"""Access to the input tables of one data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
the four snapshot tables, the landed change records and the landed heartbeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.schemas import ENTITIES, RECORD_SCHEMA

CHANGE_RECORDS = "change_records"
HEARTBEAT_RECORDS = "heartbeat_records"
CUSTOMER_EXTRACT = "customer_extract"
#: Session setting: tasks that decode raw records.
RECORD_PARTITIONS = "spark.changemart.recordPartitions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(records: DataFrame) -> DataFrame:
    """Deal raw records to as many tasks as the session asks for, before they are decoded.

    Off unless ``RECORD_PARTITIONS`` is set. It is of use for an extract of a few
    files that cannot be split, which would otherwise be decoded in a few tasks.
    """
    partitions = records.sparkSession.conf.get(RECORD_PARTITIONS, None)
    return records.repartition(int(partitions)) if partitions else records


class SourceTables:
    """Reads the input tables of a data folder with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def change_records(self) -> DataFrame:
        return spread(self.spark.read.schema(RECORD_SCHEMA).parquet(self.path(CHANGE_RECORDS)))

    def heartbeat_records(self) -> DataFrame:
        return spread(self.spark.read.schema(RECORD_SCHEMA).parquet(self.path(HEARTBEAT_RECORDS)))

    def snapshot(self, entity: str) -> DataFrame:
        spec = ENTITIES[entity]
        return self.spark.read.schema(spec.snapshot_schema).parquet(self.path(spec.snapshot_table))

    def snapshots(self) -> dict[str, DataFrame]:
        return {name: self.snapshot(name) for name in ENTITIES}

    def customer_extract(self) -> DataFrame:
        """The source's customers table as it was read again at a later time."""
        return self.spark.read.schema(ENTITIES["customers"].snapshot_schema).parquet(self.path(CUSTOMER_EXTRACT))

    def stream(self, name: str) -> DataFrame:
        """The named record table as a file stream.

        The table may be one file or a folder, in which new files are picked up.
        A file stream takes a plain path for a folder; given a pattern, here one
        that matches just the table's name, it looks at what it finds.
        """
        return self.spark.readStream.schema(RECORD_SCHEMA).parquet(f"{self.path(name)[:-1]}[{self.path(name)[-1]}]")


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Change or heartbeat topics as a stream with the landed record columns.

    Key and value are read as UTF-8 text; topic, partition, offset and broker
    timestamp come from the record. The streaming queries of this package
    accept the result in place of a file stream. Needs Spark's Kafka source on
    the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )
