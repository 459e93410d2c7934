"""Jobs over the initial snapshot: counts, validations, profile, encoding, backfill, replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.schemas import ENTITIES, RECORD_SCHEMA
from changemart.session import dataset_folder, new_run_folder, use_utc
from changemart.sources import snapshot as snap
from changemart.sources.encode import backfill_records, snapshot_records
from changemart.sources.records import STORED_IDENTITY, decode_changes, drop_copies
from changemart.sources.tables import SourceTables
from changemart.tables.publish import VersionedTables

DEFAULT_ENCODE_AS_OF = "2026-11-01T00:00:00Z"
DEFAULT_BACKFILL_AS_OF = "2026-12-01T00:00:00Z"
DEFAULT_EXTRACT_AS_OF = "2026-11-20T00:00:00Z"


def _snapshots(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return SourceTables(spark, data_dir).snapshots()


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each snapshot table."""
    return snap.row_counts(_snapshots(spark, data_dir))


def check_row_counts(spark: SparkSession, data_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Row counts against expected counts (default: the tables' current counts)."""
    tables = _snapshots(spark, data_dir)
    counts = snap.row_counts(tables)
    if expected is None:
        expected = {r.table_name: r.row_count for r in counts.collect()}
    return snap.compare_row_counts(counts, expected)


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan count of each of the three snapshot foreign keys (a NULL key is an orphan)."""
    return snap.referential_integrity(_snapshots(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose foreign key matches no parent, one row per offending child row."""
    return snap.orphan_rows(_snapshots(spark, data_dir))


def check_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the snapshot breaking each declared constraint of the source database."""
    return snap.source_constraints(_snapshots(spark, data_dir))


def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot orders whose total differs from their lines, with 0 or more than 6 lines, or a product twice."""
    t = _snapshots(spark, data_dir)
    return snap.order_totals(t["orders"], t["order_items"])


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by stored status, orders by number of lines, and lines by quantity."""
    t = _snapshots(spark, data_dir)
    return snap.profile(t["orders"], t["order_items"])


def snapshot_to_changes(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_ENCODE_AS_OF) -> DataFrame:
    """The snapshot orders as snapshot-read change records."""
    t = _snapshots(spark, data_dir)
    return snapshot_records(t["orders"], ENTITIES["orders"], as_of)


def append_backfill(
    spark: SparkSession, snapshot: DataFrame, log_path: str, entity: str, as_of: str = DEFAULT_BACKFILL_AS_OF
) -> None:
    """Append snapshot reads for the keys missing from the change log stored at ``log_path``.

    The new records are added as new files of the log; nothing in it is
    rewritten, and a stream reading the log picks them up like any record.
    """
    log = spark.read.schema(RECORD_SCHEMA).parquet(log_path)
    backfill_records(snapshot, log, ENTITIES[entity], as_of).write.mode("append").parquet(log_path)


def backfilled_keys(log: DataFrame, entity: str) -> DataFrame:
    """Key, operation, commit time and backfill flag of each record of an entity's log."""
    spec = ENTITIES[entity]
    bronze = drop_copies(decode_changes(log, spec), STORED_IDENTITY)
    return bronze.select(
        spec.key,
        "operation",
        "source_event_at",
        F.coalesce(F.col("source_snapshot") == "incremental", F.lit(False)).alias("is_backfill"),
    )


def backfilled_log(spark: SparkSession, data_dir: str, customers: DataFrame, as_of: str) -> DataFrame:
    """The customers change log with snapshot reads for those of ``customers`` that it never names.

    The topic's records are first written as a log of their own under the shared
    root (the input extract is never modified); the backfill is appended to that log.
    """
    topic = ENTITIES["customers"].topic()
    log_path = f"{new_run_folder(spark, 'backfill')}/change_records"
    records = SourceTables(spark, data_dir).change_records()
    records.filter(F.col("topic") == topic).write.mode("errorifexists").parquet(log_path)
    append_backfill(spark, customers, log_path, "customers", as_of)
    return spark.read.schema(RECORD_SCHEMA).parquet(log_path)


def snapshot_backfill(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_BACKFILL_AS_OF) -> DataFrame:
    """Backfill the customers change log from the snapshot, and return the log key by key."""
    use_utc(spark)
    snapshot = SourceTables(spark, data_dir).snapshot("customers")
    return backfilled_keys(backfilled_log(spark, data_dir, snapshot, as_of), "customers")


def backfilled_customers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_EXTRACT_AS_OF) -> DataFrame:
    """The typed customers history after a backfill from the later extract, read at ``as_of``."""
    use_utc(spark)
    extract = SourceTables(spark, data_dir).customer_extract()
    history = decode_changes(backfilled_log(spark, data_dir, extract, as_of), ENTITIES["customers"])
    return drop_copies(history, STORED_IDENTITY)


REPLACE_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def replace_snapshot(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target_root: str,
    expected: dict[str, int] | None = None,
) -> DataFrame:
    """Write a new snapshot version, validate it, and publish it only if all checks pass.

    The four tables are written as they were read, repeated rows included, into
    a fresh version folder; the validations read that version. Readers switch
    to it in one step, or keep the previous version untouched on failure.
    ``expected`` holds row counts by table name; by default those of ``tables``.
    """
    use_utc(spark)
    store = VersionedTables(spark, target_root)
    version, written = write_snapshot(store, tables)
    return publish_if_valid(store, version, written, expected or counted(tables))


def counted(tables: dict[str, DataFrame]) -> dict[str, int]:
    return {r.table_name: r.row_count for r in snap.row_counts(tables).collect()}


def write_snapshot(store: VersionedTables, tables: dict[str, DataFrame]) -> tuple[str, dict[str, DataFrame]]:
    """Write the tables as a version that no reader sees yet; returns its name and its tables."""
    version, written = store.new_version(), {}
    for entity, df in tables.items():
        path = store.table_path(version, ENTITIES[entity].snapshot_table)
        df.write.mode("errorifexists").parquet(path)
        written[entity] = store.spark.read.schema(df.schema).parquet(path)
    return version, written


def publish_if_valid(store: VersionedTables, version: str, written: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    """Validate a written version and let readers switch to it only if it has no failure; returns the checks."""
    rc = snap.compare_row_counts(snap.row_counts(written), expected).agg(F.count_if(~F.col("matches")).alias("f"))
    ri = snap.referential_integrity(written).agg(F.sum("orphan_count").alias("f"))
    sc = snap.source_constraints(written).agg(F.sum("violations").alias("f"))
    results = {
        name: (df.collect()[0]["f"] or 0)
        for name, df in (("row_counts", rc), ("referential_integrity", ri), ("source_constraints", sc))
    }
    ok = all(v == 0 for v in results.values())
    if ok:
        store.publish(version)
    rows = [(k, int(v), v == 0) for k, v in results.items()] + [("published", 0, ok)]
    return store.spark.createDataFrame(rows, REPLACE_SCHEMA)


def load_csv_snapshot(spark: SparkSession, folder: str, target_root: str, expected: dict[str, int]) -> DataFrame:
    """Load four CSV tables, ``<folder>/<table>.csv``, and report per column what was loaded.

    The snapshot is published under ``target_root`` if it is valid and its row
    counts are the ``expected`` ones; otherwise readers keep the version before it.
    """
    use_utc(spark)
    store = VersionedTables(spark, target_root)
    delivered = {
        name: snap.read_snapshot_csv(spark, f"{folder.rstrip('/')}/{spec.snapshot_table}.csv", spec, multi_line=True)
        for name, spec in ENTITIES.items()
    }
    version, written = write_snapshot(store, delivered)
    publish_if_valid(store, version, written, expected)
    return snap.column_counts(written)


def snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the source tables that an earlier run published from the same data folder."""
    return replace_snapshot(spark, _snapshots(spark, data_dir), dataset_folder(spark, "snapshot", data_dir))
