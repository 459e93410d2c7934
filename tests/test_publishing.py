"""Versioned publishing: failed checks leave readers on the old version."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from changemart.plans import bronze_jobs, refresh, snapshot_jobs
from changemart.session import dataset_folder
from changemart.streaming import jobs as stream_jobs
from changemart.streaming import realtime
from changemart.tables.publish import VersionedTables


def _root(tmp_path):
    return os.path.join(str(tmp_path), uuid.uuid4().hex)


def test_snapshot_replace_publishes_only_when_valid(spark, tmp_path, sf001):
    tables = snapshot_jobs._snapshots(spark, sf001)
    root = _root(tmp_path)
    clean = {
        "customers": tables["customers"],
        "products": tables["products"],
        "orders": tables["orders"].join(tables["customers"].select("customer_id"), "customer_id", "left_semi")
        .select(*tables["orders"].columns)
        .limit(0),
        "order_items": tables["order_items"].limit(0),
    }
    clean["customers"] = clean["customers"].filter(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("country").isNotNull()
        & (F.length("last_name") <= 100) & (F.length("first_name") <= 100)
    ).dropDuplicates(["email"])
    clean["products"] = clean["products"].filter((F.col("unit_price") >= 0) & F.col("category").isNotNull())
    first = {r.check_name: r.passed for r in snapshot_jobs.replace_snapshot(spark, clean, root).collect()}
    assert first["published"], first
    store = VersionedTables(spark, root)
    published = store.published_version()
    before = store.read("shop_customers").count()

    bad = snapshot_jobs.replace_snapshot(spark, tables, root)
    report = {r.check_name: (r.failures, r.passed) for r in bad.collect()}
    assert report["published"] == (0, False)
    assert store.published_version() == published
    assert store.read("shop_customers").count() == before


def test_gated_refresh_stops_at_the_first_failing_layer(spark, tmp_path, sf001):
    report = refresh.gated_refresh_into(spark, sf001, _root(tmp_path), retry_delay_s=0)
    layers = [r.layer for r in report.select("layer").distinct().collect()]
    failed = report.filter(~F.col("passed")).select("layer").distinct().collect()
    assert len(failed) == 1
    order = ["staging", "silver", "gold"]
    stop = order.index(failed[0].layer)
    assert set(layers) == set(order[: stop + 1])


def test_compaction_keeps_every_row(spark, sf001):
    bronze = stream_jobs.bronze_orders(spark, sf001)
    compacted = bronze_jobs.bronze_compaction(spark, sf001)
    a = bronze.drop("ingested_at")
    b = compacted.drop("ingested_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fanout_restart_neither_loses_nor_repeats(spark, tmp_path, sf0001):
    folder = _root(tmp_path)
    first = stream_jobs.run_fanout(spark, sf0001, folder)
    counts = {k: spark.read.parquet(p).count() for k, p in first.items()}
    again = stream_jobs.run_fanout(spark, sf0001, folder)
    assert {k: spark.read.parquet(p).count() for k, p in again.items()} == counts


def test_realtime_job_writes_all_tables(spark, tmp_path, sf0001):
    folder = _root(tmp_path)
    realtime.main(["--files", sf0001, "--out", folder, "--catch-up"])
    assert all(spark.read.parquet(f"{folder}/{sink}").count() for sink in stream_jobs.SINKS)


def test_snapshots_of_one_dataset_share_a_folder(spark, sf0001):
    root = dataset_folder(spark, "snapshot", sf0001)
    empty = {name: df.limit(0) for name, df in snapshot_jobs._snapshots(spark, sf0001).items()}
    snapshot_jobs.replace_snapshot(spark, empty, root)
    store = VersionedTables(spark, root)
    published, versions = store.published_version(), len(os.listdir(f"{root}/versions"))
    checks = {r.check_name: r.passed for r in snapshot_jobs.snapshot_replace(spark, sf0001).collect()}
    assert len(os.listdir(f"{root}/versions")) == versions + 1
    assert (store.published_version() != published) == checks["published"]


def test_window_rebuild_replaces_only_rebuilt_days(spark, tmp_path, sf0001):
    from changemart.plans import event_time

    table = event_time.window_table(spark, _root(tmp_path))
    full = event_time.rebuild_window_metrics(spark, sf0001)
    n = event_time.repair_windows(table, full).count()
    one_day = full.filter(F.to_date("window_start") == F.lit("2026-11-10").cast("date")).withColumn(
        "order_count", F.lit(-1).cast("bigint")
    )
    assert event_time.repair_windows(table, one_day).count() == one_day.count()
    second = table.read()
    assert second.count() == n
    changed = second.filter(F.col("order_count") == -1)
    assert changed.count() == one_day.count() > 0
    assert changed.filter(F.to_date("window_start") != F.lit("2026-11-10").cast("date")).count() == 0


def test_backfill_appends_unique_snapshot_reads(spark, tmp_path, sf001):
    from changemart.schemas import RECORD_SCHEMA
    from changemart.sources.tables import SourceTables

    src = SourceTables(spark, sf001)
    log_path = os.path.join(_root(tmp_path), "change_records")
    live_only = F.get_json_object("value", "$.source.snapshot") == "false"
    src.change_records().filter((F.col("topic") == "shopdb.public.customers") & live_only).write.parquet(log_path)
    before = spark.read.parquet(log_path).count()
    snapshot_jobs.append_backfill(spark, src.snapshot("customers"), log_path, "customers")
    log = spark.read.schema(RECORD_SCHEMA).parquet(log_path)
    assert log.count() > before
    distinct_rows = log.distinct().count()
    assert log.select("topic", "partition", "offset").distinct().count() == distinct_rows
    keys = snapshot_jobs.backfilled_keys(log, "customers")
    assert {r.operation for r in keys.filter("is_backfill").collect()} == {"r"}
    named = keys.select("customer_id").distinct().count()
    assert named == keys.filter(~F.col("is_backfill")).select("customer_id").distinct().count() + keys.filter(
        "is_backfill"
    ).count()


def test_reports_from_the_published_star(spark, tmp_path, sf001):
    from changemart.operators.metrics import query_metrics
    from changemart.plans import reports
    from changemart.plans.layers import LAYERS, build_layer, write_layer
    from changemart.plans import semantic as sm

    root = _root(tmp_path)
    tables = {}
    for layer in LAYERS:
        store = VersionedTables(spark, f"{root}/{layer}")
        version = store.new_version()
        tables.update(write_layer(spark, build_layer(layer, spark, sf001, tables), store.version_path(version)))
        store.publish(version)
    model = refresh.published_model(spark, root)
    got = query_metrics(model, ["order_count", "gross_order_value", "cancellation_rate"], [sm.COUNTRY])
    want = reports.country_order_summary(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
