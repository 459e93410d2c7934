"""Invariants that tie jobs together, at sf0.01 and on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changemart.plans import bronze_jobs, jobs, refresh, reports, snapshot_jobs
from changemart.plans.build import RetailBuild
from changemart.plans.silver import current_state
from changemart.plans.staging import stage
from changemart.sources.encode import snapshot_records
from changemart.sources.records import decode_changes
from changemart.schemas import ENTITIES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _failures(report, model, check, column):
    rows = report.filter((F.col("model") == model) & (F.col("check_name") == check) & (F.col("column_name") == column))
    return rows.collect()[0].failures


def test_check_counts_and_listings_agree(spark, folder):
    silver = refresh.silver_checks(spark, folder)
    assert silver.count() == 26
    assert _failures(silver, "orders_current", "accepted_values", "status") == reports.unknown_order_statuses(
        spark, folder
    ).count()
    assert _failures(silver, "order_items_current", "relationships", "order_id") == reports.orphan_current_lines(
        spark, folder
    ).count()
    gold = refresh.gold_checks(spark, folder)
    assert gold.count() == 43
    assert _failures(gold, "dim_customers", "not_null", "country_name") == reports.unmapped_customer_countries(
        spark, folder
    ).count()
    assert refresh.staging_checks(spark, folder).count() == 25


def test_delete_aware_checks_change_only_five_rows(spark, folder):
    aware = refresh.delete_aware_checks(spark, folder)
    declared = refresh.staging_checks(spark, folder).unionByName(refresh.silver_checks(spark, folder)).unionByName(
        refresh.gold_checks(spark, folder)
    )
    assert aware.count() == 94
    keys = ["model", "check_name", "column_name"]
    diff = aware.join(declared.withColumnRenamed("failures", "declared"), keys).filter(
        F.col("failures") != F.col("declared")
    )
    changed = {(r.model, r.column_name) for r in diff.collect()}
    assert changed <= {
        ("stg_orders_cdc", "customer_id"),
        ("stg_order_items_cdc", "order_id"),
        ("stg_order_items_cdc", "product_id"),
        ("fct_order_status_transitions", "customer_id"),
    }


def test_country_summary_equals_full_country_metrics(spark, folder):
    full = reports.order_metrics_by_country(spark, folder).select(
        "country_name", "order_count", "gross_order_value", "cancellation_rate"
    )
    summary = reports.country_order_summary(spark, folder)
    assert full.exceptAll(summary).count() == 0 and summary.exceptAll(full).count() == 0


def test_across_facts_equals_each_grain(spark, folder):
    across = reports.metrics_across_facts(spark, folder)
    orders = reports.order_metrics_by_country(spark, folder).select("country_name", "gross_order_value")
    joined = across.join(orders, across.country_name.eqNullSafe(orders.country_name))
    assert joined.filter(across.gross_order_value != orders.gross_order_value).count() == 0


def test_retention_keeps_current_state(spark, folder):
    build = RetailBuild(spark, folder)
    bronze = build.bronze("orders")
    kept = bronze_jobs.retained_history(bronze, "order_id", "2027-01-05")
    full = current_state(stage(bronze, "orders"), "orders").drop("ingested_at")
    cut = current_state(stage(kept, "orders"), "orders").drop("ingested_at")
    assert full.exceptAll(cut).count() == 0 and cut.exceptAll(full).count() == 0
    assert kept.count() <= bronze.count()


def test_snapshot_encoding_round_trip(spark, folder):
    snapshot = snapshot_jobs._snapshots(spark, folder)["orders"]
    records = snapshot_records(snapshot, ENTITIES["orders"], "2026-11-01T00:00:00Z").select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    decoded = decode_changes(records, ENTITIES["orders"]).select(*ENTITIES["orders"].column_names)
    assert decoded.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(decoded).count() == 0
    ops = {r.operation for r in decode_changes(records, ENTITIES["orders"]).select("operation").distinct().collect()}
    assert ops == {"r"}


def test_order_lines_totals_report_covers_every_rule(spark, folder):
    rows = snapshot_jobs.check_order_totals(spark, folder).collect()
    for r in rows:
        assert (
            r.line_total is None
            or r.total_amount != r.line_total
            or not 1 <= r.line_count <= 6
            or r.repeated_product
        )


def test_every_orphan_row_is_counted(spark, folder):
    counts = {r.relationship: r.orphan_count for r in snapshot_jobs.check_referential_integrity(spark, folder).collect()}
    rows = snapshot_jobs.orphan_rows(spark, folder).groupBy("relationship").count().collect()
    assert {r.relationship: r["count"] for r in rows} == {k: v for k, v in counts.items() if v}


def test_window_rebuild_contains_every_streamed_window(spark, folder):
    from changemart.streaming import jobs as stream_jobs
    from changemart.plans import event_time

    streamed = stream_jobs.order_metrics_5m(spark, folder).drop("metric_generated_at")
    rebuilt = event_time.order_metrics_5m_rebuild(spark, folder).drop("metric_generated_at")
    assert streamed.exceptAll(rebuilt).count() == 0
    assert rebuilt.count() >= streamed.count()


def test_late_report_matches_rebuild_totals(spark, folder):
    from changemart.plans import event_time
    from changemart.streaming import jobs as stream_jobs

    late = stream_jobs.late_event_handling(spark, folder)
    rebuilt = event_time.order_metrics_5m_rebuild(spark, folder)
    a = late.agg(F.sum("history_order_count")).collect()[0][0]
    b = rebuilt.agg(F.sum("order_count")).collect()[0][0]
    assert a == b
    assert late.filter("late_order_count < 0").count() == 0
    idle = stream_jobs.idle_source_progress(spark, folder)
    assert idle.count() > 0 and idle.filter("order_events > 0 or heartbeat_events = 0").count() == 0


def test_stg_and_current_columns(spark, folder):
    assert jobs.stg_customers_cdc(spark, folder).columns[4] == "country_name"
    assert jobs.order_items_current(spark, folder).columns[5] == "line_amount"


def test_fixed_clock_makes_rebuilds_repeat(spark, folder):
    moment = "2026-12-01T06:00:00Z"
    first = RetailBuild(spark, folder, ingested_at=moment)
    second = RetailBuild(spark, folder, ingested_at=moment)
    for name in ("fct_order_items", "order_status_history", "dim_customers"):
        a, b = getattr(first, name), getattr(second, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        assert {r[0] for r in a.select("ingested_at").distinct().collect()} == {dt.datetime(2026, 12, 1, 6, 0)}


def test_snapshot_records_wire_format(spark, folder):
    import json
    import re

    rows = snapshot_jobs.snapshot_to_changes(spark, folder).collect()
    snapshot = snapshot_jobs._snapshots(spark, folder)["orders"]
    assert len(rows) == snapshot.count()
    six_digits = re.compile(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z$")
    for r in rows[:500]:
        key, value = json.loads(r.key), json.loads(r.value)
        assert r.topic == "shopdb.public.orders" and list(key) == ["order_id"]
        assert value["op"] == "r" and value["before"] is None and value["transaction"] is None
        assert value["source"]["snapshot"] == "true" and value["source"]["table"] == "orders"
        assert value["source"]["ts_ms"] == 1793491200000
        after = value["after"]
        assert set(after) == {"order_id", "customer_id", "order_date", "status", "total_amount", "created_at",
                              "updated_at"}
        assert after["order_id"] == key["order_id"]
        assert after["total_amount"] is None or re.fullmatch(r"-?\d+\.\d\d", after["total_amount"])
        for c in ("order_date", "created_at", "updated_at"):
            assert after[c] is None or six_digits.match(after[c])
