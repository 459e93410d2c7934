"""Decoding of change envelopes, and checks on decoded rows."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changemart.functions.text import country_name
from changemart.operators.quality import ACCEPTED_VALUES, NOT_NULL, Check, run_checks
from changemart.plans import jobs
from changemart.plans.checks import delete_aware, staging_checks
from changemart.sources import snapshot as snap
from tests.records import new_folder, write_table

# A made-up insert and delete of order 1, in the connector's envelope format.
INSERT = {
    "after": {"order_id": 1, "customer_id": 7, "order_date": "2024-01-01T00:00:00.123456Z", "status": " pending ",
              "total_amount": "25.50", "created_at": "2024-01-01T00:00:00.123456Z",
              "updated_at": "2024-01-01T00:00:00.123456Z"},
    "source": {"ts_ms": 1704067200900, "lsn": 10, "snapshot": "false"},
    "op": "c",
    "ts_ms": 1704067201000,
}
DELETE = {"after": None, "source": {"ts_ms": 1704067260000, "lsn": 40, "snapshot": "false"}, "op": "d",
          "ts_ms": 1704067260050}


def _folder(spark, tmp_path, values):
    folder = new_folder(tmp_path)
    import datetime as dt

    rows = [('{"order_id":1}', v if isinstance(v, str) else json.dumps(v), "shopdb.public.orders", 0, i,
             dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    write_table(spark, folder, "change_records", rows)
    return folder


def test_insert_and_delete(spark, tmp_path):
    folder = _folder(spark, tmp_path, [INSERT, DELETE])
    rows = sorted(jobs.stg_orders_cdc(spark, folder).collect(), key=lambda r: r.kafka_offset)
    assert rows[0].total_amount == Decimal("25.50")
    assert rows[0].processing_latency_ms == 100
    assert rows[0].status == " pending "
    assert rows[1].order_id == 1 and rows[1].customer_id is None and rows[1].is_deleted
    meta = jobs.envelope_decode(spark, folder).collect()
    assert {r.has_after for r in meta} == {True, False}


def test_malformed_value_fails_the_job(spark, tmp_path):
    # A deliberately broken envelope, made up for the test.
    folder = _folder(spark, tmp_path, [INSERT, "{oops"])
    with pytest.raises(Exception, match="(?i)malformed|json"):
        jobs.stg_orders_cdc(spark, folder).collect()


def test_declared_check_fails_on_delete_but_delete_aware_passes(spark, tmp_path):
    folder = _folder(spark, tmp_path, [INSERT, DELETE])
    tables = {
        "stg_orders_cdc": jobs.stg_orders_cdc(spark, folder),
        "stg_customers_cdc": jobs.stg_customers_cdc(spark, folder),
        "stg_products_cdc": jobs.stg_products_cdc(spark, folder),
        "stg_order_items_cdc": jobs.stg_order_items_cdc(spark, folder),
    }
    key = ("stg_orders_cdc", "not_null", "customer_id")
    declared = {(r.model, r.check_name, r.column_name): r.failures for r in run_checks(tables, staging_checks()).collect()}
    aware = {(r.model, r.check_name, r.column_name): r.failures
             for r in run_checks(tables, delete_aware(staging_checks())).collect()}
    assert declared[key] == 1 and aware[key] == 0
    assert len(declared) == 25


def test_country_codes(spark):
    df = spark.createDataFrame([(" us ",), ("BR",), ("fr ",), (None,), ("UK",)], "c string")
    got = [r[0] for r in df.select(country_name(df.c)).collect()]
    assert got == ["United States", None, "France", None, None]


def test_null_foreign_key_is_an_orphan_in_the_snapshot_check(spark):
    from changemart.schemas import ENTITIES

    def table(entity, rows):
        return spark.createDataFrame(rows, ENTITIES[entity].snapshot_schema)

    tables = {
        "customers": table("customers", [(1, "A", "B", "a@example.com", "US", None, None)]),
        "products": table("products", []),
        "orders": table("orders", [(10, None, None, "PLACED", Decimal("1.00"), None, None),
                                   (11, 1, None, "PLACED", Decimal("1.00"), None, None)]),
        "order_items": table("order_items", []),
    }
    counts = {r.relationship: r.orphan_count for r in snap.referential_integrity(tables).collect()}
    assert counts == {"orders.customer_id": 1, "order_items.order_id": 0, "order_items.product_id": 0}
    from changemart.operators.quality import orphans

    # The declared relationships check ignores NULL keys.
    assert orphans(tables["orders"], "customer_id", tables["customers"], "customer_id").count() == 0


def test_accepted_values_count_distinct_outsiders(spark):
    rows = [("a", 1), ("x", 1), ("x", 2), ("y", 3), (None, None)]
    table = spark.createDataFrame(rows, "letter string, number int")
    checks = [
        Check("t", ACCEPTED_VALUES, "letter", ("a",)), Check("t", NOT_NULL, "number"), Check("t", ACCEPTED_VALUES, "letter", ("a", "x", "y")),
        Check("t", ACCEPTED_VALUES, "letter", ("a",), where=lambda: F.col("number") < 3), Check("t", ACCEPTED_VALUES, "number", (1, 2)),
    ]
    assert [r.failures for r in run_checks({"t": table}, checks).collect()] == [2, 1, 0, 1, 1]
    assert [r.failures for r in run_checks({"t": table.limit(0)}, checks).collect()] == [0] * 5
