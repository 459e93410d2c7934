"""Payload fields, unusual hours and profiles at purchase, on records made up for the tests."""

from __future__ import annotations

import datetime as dt

from changemart.plans.customer_jobs import HISTORY, erase_deleted_customers, orders_with_customer_at_purchase, without_deleted_customers
from changemart.plans.monitoring import payload_field_drift, unusual_hours
from tests.records import change, iso, new_folder, order_after, write_table


def profile(customer_id, first_name, country="US"):
    return {"customer_id": customer_id, "first_name": first_name, "last_name": "Example", "email": "x@example.org", "country": country,
            "created_at": iso(0), "updated_at": iso(0)}


def test_undeclared_missing_and_retyped_fields_are_reported(spark, tmp_path):
    folder = new_folder(tmp_path)
    whole = profile(1, "Ann")
    lacking = {k: v for k, v in whole.items() if k != "email"}
    odd = {**whole, "Email": {"home": None}, "a.b": [1], "first_name": 7}
    copied = change("customers", 1, "c", 10, whole, offset=1)
    write_table(spark, folder, "change_records", [
        copied, copied, change("customers", 1, "u", 20, lacking, offset=2), change("customers", 1, "u", 30, odd, offset=3),
        change("customers", 1, "d", 40, None, offset=4),
    ])
    found = payload_field_drift(spark, folder)
    assert not [path for path in found.inputFiles() if "change_records" in path]  # the log was parsed once, before the report
    rows = {(r.field_name, r.value_kind): (r.is_declared, r.record_count) for r in found.collect()}
    assert rows[("email", "string")] == (True, 2) and rows[("email", "missing")] == (True, 1)
    assert rows[("Email", "object")] == (False, 1) and rows[("Email", "missing")] == (False, 2)
    assert rows[("a.b", "array")] == (False, 1)
    assert rows[("first_name", "string")] == (True, 2) and rows[("first_name", "number")] == (True, 1)
    assert {field for field, _ in rows} == {*whole, "Email", "a.b"}


def test_an_hour_is_judged_by_the_week_before_it(spark):
    start = dt.datetime(2026, 3, 1, 10, 5)
    counts = [100, 100, 100, 900, 100, 100, 100, 141, 140, 59, 0]
    rows = [(start + dt.timedelta(days=day), n) for day, n in enumerate(counts) if n]
    rows.append((start + dt.timedelta(days=len(counts)), 100))
    found = unusual_hours(spark.createDataFrame(rows, "window_start timestamp, order_count long"), 4).collect()
    assert [(r.hour_start.day, r.order_count, r.expected_count, r.direction) for r in found] == [
        (8, 141, 100, "high"), (10, 59, 100, "low"), (11, 0, 100, "low"),
    ]
    assert unusual_hours(spark.createDataFrame([], "window_start timestamp, order_count long"), 4).count() == 0


def test_orders_keep_the_profile_of_their_time(spark, tmp_path):
    folder, day = new_folder(tmp_path), 86_400
    placed = {1: 0, 2: 10 * day, 3: 10 * day + 5, 4: 20 * day, 5: 30 * day}
    orders = [change("orders", key, "c", at, order_after(key, 1, "PLACED", "1.00", at), offset=key) for key, at in placed.items()]
    undated = {**order_after(6, 1, "PLACED", "1.00"), "order_date": None}
    orders += [change("orders", 6, "c", 9, undated, offset=6), change("orders", 7, "c", 9, order_after(7, 99, "PLACED", "1.00"), offset=7)]
    write_table(spark, folder, "change_records", [
        *orders,
        change("customers", 1, "c", 5 * day, profile(1, "Ann"), offset=1),
        change("customers", 1, "u", 10 * day, profile(1, "Bea", "CA"), lsn=2, offset=2),
        change("customers", 1, "u", 10 * day + 9, profile(1, "Cleo"), lsn=3, offset=3),
        change("customers", 1, "d", 25 * day, None, lsn=4, offset=4),
    ])
    rows = {r.order_id: (r.full_name, r.country_name, r.profile_event_at is None) for r in orders_with_customer_at_purchase(spark, folder).collect()}
    assert rows == {
        1: ("Ann Example", "United States", False), 2: ("Bea Example", "Canada", False), 3: ("Bea Example", "Canada", False),
        4: ("Cleo Example", "United States", False), 5: (None, None, False), 6: (None, None, True), 7: (None, None, True),
    }


def test_deleted_customers_leave_no_name_in_any_stored_file(spark, tmp_path):
    folder = new_folder(tmp_path)
    write_table(spark, folder, "change_records", [
        change("customers", 1, "c", 1, profile(1, "Gone"), offset=1), change("customers", 1, "d", 2, None, offset=2),
        change("customers", 2, "c", 1, profile(2, "Back"), offset=3), change("customers", 2, "d", 2, None, offset=4),
        change("customers", 2, "c", 3, profile(2, "Back"), offset=5),
    ])
    stored = erase_deleted_customers(spark, folder)
    assert sorted((r.customer_id, r.first_name or "", r.country or "") for r in stored.collect()) == [
        (1, "", ""), (1, "", "US"), (2, "", ""), (2, "Back", "US"), (2, "Back", "US"),
    ]
    versions = stored.inputFiles()[0].partition("/versions/")[0] + "/versions"
    everything = spark.read.parquet(f"{versions}/*/{HISTORY}")
    assert everything.count() == 5 and everything.filter("first_name = 'Gone'").count() == 0
    again = without_deleted_customers(stored)
    assert again.exceptAll(stored).count() == 0 and stored.exceptAll(again).count() == 0
