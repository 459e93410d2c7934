"""Current state and status history on hand-built histories."""

from __future__ import annotations

import hashlib
import json

from changemart.plans import jobs
from tests.records import change, new_folder, order_after, write_table


def _orders(spark, tmp_path, events):
    folder = new_folder(tmp_path)
    write_table(spark, folder, "change_records", events)
    write_table(spark, folder, "heartbeat_records", [])
    return folder


def test_latest_event_per_key(spark, tmp_path):
    def o(k, status):
        return order_after(k, 7, status, "1.00")

    events = [
        change("orders", 1, "r", 0, o(1, "a"), lsn=1, offset=0),
        change("orders", 1, "u", 5, o(1, "b"), lsn=2, offset=1),
        change("orders", 2, "c", 0, o(2, "a"), lsn=1, offset=2),
        change("orders", 2, "d", 5, None, lsn=2, offset=3),
        change("orders", 3, "c", 0, o(3, "a"), lsn=1, offset=4),
        change("orders", 3, "d", 5, None, lsn=2, offset=5),
        change("orders", 3, "c", 9, o(3, "c"), lsn=3, offset=6),
        change("orders", 4, "u", 5, o(4, "a"), lsn=9, offset=7),
        change("orders", 4, "u", 5, o(4, "b"), lsn=8, offset=8),
        change("orders", 5, "u", 5, o(5, "a"), lsn=9, offset=9),
        change("orders", 5, "u", 5, o(5, "b"), lsn=9, offset=10),
        change("orders", 6, "u", 5, o(6, "a"), lsn=None, offset=12),
        change("orders", 6, "u", 5, o(6, "b"), lsn=1, offset=11),
    ]
    got = {r.order_id: r.status for r in jobs.orders_current(spark, _orders(spark, tmp_path, events)).collect()}
    assert got == {1: "B", 3: "C", 4: "A", 5: "B", 6: "B"}


def test_copies_and_unknown_operation(spark, tmp_path):
    copy = change("orders", 1, "u", 5, order_after(1, 7, "SHIPPED", "1.00"), lsn=2, offset=1)
    unknown = change("orders", 2, "u", 5, order_after(2, 7, "PLACED", "1.00"), lsn=2, offset=3)
    value = json.loads(unknown[1])
    del value["op"]
    unknown = (unknown[0], json.dumps(value), *unknown[2:])
    events = [
        change("orders", 1, "c", 0, order_after(1, 7, " pending ", "1.00"), lsn=1, offset=0),
        copy,
        copy,
        change("orders", 2, "c", 0, order_after(2, 7, "PLACED", "1.00"), lsn=1, offset=2),
        unknown,
    ]
    folder = _orders(spark, tmp_path, events)
    current = jobs.orders_current(spark, folder).collect()
    assert [(r.order_id, r.status) for r in current] == [(1, "SHIPPED")]
    staged = jobs.stg_orders_cdc(spark, folder).collect()
    assert len(staged) == 4
    assert {r.cdc_event_id: r.cdc_operation_name for r in staged}["shopdb.public.orders:0:3"] == "unknown"


def test_status_timeline(spark, tmp_path):
    events = [
        change("orders", 1, "c", 0.9, order_after(1, 7, " pending ", "9.00"), lsn=1, offset=0),
        change("orders", 1, "u", 1.5, order_after(1, 7, "PLACED", "9.00"), lsn=2, offset=1),
        change("orders", 1, "u", 2.1, order_after(1, 7, "shipped", "9.00"), lsn=3, offset=2),
        change("orders", 1, "d", 60, None, lsn=4, offset=3),
        change("orders", 2, "d", 0, None, lsn=1, offset=4),
        change("orders", 2, "c", 10, order_after(2, 7, "PLACED", "9.00"), lsn=2, offset=5),
        change("orders", 3, "c", 0, order_after(3, 7, "PLACED", "9.00"), lsn=1, offset=6),
        change("orders", 3, "u", 5, order_after(3, 7, None, "9.00"), lsn=2, offset=7),
        change("orders", 3, "u", 9, order_after(3, 7, "PLACED", "9.00"), lsn=3, offset=8),
    ]
    rows = jobs.order_status_history(spark, _orders(spark, tmp_path, events)).collect()
    got = sorted(
        (r.order_id, r.transition_sequence, r.previous_status, r.order_status, r.transition_type,
         r.seconds_in_previous_status)
        for r in rows
    )
    assert got == [
        (1, 1, None, "PLACED", "initial_state", None),
        (1, 2, "PLACED", "SHIPPED", "status_change", 1),
        (1, 3, "SHIPPED", "DELETED", "deletion", 57),
        (2, 1, None, "DELETED", "initial_state", None),
        (2, 2, "DELETED", "PLACED", "status_change", 10),
        (3, 1, None, "PLACED", "initial_state", None),
        (3, 2, "PLACED", "PLACED", "status_change", 9),
    ]
    deleted = [r for r in rows if r.order_status == "DELETED" and r.order_id == 1][0]
    assert deleted.customer_id is None


def test_event_id_hash(spark, tmp_path):
    events = [change("orders", 1, "c", 0, order_after(1, 7, "PLACED", "1.00"), offset=0)]
    rows = jobs.order_status_history(spark, _orders(spark, tmp_path, events)).collect()
    assert rows[0].cdc_event_id == hashlib.md5(b"shopdb.public.orders:0:0").hexdigest()


def test_as_of_ignores_later_commits(spark, tmp_path):
    events = [
        change("orders", 1, "c", 0, order_after(1, 7, "PLACED", "1.00"), lsn=1, offset=0),
        change("orders", 1, "d", 86400 * 20, None, lsn=2, offset=1),
        change("orders", 2, "c", 86400 * 20, order_after(2, 7, "PLACED", "1.00"), lsn=3, offset=2),
    ]
    folder = _orders(spark, tmp_path, events)
    as_of = jobs.current_state_as_of(spark, folder, "2026-11-15T00:00:00Z").collect()
    assert [r.order_id for r in as_of] == [1]
    assert jobs.orders_current(spark, folder).collect()[0].order_id == 2
