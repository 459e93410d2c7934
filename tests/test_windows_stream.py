"""Five-minute window metrics from a stream, across a restart from its checkpoint."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from changemart.plans.event_time import rebuild_window_metrics, repair_windows, window_table
from changemart.sources.tables import SourceTables
from changemart.streaming import jobs
from changemart.streaming.queries import CATCH_UP_TRIGGER, finish, order_metrics_stream, start_parquet_sink
from tests.records import EPOCH, change, heartbeat, new_folder, order_after, write_table


def _run(spark, folder, out):
    src = SourceTables(spark, folder)
    stream = order_metrics_stream(src.stream("change_records"), src.stream("heartbeat_records"))
    finish([start_parquet_sink(stream, f"{out}/table", f"{out}/_checkpoint", "window_date", CATCH_UP_TRIGGER)])


def _order(t, op, customer, amount, offset):
    return change("orders", 100 + offset, op, t, order_after(100 + offset, customer, "PLACED", amount), offset=offset)


def test_windows_close_once_and_late_orders_are_left_out(spark, tmp_path):
    folder = new_folder(tmp_path)
    out = os.path.join(folder, "out")
    write_table(spark, folder, "change_records", [
        _order(10, "c", 1, "10.00", 0),
        _order(20, "c", 1, "20.00", 1),
        _order(299, "c", 2, "5.01", 2),
        _order(30, "r", 3, "99.00", 3),
        _order(300, "u", 1, "10.00", 4),
        _order(1210, "c", 4, "7.00", 5),
    ])
    write_table(spark, folder, "heartbeat_records", [heartbeat(t, i) for i, t in enumerate([40, 70, 640, 1400])])
    _run(spark, folder, out)
    write_table(spark, folder, "change_records", [_order(50, "c", 9, "1.00", 6), _order(1220, "c", 5, "8.01", 7)])
    write_table(spark, folder, "heartbeat_records", [heartbeat(1540, 4)])
    _run(spark, folder, out)

    rows = spark.read.parquet(f"{out}/table").collect()
    got = {
        int((r.window_start.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()): (
            r.order_count,
            r.gross_revenue,
            r.average_order_value,
            r.unique_customers,
            None
            if r.watermark_advanced_at is None
            else round((r.watermark_advanced_at.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()),
        )
        for r in rows
    }
    assert len(rows) == len(got)
    assert got == {
        0: (3, Decimal("35.01"), Decimal("11.67"), 2, 70),
        300: (0, Decimal("0.00"), None, 0, None),
        600: (0, Decimal("0.00"), None, 0, 640),
        1200: (2, Decimal("15.01"), Decimal("7.51"), 2, 1400),
    }


def test_readers_see_repaired_days_and_what_streams_in_later(spark, tmp_path):
    """Made-up orders: one comes too late for its window, another window closes after the repair."""
    folder = new_folder(tmp_path)
    table = window_table(spark, folder)
    assert table.read().count() == 0

    def stream():
        jobs.run_fanout(spark, folder, folder)
        return {r.window_start.minute: r.order_count for r in table.read().collect()}

    write_table(spark, folder, "change_records", [_order(10, "c", 1, "1.00", 0), _order(310, "c", 1, "1.00", 1)])
    write_table(spark, folder, "heartbeat_records", [heartbeat(400, 0)])
    assert stream() == {0: 1}
    write_table(spark, folder, "change_records", [_order(20, "c", 2, "1.00", 2)])
    write_table(spark, folder, "heartbeat_records", [heartbeat(410, 1)])
    assert stream() == {0: 1}
    files = sorted(os.listdir(f"{folder}/order_metrics_5m"))
    repair_windows(table, rebuild_window_metrics(spark, folder))
    assert {r.window_start.minute: r.order_count for r in table.read().collect()} == {0: 2, 5: 1}
    assert sorted(os.listdir(f"{folder}/order_metrics_5m")) == files
    write_table(spark, folder, "change_records", [_order(320, "c", 2, "1.00", 3)])
    write_table(spark, folder, "heartbeat_records", [heartbeat(700, 2)])
    assert stream() == {0: 2, 5: 2}


def test_streamed_windows_hold_no_set_of_customers(spark, tmp_path):
    folder = new_folder(tmp_path)
    orders = [_order(i % 290, "c", i % 400 or None, "0.05" if i % 3 else None, i) for i in range(1000)]
    write_table(spark, folder, "change_records", orders)
    write_table(spark, folder, "heartbeat_records", [heartbeat(900, 0)])
    got = jobs.order_metrics_5m(spark, folder).filter("order_count > 0").drop("metric_generated_at").collect()
    whole = rebuild_window_metrics(spark, folder).filter("order_count > 0").drop("metric_generated_at").collect()
    assert got == whole and (got[0].unique_customers, got[0].order_count) == (399, 1000)
    src = SourceTables(spark, folder)
    stream = order_metrics_stream(src.stream("change_records"), src.stream("heartbeat_records"))
    assert "collect_set" not in stream._jdf.queryExecution().analyzed().toString()


def test_every_sink_subscribes_to_its_own_topics(spark, tmp_path, monkeypatch):
    folder, opened = new_folder(tmp_path), []
    write_table(spark, folder, "change_records", [_order(10, "c", 1, "1.00", 0)])
    write_table(spark, folder, "heartbeat_records", [heartbeat(400, 0)])

    def topics_from_files(spark, servers, topics, start):
        opened.append((*topics, start))
        return SourceTables(spark, folder).stream("heartbeat_records" if "heartbeat" in topics[0] else "change_records")

    monkeypatch.setattr(jobs, "kafka_records", topics_from_files)
    paths = jobs.run_topic_fanout(spark, "nowhere:9092", folder, CATCH_UP_TRIGGER)
    changes = [f"shopdb.public.{name}" for name in ("customers", "order_items", "orders", "orders", "products")]
    assert sorted(opened) == [("shopdb.heartbeat", "latest"), *((topic, "earliest") for topic in changes)]
    assert spark.read.parquet(paths["bronze_orders"]).count() == 1
