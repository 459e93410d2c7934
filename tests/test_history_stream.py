"""Streamed histories: late records and copies over restarts, folders as input, strict JSON, failing sinks."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from changemart.operators.metrics import _average
from changemart.plans.arrival_jobs import orders_missed_by_live_metrics
from changemart.schemas import RECORD_SCHEMA
from changemart.sources.records import parse_json
from changemart.sources.tables import SourceTables
from changemart.streaming import jobs, queries
from changemart.streaming.queries import CATCH_UP_TRIGGER, bronze_stream, finish, start_history_sink
from tests.records import EPOCH, change, heartbeat, new_folder, order_after, write_table

HOUR = 3600


def order(at, offset):
    return change("orders", offset, "c", at, order_after(offset, 1, "PLACED", "1.00"), offset=offset)


def stream_orders(spark, folder, trigger=None):
    stream = bronze_stream(SourceTables(spark, folder).stream("change_records"), "orders")
    return start_history_sink(
        stream, f"{folder}/out/orders", f"{folder}/out/_checkpoint", "source_event_date", trigger=trigger or CATCH_UP_TRIGGER
    )


def test_late_records_are_kept_and_later_copies_are_not(spark, tmp_path):
    folder = new_folder(tmp_path)
    write_table(spark, folder, "change_records", [order(100 * HOUR + i, i) for i in range(10)] + [order(100 * HOUR, 0)])
    finish([stream_orders(spark, folder)])
    write_table(spark, folder, "change_records", [order(52 * HOUR + i, 20 + i) for i in range(5)] + [order(100 * HOUR + 3, 3)])
    finish([stream_orders(spark, folder)])
    offsets = [r.kafka_offset for r in spark.read.parquet(f"{folder}/out/orders").collect()]
    assert sorted(offsets) == [*range(10), *range(20, 25)]


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_a_table_streams_whether_file_or_folder(spark, tmp_path, sf0001, scheme):
    def streamed(folder):
        name = f"seen_{time.time_ns()}"
        stream = SourceTables(spark, folder).stream("change_records")
        finish([stream.writeStream.format("memory").queryName(name).trigger(**CATCH_UP_TRIGGER).start()])
        return spark.table(name).count()

    rows = SourceTables(spark, sf0001).change_records()
    rows.repartition(3).write.parquet(f"{tmp_path}/change_records.parquet")
    assert streamed(scheme + sf0001) == streamed(f"{scheme}{tmp_path}") == rows.count() > 0


@pytest.mark.parametrize("text", ["", " ", '{"n":1} xyz', '{"n":1}{"n":2}', '{"n":1},{"n":2}', "{", "1"])
def test_anything_but_one_object_fails(spark, text):
    schema = F.from_json(F.lit("{}"), "n long")  # the type of a declared schema
    table = spark.createDataFrame([(text,)], "text string").select(schema.alias("x"), "text")
    with pytest.raises(Exception):
        table.select(parse_json("text", table.schema["x"].dataType)).collect()


def test_one_object_and_null_parse(spark):
    table = spark.createDataFrame([(' {"n":1} ',), (None,)], "text string")
    kind = table.select(F.from_json(F.lit("{}"), "n long").alias("x")).schema["x"].dataType
    assert [r.x and r.x.n for r in table.select(parse_json("text", kind).alias("x")).collect()] == [1, None]


def test_averages_are_exact_for_very_large_and_negative_sums(spark):
    rows = [("123456789012345678901.23", 7), ("-0.05", 3), ("10.00", 3), ("0.00", 0)]
    table = spark.createDataFrame(rows, "total string, n long")
    got = [r.x for r in table.select(_average(F.col("total").cast("decimal(38,2)"), F.col("n")).alias("x")).collect()]
    assert list(map(str, got)) == ["17636684144620811271.604285714", "-0.016666667", "3.333333333", "None"]


def test_one_failing_sink_stops_the_job(spark, tmp_path):
    folder = new_folder(tmp_path)
    write_table(spark, folder, "change_records", [order(10, 1)])
    healthy = stream_orders(spark, folder, {"processingTime": "1 second"})
    broken = SourceTables(spark, folder).stream("change_records").select(F.raise_error(F.lit("made to fail")).alias("x"))
    failing = broken.writeStream.format("noop").option("checkpointLocation", os.path.join(folder, "c")).start()
    began = time.time()
    with pytest.raises(Exception, match="made to fail"):
        finish([healthy, failing])
    assert not healthy.isActive and time.time() - began < 60


def test_new_offsets_are_appended_without_reading_stored_rows(spark, tmp_path, monkeypatch):
    folder, reads = new_folder(tmp_path), []
    real = queries.stored_rows
    monkeypatch.setattr(queries, "stored_rows", lambda *args: reads.append(1) or real(*args))
    for i in range(4):
        path = write_table(spark, folder, "change_records", [order(10 + i, i)])
    stream = bronze_stream(spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path), "orders")
    finish([start_history_sink(stream, f"{folder}/out", f"{folder}/c", "source_event_date", trigger=CATCH_UP_TRIGGER)])
    assert len(reads) == 1  # the highest offsets, when the query starts
    write_table(spark, folder, "change_records", [order(11, 1), order(20, 9)])
    finish([start_history_sink(stream, f"{folder}/out", f"{folder}/c", "source_event_date", trigger=CATCH_UP_TRIGGER)])
    assert len(reads) == 3
    assert sorted(r.kafka_offset for r in spark.read.parquet(f"{folder}/out").collect()) == [0, 1, 2, 3, 9]


def test_empty_topics_give_empty_results(spark, tmp_path):
    folder = new_folder(tmp_path)
    for table in ("change_records", "heartbeat_records"):
        write_table(spark, folder, table, [])
    for job in (jobs.bronze_orders, jobs.bronze_customers, jobs.bronze_products, jobs.bronze_order_items, jobs.heartbeat_decode, jobs.order_metrics_5m):
        assert job(spark, folder).count() == 0
    assert {r.sink_name: r.row_count for r in jobs.stream_fanout(spark, folder).collect()} == dict.fromkeys(jobs.SINKS, 0)


def test_late_orders_are_kept_but_not_counted(spark, tmp_path):
    """Made-up orders: one of the first window arrives hours after it closed."""
    folder = new_folder(tmp_path)
    late = (*order(20, 999)[:5], (EPOCH + dt.timedelta(hours=9)).replace(tzinfo=None))
    write_table(spark, folder, "change_records", [order(i * 300 + 10, i) for i in range(120)] + [late])
    write_table(spark, folder, "heartbeat_records", [heartbeat(i * 30, i) for i in range(1200)])
    found = {r.window_start: r for r in jobs.late_event_handling(spark, folder, batches=4).collect()}
    first = found[min(found)]
    assert (first.history_order_count, first.streamed_order_count, first.late_order_count) == (2, 1, 1)
    assert sum(r.late_order_count or 0 for r in found.values()) == 1
    assert [r.order_id for r in orders_missed_by_live_metrics(spark, folder).collect()] == [999]


def test_a_micro_batch_lands_in_several_files(spark, tmp_path):
    folder, arrived = new_folder(tmp_path), []
    write_table(spark, folder, "change_records", [order(i * 300 + 10, i) for i in range(120)])
    write_table(spark, folder, "heartbeat_records", [heartbeat(i * 30, i) for i in range(1200)])
    stream = jobs.land_by_arrival(spark, folder, f"{folder}/landed", batches=4, file_records=100)
    assert len(spark.read.parquet(f"{folder}/landed/log").inputFiles()) == 4 * 3
    note = lambda batch, _: arrived.append(batch.selectExpr("count(*)", "min(timestamp)", "max(timestamp)").first())
    finish([stream.writeStream.foreachBatch(note).option("checkpointLocation", f"{folder}/c").trigger(**CATCH_UP_TRIGGER).start()])
    assert len(arrived) == 4 and sum(n for n, _, _ in arrived) == 1320
    assert all(last <= first for (_, _, last), (_, first, _) in zip(arrived, arrived[1:]))
