"""Merging new changes into stored current orders, against a full rebuild. All orders are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from changemart.plans.build import RetailBuild
from changemart.plans.merge_jobs import current_orders_store, merge_orders, published_current_orders
from changemart.plans.silver import current_state
from tests.records import change, new_folder, order_after, write_table


def histories(keys, seed=3):
    chance = random.Random(seed)
    records = []
    for key in keys:
        for step in range(chance.randint(1, 6)):
            op = chance.choice("ccuud")
            after = None if op == "d" else order_after(key, 1, chance.choice(["PLACED", "SHIPPED", None]), f"{step}.00")
            lsn = chance.choice([None, 1, 2, 3])
            records.append(change("orders", key, op, chance.choice([0, 5, 9]), after, lsn=lsn, offset=len(records), partition=key % 2))
    return records


def files(store):
    """Where every bucket's rows are."""
    return store.places()


@pytest.fixture
def staged(spark, tmp_path):
    def of(records):
        folder = new_folder(tmp_path)
        write_table(spark, folder, "change_records", records)
        return RetailBuild(spark, folder).staged("orders", drop_copies=False).drop("ingested_at").withColumn("ingested_at", F.lit(None).cast("timestamp"))

    return of


def test_merges_in_any_order_equal_a_full_rebuild(spark, tmp_path, staged):
    records = histories(range(1, 200))
    random.Random(1).shuffle(records)
    store = current_orders_store(spark, f"{tmp_path}/store", buckets=8)
    for part in (records[:200], records[200:400], records[100:300], records[400:]):
        merge_orders(store, staged(part))
    everything = staged(records)
    want = current_state(everything, "orders").drop("ingested_at")
    got = published_current_orders(store, everything.schema).drop("ingested_at")
    assert want.count() > 50 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_repeated_and_late_changes_leave_all_files(spark, tmp_path, staged):
    records = [change("orders", key, "u", 100, order_after(key, 1, "SHIPPED", "2.00"), offset=key) for key in range(1, 60)]
    gone = change("orders", 60, "d", 100, None, offset=60)
    store = current_orders_store(spark, f"{tmp_path}/store", buckets=8)
    assert merge_orders(store, staged([*records, gone])).count() == 59
    version, before = store.versions.published_version(), files(store)
    late = [change("orders", key, "c", 1, order_after(key, 1, "PLACED", "1.00"), offset=100 + key) for key in (3, 60)]
    assert merge_orders(store, staged([*records, gone, *late])).count() == 0
    assert store.versions.published_version() == version and files(store) == before


def test_only_touched_buckets_are_written(spark, tmp_path, staged):
    first = [change("orders", key, "c", 1, order_after(key, 1, "PLACED", "1.00"), offset=key) for key in range(1, 100)]
    store = current_orders_store(spark, f"{tmp_path}/store", buckets=16)
    merge_orders(store, staged(first))
    before = files(store)
    new = [
        change("orders", 7, "d", 9, None, offset=201),
        change("orders", 500, "c", 9, order_after(500, 1, "PLACED", "5.00"), offset=202),
        change("orders", 501, "c", 9, order_after(501, 1, "PLACED", "5.00"), offset=203),
        change("orders", 501, "d", 10, None, offset=204),
    ]
    report = {r.order_id: (r.action, r.total_amount and str(r.total_amount)) for r in merge_orders(store, staged(new)).collect()}
    assert report == {7: ("delete", None), 500: ("insert", "5.00")}
    after = files(store)
    assert 1 <= sum(after[b] != before[b] for b in before) <= 3
