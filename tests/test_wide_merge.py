"""Merging changes of all sources into the stored wide table, against a full rebuild. All records are made up for the test."""

from __future__ import annotations

import random

import pytest

from changemart.plans.build import RetailBuild
from changemart.plans.wide_merge import INGEST_TIMES, WideOrderItems
from changemart.schemas import ENTITIES
from tests.records import change, iso, new_folder, order_after, write_table

STAMPS = {"created_at": iso(0), "updated_at": iso(0)}


def image(entity, key, chance):
    if entity == "orders":
        return order_after(key, chance.randint(1, 6), chance.choice(["PLACED", "SHIPPED"]), f"{chance.randint(1, 9)}.00")
    if entity == "order_items":
        return {"order_item_id": key, "order_id": chance.randint(1, 20), "product_id": chance.randint(1, 5), "quantity": 1, "unit_price": "2.00", **STAMPS}
    if entity == "products":
        return {"product_id": key, "product_name": chance.choice("ABC"), "category": "Toys", "unit_price": "2.00", **STAMPS}
    return {"customer_id": key, "first_name": chance.choice("XYZ"), "last_name": "Example", "email": None, "country": "US", **STAMPS}


def history(seed=5):
    chance, records = random.Random(seed), []
    for entity, keys in {"customers": 6, "products": 5, "orders": 20, "order_items": 60}.items():
        for key in range(1, keys + 1):
            for _ in range(chance.randint(1, 3)):
                op = chance.choice("ccuuuud")
                after = None if op == "d" else image(entity, key, chance)
                records.append(change(entity, key, op, chance.randint(0, 50), after, offset=len(records)))
    chance.shuffle(records)
    return records


@pytest.fixture
def build(spark, tmp_path):
    def of(records):
        folder = new_folder(tmp_path)
        write_table(spark, folder, "change_records", records)
        return RetailBuild(spark, folder)

    return of


def staged(build):
    return {name: build.staged(name, drop_copies=False) for name in ENTITIES}


def content(wide):
    columns = [c for c in wide.columns if c not in INGEST_TIMES]
    return {r.order_item_id: tuple(r) for r in wide.select(columns).collect()}


def test_merges_report_and_store_what_a_rebuild_would_differ_in(spark, tmp_path, build):
    records = history()
    table, before, known = WideOrderItems(spark, f"{tmp_path}/store", buckets=4), {}, []
    for part in (records[:90], records[90:]):
        known += part
        everything = build(known).wide_order_items_analytics
        after = content(everything)
        report = {r.order_item_id: r.action for r in table.merge(staged(build(part))).collect()}
        assert content(table.lines.read(everything.schema)) == after
        assert report == {
            key: "insert" if key not in before else "delete" if key not in after else "update"
            for key in before.keys() | after.keys()
            if before.get(key) != after.get(key)
        }
        before = after
    assert len(before) > 5


def test_the_first_merge_writes_every_row_once(tmp_path, spark, build):
    WideOrderItems(spark, f"{tmp_path}/store", buckets=4).merge(staged(build(history())))
    written = {path.relative_to(tmp_path / "store").parts[:-1] for path in tmp_path.glob("store/**/*.parquet")}
    assert written and all("rows" in parts or "versions" in parts for parts in written)


def test_a_merge_that_stopped_halfway_is_made_up_for(spark, tmp_path, build, monkeypatch):
    def fail(places):
        raise OSError("made up for the test")

    first = [record for record in history() if '"op": "d"' not in record[1]]
    table = WideOrderItems(spark, f"{tmp_path}/store", buckets=2)
    with monkeypatch.context() as broken:
        broken.setattr(table.lines, "publish", fail)
        with pytest.raises(OSError):
            table.merge(staged(build(first)))
    assert table.lines.versions.published_version() is None
    changes = staged(build(first))
    assert table.merge(changes).count() > 20
    version = table.lines.versions.published_version()
    assert table.merge(changes).count() == 0 and table.lines.versions.published_version() == version
