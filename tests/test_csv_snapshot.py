"""A delivered CSV snapshot loads without changing a value, and replaces the published one only if it is whole."""

from __future__ import annotations

import csv
import os

from changemart.plans.snapshot_jobs import load_csv_snapshot
from changemart.schemas import ENTITIES
from changemart.tables.publish import VersionedTables
from tests.records import new_folder

TIME = "2026-11-01 08:30:00.123456"
# Made-up rows; the first name holds everything that CSV treats in a special way.
NAME = ' Zoë "Z", \\ \n second line '
ROWS = {
    "customers": [[1, NAME, "", "z@example.org", "DE", TIME, TIME]],
    "products": [[5, 'Desk 24"', "OFFICE", "12.50", TIME, TIME]],
    "orders": [[7, 1, TIME, "PLACED", "25.00", TIME, TIME]],
    "order_items": [[9, 7, 5, 2, "12.50", TIME, TIME]],
}


def deliver(folder: str) -> None:
    for name, rows in ROWS.items():
        with open(os.path.join(folder, f"{ENTITIES[name].snapshot_table}.csv"), "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows([ENTITIES[name].column_names, *rows])


def test_values_survive_and_a_wrong_count_keeps_the_published_version(spark, tmp_path):
    folder, root = new_folder(tmp_path), new_folder(tmp_path)
    deliver(folder)
    expected = {spec.snapshot_table: 1 for spec in ENTITIES.values()}
    report = {(r.table_name, r.column_name): r[2:] for r in load_csv_snapshot(spark, folder, root, expected).collect()}
    assert report["shop_customers", "first_name"] == (1, 1, 1)
    assert report["shop_customers", "last_name"] == (1, 0, 0)
    store = VersionedTables(spark, root)
    published = store.published_version()
    row = store.read("shop_customers").first()
    assert (row.first_name, row.last_name) == (NAME, "") and row.created_at.microsecond == 123456

    load_csv_snapshot(spark, folder, root, {**expected, "shop_orders": 2}).collect()
    assert store.published_version() == published
