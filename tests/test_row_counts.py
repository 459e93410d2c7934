"""Snapshot row counts against counts that the caller expects."""

from __future__ import annotations

from changemart.plans import snapshot_jobs


def test_expected_counts_are_compared(spark, sf0001):
    report = snapshot_jobs.check_row_counts(spark, sf0001, {"shop_orders": 1, "shop_products": 12})
    rows = {r.table_name: (r.expected_count, r.matches) for r in report.collect()}
    assert rows == {"shop_orders": (1, False), "shop_products": (12, True)}
