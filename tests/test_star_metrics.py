"""Star schema joins and the named metrics on a small hand-built shop.

Customers, products, orders and amounts are all made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from changemart.operators.metrics import query_metrics
from changemart.plans import jobs, reports
from changemart.plans import semantic as sm
from changemart.plans.build import RetailBuild
from tests.records import change, iso, new_folder, order_after, write_table


def _customer(cid, country, offset):
    after = {"customer_id": cid, "first_name": "Ana", "last_name": f"Test{cid}", "email": f"c{cid}@example.com",
             "country": country, "created_at": iso(0), "updated_at": iso(0)}
    return change("customers", cid, "r", 0, after, offset=offset)


def _product(pid, price, offset):
    after = {"product_id": pid, "product_name": f"Thing {pid}", "category": " garden", "unit_price": price,
             "created_at": iso(0), "updated_at": iso(0)}
    return change("products", pid, "r", 0, after, offset=offset)


def _item(iid, oid, pid, qty, price, offset):
    after = {"order_item_id": iid, "order_id": oid, "product_id": pid, "quantity": qty, "unit_price": price,
             "created_at": iso(0), "updated_at": iso(0)}
    return change("order_items", iid, "r", 0, after, offset=offset)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = new_folder(tmp_path_factory.mktemp("shop"))
    write_table(spark, folder, "change_records", [
        _customer(1, "US", 0),
        _customer(2, "de ", 1),
        _product(1, "10.00", 0),
        _product(2, "5.00", 1),
        change("orders", 1, "r", 0, order_after(1, 1, "DELIVERED", "30.00"), offset=0),
        change("orders", 2, "r", 0, order_after(2, 1, "SHIPPED", "10.00"), offset=1),
        change("orders", 3, "r", 0, order_after(3, 2, "CANCELLED", "5.00"), offset=2),
        _item(11, 1, 1, 2, "10.00", 0),
        _item(12, 1, 2, 2, "5.00", 1),
        _item(13, 2, 1, 1, "10.00", 2),
        _item(14, 3, 2, 1, "5.00", 3),
        _item(15, 9, 1, 1, "10.00", 4),
    ])
    write_table(spark, folder, "heartbeat_records", [])
    return folder


def test_inner_joins_drop_orphan_lines(spark, shop):
    assert jobs.fct_order_items(spark, shop).count() == 4
    wide = jobs.wide_order_items_analytics(spark, shop)
    assert wide.count() == 4
    assert sum(r.total_amount for r in wide.collect()) == Decimal("75.00")
    assert jobs.order_value_from_wide(spark, shop).collect()[0].order_value == Decimal("45.00")


def test_order_and_item_metrics(spark, shop):
    o = reports.order_fact_metrics(spark, shop).collect()[0]
    assert (o.order_count, o.distinct_customer_count, o.gross_order_value, o.non_cancelled_order_value) == (
        3, 2, Decimal("45.00"), Decimal("40.00"))
    assert o.average_non_cancelled_order_value == Decimal("20.000000000")
    assert (o.processing_order_count, o.processing_order_value, o.shipped_order_count, o.shipped_order_value) == (
        0, Decimal("0.00"), 1, Decimal("10.00"))
    assert (o.delivered_order_count, o.cancelled_order_count) == (1, 1)
    assert o.cancellation_rate == pytest.approx(1 / 3) and o.delivery_rate == pytest.approx(1 / 3)
    i = reports.item_fact_metrics(spark, shop).collect()[0]
    assert tuple(i) == (4, 5, 4, Decimal("40.00"), 2, 1)


def test_metric_filter_removes_groups_unless_another_metric_keeps_them(spark, shop):
    model = RetailBuild(spark, shop).model
    alone = query_metrics(model, ["non_cancelled_order_value"], [sm.COUNTRY]).collect()
    assert [(r.country_name, r.non_cancelled_order_value) for r in alone] == [("United States", Decimal("40.00"))]
    both = query_metrics(
        model, ["order_count", "non_cancelled_order_value", "average_non_cancelled_order_value"], [sm.COUNTRY]
    )
    got = {r.country_name: tuple(r)[1:] for r in both.collect()}
    assert got["Germany"] == (1, Decimal("0.00"), None)


def test_category_is_cleaned(spark, shop):
    cats = {r.product_category for r in jobs.dim_products(spark, shop).collect()}
    assert cats == {"GARDEN"}


def test_across_facts_keeps_each_grain(spark, shop):
    rows = {r.country_name: tuple(r)[1:] for r in reports.metrics_across_facts(spark, shop).collect()}
    assert rows["United States"] == (2, Decimal("40.00"), 3, Decimal("40.00"))
    assert rows["Germany"] == (1, Decimal("5.00"), 1, Decimal("0.00"))


def test_full_name_needs_both_parts(spark):
    from changemart.functions.text import full_name

    df = spark.createDataFrame([("Ana", "Li"), ("Ana", None)], "a string, b string")
    assert [r[0] for r in df.select(full_name(df.a, df.b)).collect()] == ["Ana Li", None]
