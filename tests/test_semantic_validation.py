"""Semantic model validation resolves every declaration, and reports a broken one."""

from __future__ import annotations

import dataclasses

import pytest

from changemart.operators.metrics import Metric
from changemart.plans import jobs, reports
from changemart.plans.build import RetailBuild
from changemart.plans.semantic_checks import validate


def test_every_declaration_resolves(spark, sf0001):
    rows = jobs.semantic_model_validation(spark, sf0001).collect()
    kinds = {r.object_kind for r in rows}
    assert kinds == {"entity", "dimension", "metric"}
    assert len([r for r in rows if r.object_kind == "metric"]) == 19
    assert all(r.resolved for r in rows)


def test_a_metric_on_a_missing_column_is_reported(spark, sf0001):
    model = RetailBuild(spark, sf0001).model
    broken = dataclasses.replace(model, metrics={**model.metrics, "bad": Metric("bad", "orders", "sum", "no_such_column")})
    rows = {r.object_name: r for r in validate(broken).collect()}
    assert rows["bad"].resolved is False and rows["bad"].message
    assert rows["order_count"].resolved is True


def test_an_undefined_entity_is_reported(spark, sf0001):
    model = RetailBuild(spark, sf0001).model
    without = {name: entity for name, entity in model.entities.items() if name != "order_item"}
    rows = {(r.object_kind, r.object_name): r for r in validate(dataclasses.replace(model, entities=without)).collect()}
    assert rows["entity", "order_item"].resolved is False
    assert rows["entity", "customer"].resolved is True


def test_requests_are_refused_by_name(spark, sf0001):
    with pytest.raises(ValueError, match="no_such_metric"):
        reports.metrics_by_name(spark, sf0001, metrics=("no_such_metric",))
    with pytest.raises(ValueError, match="customer__shoe_size"):
        reports.metrics_by_name(spark, sf0001, group_by=("customer__shoe_size",))
    with pytest.raises(ValueError, match="product__product_name cannot be reached from orders"):
        reports.metrics_by_name(spark, sf0001, group_by=("product__product_name",))


def test_line_metrics_by_a_column_of_their_order(spark, sf0001):
    found = reports.metrics_by_name(spark, sf0001, ("line_item_count",), ("retail_order__is_cancelled",)).collect()
    build = RetailBuild(spark, sf0001)
    assert sum(r.line_item_count for r in found) == build.fct_order_items.count()
    assert len(found) == len({r[0] for r in found}) > 1
