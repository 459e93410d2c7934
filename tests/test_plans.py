"""Physical plan shapes the jobs rely on to scale."""

from __future__ import annotations

import pytest

from changemart.plans import capture_jobs, jobs, reports, snapshot_jobs
from changemart.plans.build import RetailBuild


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.orders_current,
        jobs.order_status_history,
        reports.order_metrics_by_country,
        reports.item_metrics_by_category,
        reports.metrics_across_facts,
        reports.order_fact_metrics,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_topic_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.orders_current(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scan and all("topic" in line and "shopdb.public.orders" in line for line in scan)


def test_current_state_limits_rows_before_the_shuffle(spark, sf001):
    text = plan(jobs.orders_current(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize(
    "job",
    [
        reports.country_order_summary,
        reports.item_metrics_by_category,
        lambda spark, folder: RetailBuild(spark, folder).wide_order_items_analytics,
    ],
)
def test_records_are_parsed_once(spark, sf001, job):
    filters = [line for line in optimized(job(spark, sf001)).splitlines() if "Filter" in line.split("(")[0]]
    assert filters and not any("from_json" in line for line in filters)


def test_history_shuffles_once_by_order(spark, sf001):
    text = plan(jobs.order_status_history(spark, sf001))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "order_id" in exchanges[0]


def test_country_metrics_aggregate_before_the_dimension_join(spark, sf001):
    text = optimized(reports.order_metrics_by_country(spark, sf001))
    join_at = text.find("Join LeftOuter")
    assert join_at >= 0
    below_join = text[join_at:]
    assert "Aggregate [customer_id" in below_join


def test_wide_table_resolves_orders_once(spark, sf001):
    df = RetailBuild(spark, sf001).wide_order_items_analytics
    exchanges = [line for line in plan(df).splitlines() if "hashpartitioning(order_id" in line]
    assert len(exchanges) == 1


@pytest.mark.parametrize("job", [jobs.envelope_decode, snapshot_jobs.snapshot_backfill, capture_jobs.capture_outages])
def test_copies_are_removed_from_decoded_rows(spark, sf0001, job):
    kept = [line for line in optimized(job(spark, sf0001)).splitlines() if "Aggregate" in line and "offset" in line]
    assert kept and not any("first(value" in line or "first(key" in line for line in kept)
