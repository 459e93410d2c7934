"""Each job with reference SQL returns exactly the rows the SQL states, at sf0.01 and on odd data."""

from __future__ import annotations

import pytest

from changemart.plans import arrival_jobs, bronze_jobs, capture_jobs, customer_jobs, event_time, jobs, merge_jobs, monitoring, refresh, reports, snapshot_jobs, wide_merge
from changemart.plans.sql_reference import QUERIES
from changemart.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {
    "envelope_decode": jobs.envelope_decode,
    "stg_customers_cdc": jobs.stg_customers_cdc,
    "stg_products_cdc": jobs.stg_products_cdc,
    "stg_orders_cdc": jobs.stg_orders_cdc,
    "stg_order_items_cdc": jobs.stg_order_items_cdc,
    "customers_current": jobs.customers_current,
    "products_current": jobs.products_current,
    "orders_current": jobs.orders_current,
    "order_items_current": jobs.order_items_current,
    "current_state_as_of": jobs.current_state_as_of,
    "order_status_history": jobs.order_status_history,
    "dim_customers": jobs.dim_customers,
    "dim_products": jobs.dim_products,
    "fct_orders": jobs.fct_orders,
    "fct_order_items": jobs.fct_order_items,
    "fct_order_status_transitions": jobs.fct_order_status_transitions,
    "wide_order_items_analytics": jobs.wide_order_items_analytics,
    "order_value_from_wide": jobs.order_value_from_wide,
    "order_fact_metrics": reports.order_fact_metrics,
    "item_fact_metrics": reports.item_fact_metrics,
    "order_metrics_by_country": reports.order_metrics_by_country,
    "country_order_summary": reports.country_order_summary,
    "filtered_metric_by_country": reports.filtered_metric_by_country,
    "metrics_by_order_day": reports.metrics_by_order_day,
    "metrics_by_order_month": reports.metrics_by_order_month,
    "metrics_by_order_status": reports.metrics_by_order_status,
    "order_metrics_by_country_day": reports.order_metrics_by_country_day,
    "order_metrics_by_customer_cohort": reports.order_metrics_by_customer_cohort,
    "item_metrics_by_category": reports.item_metrics_by_category,
    "item_metrics_by_country": reports.item_metrics_by_country,
    "item_metrics_by_day": reports.item_metrics_by_day,
    "item_metrics_by_product": reports.item_metrics_by_product,
    "metrics_across_facts": reports.metrics_across_facts,
    "metrics_on_time_spine": reports.metrics_on_time_spine,
    "transition_dwell_summary": reports.transition_dwell_summary,
    "unknown_order_statuses": reports.unknown_order_statuses,
    "orphan_current_lines": reports.orphan_current_lines,
    "unmapped_customer_countries": reports.unmapped_customer_countries,
    "snapshot_row_counts": snapshot_jobs.snapshot_row_counts,
    "orphan_rows": snapshot_jobs.orphan_rows,
    "check_referential_integrity": snapshot_jobs.check_referential_integrity,
    "check_order_totals": snapshot_jobs.check_order_totals,
    "snapshot_profile": snapshot_jobs.snapshot_profile,
    "heartbeat_decode": stream_jobs.heartbeat_decode,
    "order_metric_events": event_time.order_metric_events,
    "order_metrics_5m_rebuild": event_time.order_metrics_5m_rebuild,
    "order_metrics_5m": stream_jobs.order_metrics_5m,
    "capture_latency_by_topic": bronze_jobs.capture_latency_by_topic,
    "bronze_customers": stream_jobs.bronze_customers,
    "bronze_products": stream_jobs.bronze_products,
    "bronze_orders": stream_jobs.bronze_orders,
    "bronze_order_items": stream_jobs.bronze_order_items,
    "stream_fanout": stream_jobs.stream_fanout,
    "snapshot_backfill": snapshot_jobs.snapshot_backfill,
    "check_source_constraints": snapshot_jobs.check_source_constraints,
    "capture_record_copies": bronze_jobs.capture_record_copies,
    "order_status_funnel": reports.order_status_funnel,
    "product_price_history": reports.product_price_history,
    "current_order_totals": reports.current_order_totals,
    "customer_order_recency": reports.customer_order_recency,
    "query_metrics": reports.metrics_by_name,
    "products_bought_together": reports.products_bought_together,
    "customers_history": jobs.customers_history,
    "bronze_backfilled_customers": snapshot_jobs.backfilled_customers,
    "capture_outages": capture_jobs.capture_outages,
    "window_arrival_lag": capture_jobs.window_arrival_lag,
    "source_state_reconciliation": capture_jobs.source_state_reconciliation,
    "realtime_vs_current_orders": capture_jobs.realtime_vs_current_orders,
    "merge_current_orders": merge_jobs.merge_current_orders,
    "orders_missed_by_live_metrics": arrival_jobs.orders_missed_by_live_metrics,
    "order_backlog_by_day": reports.order_backlog_by_day,
    "merge_wide_order_items": wide_merge.merge_wide_order_items,
    "erase_deleted_customers": customer_jobs.erase_deleted_customers,
    "payload_field_drift": monitoring.payload_field_drift,
    "order_volume_alerts": monitoring.order_volume_alerts,
    "orders_with_customer_at_purchase": customer_jobs.orders_with_customer_at_purchase,
    "staging_checks": refresh.staging_checks,
    "silver_checks": refresh.silver_checks,
    "gold_checks": refresh.gold_checks,
    "delete_aware_checks": refresh.delete_aware_checks,
}


def test_every_statement_has_a_job():
    assert set(QUERIES) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, sf001, name):
    cols, rows = duckdb_rows(sf001, QUERIES[name])
    assert_same_rows(JOBS[name](spark, sf001), cols, rows)


ODD_CASES = sorted(QUERIES)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_data(spark, odd, name):
    cols, rows = duckdb_rows(odd, QUERIES[name])
    assert_same_rows(JOBS[name](spark, odd), cols, rows)
