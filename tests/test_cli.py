"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import os
import uuid

from changemart import cli


def test_jobs_are_discovered():
    jobs = cli.available_jobs()
    assert {"orders_current", "country_order_summary", "gated_refresh", "bronze_orders"} <= set(jobs)
    assert "run_fanout" not in jobs


def test_runs_a_job_into_a_new_path(spark, tmp_path, sf0001):
    out = os.path.join(str(tmp_path), uuid.uuid4().hex)
    assert cli.main(["snapshot_row_counts", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4


def test_runs_a_metric_request(spark, tmp_path, sf0001):
    out = os.path.join(str(tmp_path), uuid.uuid4().hex)
    request = ["--metrics", "order_count,delivery_rate", "--group-by", "metric_time__month", "--decimals", "3"]
    assert cli.main(["metrics_by_name", sf0001, *request, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["metric_time__month", "order_count", "delivery_rate"]
