"""Snapshot CSV reading, metric grains and display rounding."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from changemart.operators.metrics import query_metrics
from changemart.plans import semantic as sm
from changemart.plans.build import RetailBuild
from changemart.schemas import ENTITIES
from changemart.sources.snapshot import read_snapshot_csv
from changemart.sources.tables import SourceTables


def test_csv_round_trip_keeps_quotes_and_empty_text(spark, tmp_path, sf001):
    products = SourceTables(spark, sf001).snapshot("products")
    path = os.path.join(str(tmp_path), uuid.uuid4().hex)
    (
        products.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    back = read_snapshot_csv(spark, path, ENTITIES["products"])
    expected = products.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in ("product_name", "category") else F.col(c)
          for c in products.columns]
    )
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert back.filter(F.col("product_name").contains('"')).count() == products.filter(
        F.col("product_name").contains('"')).count()


def test_coarser_grains_sum_to_days(spark, sf001):
    model = RetailBuild(spark, sf001).model
    days = query_metrics(model, ["order_count"], [sm.metric_time("day")]).agg(F.sum("order_count")).collect()[0][0]
    for grain in ("week", "month", "quarter", "year"):
        df = query_metrics(model, ["order_count"], [sm.metric_time(grain)])
        assert df.agg(F.sum("order_count")).collect()[0][0] == days


def test_display_rounding(spark, sf001):
    model = RetailBuild(spark, sf001).model
    row = query_metrics(model, ["average_non_cancelled_order_value", "cancellation_rate"], decimals=2).collect()[0]
    assert row.cancellation_rate == round(row.cancellation_rate, 2)
    assert row.average_non_cancelled_order_value == round(row.average_non_cancelled_order_value, 2)
