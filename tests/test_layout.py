"""Table layout helpers: integer ranges, clustered daily partitions, the calendar."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

from pyspark.sql import functions as F

from changemart.functions.dates import time_spine_daily
from changemart.tables.layout import integer_range_start, write_clustered


def test_integer_ranges(spark):
    df = spark.createDataFrame([(1,), (10000,), (10001,), (140000,), (140001,), (0,), (None,)], "id long")
    got = [r[0] for r in df.select(integer_range_start(F.col("id"), 1, 140001, 10000)).collect()]
    assert got == [1, 1, 10001, 130001, -1, -1, None]


def test_clustered_daily_partitions_are_sorted_within_files(spark, tmp_path):
    rows = [(dt.date(2026, 11, 1 + i % 3), (i * 7919) % 50, i) for i in range(300)]
    df = spark.createDataFrame(rows, "day date, customer_id long, id long")
    path = os.path.join(str(tmp_path), uuid.uuid4().hex)
    write_clustered(df, path, "day", ["customer_id"], "id")
    days = sorted(os.path.basename(p) for p in glob.glob(f"{path}/day=*"))
    assert days == ["day=2026-11-01", "day=2026-11-02", "day=2026-11-03"]
    for f in glob.glob(f"{path}/day=*/*.parquet"):
        keys = [(r.customer_id, r.id) for r in spark.read.parquet(f).collect()]
        assert keys == sorted(keys)
    assert spark.read.parquet(path).count() == 300


def test_calendar_bounds(spark):
    days = [r.date_day for r in time_spine_daily(spark, "2026-12-01").collect()]
    assert days[0] == dt.date(2022, 12, 1) and days[-1] == dt.date(2026, 12, 31)
    assert len(days) == len(set(days)) == (dt.date(2026, 12, 31) - dt.date(2022, 12, 1)).days + 1
