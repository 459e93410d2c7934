"""Date and time expressions, and the daily calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in every job)."""
    return F.to_date(ts)


def time_of_day(ts: Column) -> Column:
    """Time of day as ``HH:mm:ss.SSSSSS`` text."""
    return F.date_format(ts, "HH:mm:ss.SSSSSS")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole elapsed seconds from start to end, truncated; NULL if either is NULL."""
    return F.timestamp_diff("SECOND", start, end)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def time_spine_daily(spark: SparkSession, as_of: str | dt.date) -> DataFrame:
    """One row per day from four years before ``as_of`` through 30 days after it.

    The calendar has a fixed size of about 1,500 rows whatever the data volume.
    """
    day = F.lit(as_date(as_of))
    return spark.range(1).select(
        F.explode(F.sequence(F.add_months(day, -48), F.date_add(day, 30))).alias("date_day")
    )
