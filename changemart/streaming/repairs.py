"""Days of a streamed table that were computed again, beside the stream's own files.

A stream's table can't be rewritten while the stream appends to it. A repair is
therefore written next to it, and a small list says which days it replaces. Readers
follow the list, so they see a repair at once and whole, or not at all.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changemart.streaming.queries import stored_rows


class RepairedTable:
    """A table with one row per ``key``, partitioned by ``day``; ``made_at`` tells when a row was computed."""

    def __init__(self, spark: SparkSession, streamed: str, repairs: str, schema: T.StructType, key: str, day: str, made_at: str):
        self.spark, self.streamed, self.schema = spark, streamed, schema
        self.key, self.day, self.made_at = key, day, made_at
        self.rows, self.days = f"{repairs}/rows", f"{repairs}/days"

    def _rows(self) -> DataFrame:
        return stored_rows(self.spark, self.rows, T.StructType([*self.schema, T.StructField("run", T.StringType())]))

    def repair(self, rows: DataFrame) -> DataFrame:
        """Replace the days that ``rows`` holds by these rows; returns them as stored."""
        run, began = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
        ordered = rows.select(*self.schema.names).repartition(self.day).sortWithinPartitions(self.key)
        ordered.write.mode("errorifexists").partitionBy(self.day).parquet(f"{self.rows}/run={run}")
        stored = self._rows().filter(F.col("run") == run).drop("run")
        days = stored.select(self.day).distinct().select(self.day, F.lit(run).alias("run"), F.lit(began).alias("repaired_at"))
        days.coalesce(1).write.mode("append").parquet(self.days)
        return stored

    def read(self) -> DataFrame:
        """Every key's valid row.

        A repaired day consists of its last repair and of what the stream has added since:
        a window that was still open at the repair is complete in the stream's later row.
        """
        listed = T.StructType.fromDDL("run string, repaired_at timestamp").add(self.schema[self.day])
        days = stored_rows(self.spark, self.days, listed).groupBy(self.day)
        last = days.agg(F.max_by("run", "repaired_at").alias("run"), F.max("repaired_at").alias("_repaired_at"))
        added = stored_rows(self.spark, self.streamed, self.schema).join(last.drop("run"), self.day, "left")
        added = added.filter(F.col("_repaired_at").isNull() | (F.col(self.made_at) > F.col("_repaired_at")))
        repaired = self._rows().join(last, [self.day, "run"]).join(added.select(self.key), self.key, "left_anti")
        return repaired.select(*self.schema.names).unionByName(added.select(*self.schema.names))
