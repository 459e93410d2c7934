"""The newest event of every key, stored so that new events can be merged in.

Rebuilding current state ranks the whole change history. This table keeps what the
ranking found, the last event of every key, deletes included: an event that arrives
late is then compared with it and can neither overwrite a newer state nor revive a
deleted key. A merge reads and writes only the buckets whose keys have new events.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changemart.schemas import EVENT_ORDER
from changemart.tables.keyed import KeyedTable, Places


@dataclass(frozen=True)
class Merge:
    """A merge that is written but not yet published.

    ``changed`` has one row per key whose latest event is a new one: ``new``, that event, and
    ``old``, the one it takes the place of (NULL for a new key).
    """

    changed: DataFrame
    places: Places


class LatestEvents(KeyedTable):
    """Latest events by key, deletes included."""

    def newest(self, events: DataFrame) -> DataFrame:
        """The last event of every key, by commit time, log position and offset, NULLs lowest."""
        order = [F.col(c).desc_nulls_last() for c in (*EVENT_ORDER, "kafka_partition")]
        ranked = events.withColumn("_rank", F.row_number().over(Window.partitionBy(self.key).orderBy(*order)))
        return ranked.filter("_rank = 1").drop("_rank")

    def prepare(self, events: DataFrame) -> Merge:
        """Merge events without publishing the result yet.

        Events that are older than what is stored, or the same, change nothing.
        Events without a key are left out.
        """
        schema, places = events.schema, self.places()
        newest = self.newest(events.filter(F.col(self.key).isNotNull()))
        if not any(places.values()):  # nothing to compare with: what is stored now is what changed
            filled = self.fill(newest, places)
            first = self.read(schema, filled).select(F.struct(*schema.names).alias("new"), F.lit(None).cast(schema).alias("old"))
            return Merge(first, filled)

        scratch = f"{self.root}/changes/{uuid.uuid4().hex}"
        newest.withColumn("bucket", self.bucket_of(places)).write.parquet(f"{scratch}/newest")
        arrived = self.spark.read.parquet(f"{scratch}/newest")
        concerned = {r.bucket for r in arrived.select("bucket").distinct().collect()}
        stored = self.read(schema, places, concerned)

        new = arrived.select(self.key, "bucket", F.struct(*schema.names).alias("new"))
        old = stored.select(self.key, F.struct(*schema.names).alias("old"))
        later = F.col("old").isNull() | (event_order("new") > event_order("old"))
        new.join(old, self.key, "left").filter(later).write.parquet(f"{scratch}/changed")
        changed = self.spark.read.parquet(f"{scratch}/changed")
        return Merge(changed.select("new", "old"), self.replace(changed, schema, places))

    def merge(self, events: DataFrame) -> DataFrame:
        """Merge events, publish the result and return what changed; if nothing does, no version is written."""
        merged = self.prepare(events)
        self.publish(merged.places)
        return merged.changed


def event_order(event: str) -> Column:
    """What events of one key are ordered by; a NULL inside is lower than any value."""
    return F.struct(*(F.col(f"{event}.{c}") for c in (*EVENT_ORDER, "kafka_partition")))
