"""Per-key event ordering: landed-copy removal, latest state, and change timelines.

A key's events are ordered by (source_event_at, source_lsn, kafka_offset) with
NULLs lowest. Every operator here partitions by the entity key only, so a build
that chains them shuffles the change history once and sorts it once: a filter
between two windows keeps Spark's partitioning and sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changemart.schemas import EVENT_ORDER


def ascending_events(key: str) -> WindowSpec:
    """A key's events oldest first; the record partition breaks any remaining tie."""
    order = [F.col(c).asc_nulls_first() for c in (*EVENT_ORDER, "kafka_partition")]
    return Window.partitionBy(key).orderBy(*order)


def descending_events(key: str) -> WindowSpec:
    """A key's events newest first (the exact reverse of :func:`ascending_events`)."""
    order = [F.col(c).desc_nulls_last() for c in (*EVENT_ORDER, "kafka_partition")]
    return Window.partitionBy(key).orderBy(*order)


def drop_landed_copies(events: DataFrame, key: str) -> DataFrame:
    """Drop repeated copies of a record within each key's history.

    A copy repeats its record's partition, offset and every other column, so in
    event order it sits right after the original. Comparing each row with its
    predecessor removes copies inside the per-key shuffle that the history
    needs anyway, instead of a separate shuffle on the record identity.
    """
    w = ascending_events(key)
    same_record = F.lag("kafka_partition").over(w).eqNullSafe(F.col("kafka_partition")) & F.lag(
        "kafka_offset"
    ).over(w).eqNullSafe(F.col("kafka_offset"))
    return events.withColumn("_copy", same_record).filter(~F.col("_copy")).drop("_copy")


def latest_per_key(events: DataFrame, key: str, is_deleted: str = "is_deleted") -> DataFrame:
    """The newest event of each key, kept only when it is not a delete.

    Deletes are dropped after ranking, so a deleted key stays deleted; a NULL
    delete flag (unknown operation) hides its key as well. Spark plans the
    rank-1 filter as a group limit on both sides of the shuffle, so only one row
    per key and map task crosses the network, and landed copies need no
    separate removal.
    """
    ranked = events.withColumn("_rank", F.row_number().over(descending_events(key)))
    return ranked.filter((F.col("_rank") == 1) & ~F.col(is_deleted)).drop("_rank")


def keep_changes(events: DataFrame, key: str, value: Column, value_name: str) -> DataFrame:
    """Keep an event when its predecessor's value is NULL or differs.

    The comparison is deliberately not NULL-safe: in A, NULL, A both A rows stay
    and the NULL row goes.
    """
    w = ascending_events(key)
    with_value = events.withColumn(value_name, value)
    prev = F.lag(value_name).over(w)
    return (
        with_value.withColumn("_prev", prev)
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(value_name)))
        .drop("_prev")
    )


def timeline(kept: DataFrame, key: str, value_name: str, started_at: str) -> DataFrame:
    """Previous value, its start time and a sequence number from 1 over kept rows."""
    w = ascending_events(key)
    return (
        kept.withColumn("previous_" + value_name, F.lag(value_name).over(w))
        .withColumn("previous_started_at", F.lag(started_at).over(w))
        .withColumn("transition_sequence", F.row_number().over(w))
    )
