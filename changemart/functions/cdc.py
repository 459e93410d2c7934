"""Expressions over change-record metadata."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation codes of a change envelope and their readable names.
OPERATION_NAMES = {"r": "snapshot", "c": "insert", "u": "update", "d": "delete"}


def cdc_event_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Record identity ``topic:partition:offset``."""
    return F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp."""
    return F.timestamp_millis(ms)


def operation_name(op: Column) -> Column:
    """Readable name of an operation code; anything else, NULL included, is 'unknown'."""
    first, *rest = OPERATION_NAMES.items()
    expr = F.when(op == first[0], first[1])
    expr = reduce(lambda acc, kv: acc.when(op == kv[0], kv[1]), rest, expr)
    return expr.otherwise("unknown")


def is_delete(op: Column) -> Column:
    """True for a delete, false for other codes, NULL for a NULL code."""
    return op == F.lit("d")


def processing_latency_ms(envelope_ts_ms: Column, source_ts_ms: Column) -> Column:
    """Capture lag: when the connector saw the change minus its commit time."""
    return envelope_ts_ms - source_ts_ms


def processing_time(at=None) -> Column:
    """Wall-clock time of processing, or a fixed moment so that a rerun repeats exactly."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
