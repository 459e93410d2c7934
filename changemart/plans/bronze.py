"""Bronze history in batch: the decoded change log of each entity.

The streaming ingest (:mod:`changemart.streaming.queries`) writes the same rows
continuously; this module derives them from landed records in one batch, for
rebuilds and for jobs that start from the raw topic extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from changemart.operators.state import drop_landed_copies
from changemart.schemas import DEFAULT_TOPIC_PREFIX, ENTITIES
from changemart.sources.records import decode_changes


def bronze_history(
    records: DataFrame,
    entity: str,
    drop_copies: bool = True,
    topic_prefix: str = DEFAULT_TOPIC_PREFIX,
    ingested_at=None,
) -> DataFrame:
    """One entity's Bronze rows, one per record.

    ``drop_copies=False`` leaves landed copies in place for consumers that do
    not see them (latest-per-key), which saves the ordering pass.
    """
    spec = ENTITIES[entity]
    decoded = decode_changes(records, spec, topic_prefix, ingested_at)
    return drop_landed_copies(decoded, spec.key) if drop_copies else decoded
