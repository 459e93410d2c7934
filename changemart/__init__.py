"""changemart: change-data analytics on Spark.

Decodes database change records into typed, append-only history, resolves that
history into current state and status timelines, publishes a star schema with a
wide reporting table, answers named business metrics, streams event-time window
metrics, and gates every layer with declared data checks.
"""

__version__ = "0.1.0"
