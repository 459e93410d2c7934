"""Versioned table sets with a one-step switch for readers.

Each build writes a complete new version folder beside the published one and
never touches a folder that readers may be using. Publishing appends one
marker (a one-row dataset naming the version) under ``_published``; readers
take the marker with the highest sequence number. A failed build simply never
writes its marker, so readers keep the previous version byte for byte.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MARKER_SCHEMA = "seq long, version string"


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MARKER_SCHEMA).json(f"{self.root}/_published/*")
        except AnalysisException:
            return None

    def _latest(self) -> tuple[int, str] | None:
        markers = self._markers()
        if markers is None:
            return None
        row = markers.orderBy(F.col("seq").desc()).limit(1).collect()
        return (row[0]["seq"], row[0]["version"]) if row else None

    def published_version(self) -> str | None:
        latest = self._latest()
        return latest[1] if latest else None

    def new_version(self) -> str:
        """Name of a fresh, unpublished version folder."""
        return uuid.uuid4().hex

    def version_path(self, version: str) -> str:
        """Folder holding every table of one version."""
        return f"{self.root}/versions/{version}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.version_path(version)}/{table}"

    def publish(self, version: str) -> None:
        """Make ``version`` the one readers see, in one step."""
        latest = self._latest()
        seq = (latest[0] + 1) if latest else 1
        marker = self.spark.createDataFrame([(seq, version)], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_published/{seq:012d}")

    def read(self, table: str, schema=None) -> DataFrame:
        """The published version of ``table``."""
        version = self.published_version()
        if version is None:
            raise LookupError(f"nothing published under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.table_path(version, table))
