"""A table of rows with a unique key, of which a change rewrites only the part it concerns.

Keys are dealt to buckets by hash. Replacing rows writes the buckets that hold them as
new files; all other buckets keep theirs. A version is a list that says where each
bucket's files are, so readers switch from one version to the next in one step, and
a job that fails before leaves the published one as it was. One job may write at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changemart.tables.publish import VersionedTables

LIST = "buckets"
LIST_SCHEMA = "bucket int, batch string"

#: For every bucket the batch that wrote its files, None if it is empty.
Places = dict[int, str | None]


class KeyedTable:
    """The table below ``root``; ``key`` is its key column.

    ``buckets`` counts when the first version is published and holds from then on; a bucket should
    hold as many keys as one task writes well.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self.versions = VersionedTables(spark, self.root)

    def places(self) -> Places:
        """Where the published rows are."""
        if self.versions.published_version() is None:
            return dict.fromkeys(range(self.buckets))
        return {r.bucket: r.batch for r in self.versions.read(LIST, LIST_SCHEMA).collect()}

    def bucket_of(self, places: Places) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(len(places))).cast("int")

    def read(self, schema, places: Places | None = None, buckets: set[int] | None = None) -> DataFrame:
        """The published rows, or those at ``places``; of all buckets or only those named."""
        places = self.places() if places is None else places
        wanted = sorted(places if buckets is None else buckets)
        paths = [f"{self.root}/rows/{places[b]}/bucket={b}" for b in wanted if places[b]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, changed: DataFrame, schema, places: Places) -> Places:
        """Write rows in place of those with their keys; returns the new places, not yet published.

        ``changed`` holds the key, its ``bucket`` and the row as ``new``, NULL to remove it.
        It is read several times, so it should be a written table.
        """
        touched = {r.bucket for r in changed.select("bucket").distinct().collect()}
        if not touched:
            return places
        kept = self.read(schema, places, touched).join(changed.select(self.key), self.key, "left_anti")
        rows = kept.withColumn("bucket", self.bucket_of(places)).unionByName(changed.filter("new is not null").select("new.*", "bucket"))
        return self._written(rows, places, touched)

    def fill(self, rows: DataFrame, places: Places) -> Places:
        """Write the rows of a table that has none yet; returns their places, not yet published."""
        return self._written(rows.withColumn("bucket", self.bucket_of(places)), places, set(places))

    def _written(self, rows: DataFrame, places: Places, touched: set[int]) -> Places:
        """``places`` after ``rows`` are written as all that the buckets ``touched`` hold."""
        batch = uuid.uuid4().hex
        path = f"{self.root}/rows/{batch}"
        rows.repartition("bucket").sortWithinPartitions("bucket", self.key).write.partitionBy("bucket").parquet(path)
        filled = {r.bucket for r in self.spark.read.schema(rows.schema).parquet(path).select("bucket").distinct().collect()}
        return {**places, **{b: batch if b in filled else None for b in touched}}

    def publish(self, places: Places) -> None:
        """Let readers see the rows at ``places``; no version is written if they do so already."""
        if places == self.places():
            return
        version = self.versions.new_version()
        table = self.spark.createDataFrame(sorted(places.items()), LIST_SCHEMA)
        table.coalesce(1).write.parquet(self.versions.table_path(version, LIST))
        self.versions.publish(version)
