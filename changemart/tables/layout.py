"""Partitioned, clustered Parquet writes.

Rows are range-partitioned on (partition column, cluster keys, unique key) and
sorted the same way inside each task, so each file covers a narrow slice of the
cluster keys (tight row-group statistics for pruning), a large day is spread
over many tasks, and a hot cluster-key value is split by the trailing unique
key instead of landing in one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_clustered(
    df: DataFrame,
    path: str,
    partition_col: str,
    cluster_by: list[str] | tuple[str, ...],
    unique_key: str | None = None,
) -> None:
    """Write ``df`` as a new table at ``path``, partitioned and clustered.

    The path must not exist yet: published tables are replaced by writing a
    new version and switching readers, never by overwriting files in place.
    """
    order = [partition_col, *cluster_by, *([unique_key] if unique_key else [])]
    (
        df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order])
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read a partitioned table back with its declared schema, in column order."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*columns)


def integer_range_start(c: Column, start: int, end: int, interval: int) -> Column:
    """Start of the integer range holding ``c``: ranges [start, end) of width ``interval``.

    NULL gets NULL (its own partition); a value outside [start, end) gets -1
    (one shared partition for out-of-range values).
    """
    in_range = (c >= start) & (c < end)
    return F.when(in_range, F.lit(start) + F.floor((c - start) / interval) * interval).when(
        c.isNotNull(), F.lit(-1)
    ).cast("long")


def write_date_partitioned(
    df: DataFrame,
    path: str,
    date_col: str,
    cluster_by: list[str] | tuple[str, ...],
    unique_key: str | None = None,
) -> None:
    """Daily partitions of an existing DATE column, clustered within each day."""
    write_clustered(df, path, date_col, cluster_by, unique_key)


def write_range_partitioned(
    df: DataFrame,
    path: str,
    range_col: str,
    start: int,
    end: int,
    interval: int,
    cluster_by: list[str] | tuple[str, ...],
    unique_key: str | None = None,
) -> str:
    """Integer-range partitions of ``range_col``; returns the partition column name."""
    part = f"{range_col}_range"
    with_range = df.withColumn(part, integer_range_start(F.col(range_col), start, end, interval))
    write_clustered(with_range, path, part, cluster_by, unique_key)
    return part
