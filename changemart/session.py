"""Session settings and shared storage locations.

Every job pins the session time zone to UTC, because all business and capture
times are UTC and date/hour truncation must not depend on the cluster's zone.
Jobs that write tables or stream checkpoints put them under the shared folder
named by ``spark.checkpoint.dir`` so that a lost executor or a restarted driver
finds them again.
"""

from __future__ import annotations

import tempfile
import uuid
from hashlib import sha256

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and stream checkpoints.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, which is then recorded in
    the session so that later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its tables"
        )
    root = tempfile.mkdtemp(prefix="changemart-")
    spark.sparkContext.setCheckpointDir(root)
    if spark.conf.isModifiable(CHECKPOINT_CONF):
        spark.conf.set(CHECKPOINT_CONF, root)
    return (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a fresh folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def dataset_folder(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """Return the lasting folder under the shared root for what a job publishes from ``data_dir``."""
    return f"{shared_root(spark)}/{purpose}/{sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


# Settings for large clusters. Adaptive execution sizes shuffle partitions from
# the measured data, switches joins to broadcast only after measuring a side,
# and splits skewed join partitions; RocksDB keeps streaming state off the heap.
SCALE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
