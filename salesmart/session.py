"""Session settings, shared storage and materialisation of intermediate layers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

# Settings the warehouse jobs are written for: adaptive execution re-plans
# joins and shuffle sizes at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# How stored tables are written: hashes and ids take about half the room they take by default.
STORED = {"compression": "zstd"}


def build_session(
    app_name: str = "salesmart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_storage(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir` or the context."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    try:
        ckpt = spark.sparkContext.getCheckpointDir()
    except Exception:
        return None
    return os.path.dirname(ckpt.rstrip("/")) if ckpt else None


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's tables under the shared storage.

    Raises when the session names no shared storage: a job must not fall back
    to a machine-local temporary folder on a cluster.
    """
    root = shared_storage(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for the tables this job writes")
    return os.path.join(root, "salesmart", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute `df` once and return a frame that reads the stored result.

    With `path` (a folder in shared storage), the rows are written there as a
    Parquet table and read back: the lineage is cut, an executor loss costs no
    recomputation, and later readers get column pruning and filter pushdown.
    Without a path the frame is persisted, spilling to disk.
    """
    if path:
        df.write.options(**STORED).mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
