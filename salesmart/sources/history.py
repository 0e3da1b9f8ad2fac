"""Version history of an append-only Bronze table, and reading it back in time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_history(bronze: DataFrame) -> DataFrame:
    """One row per ingestion batch (distinct `_ingestion_timestamp`).

    Files are distinct source files among the batch's rows, rows its Bronze
    rows, and `cumulative_rows` the running total in batch order. The running
    total is a window over the per-batch aggregate, one row per landing time,
    never over the Bronze rows themselves.
    """
    per_batch = bronze.groupBy(F.col("_ingestion_timestamp").alias("batch_time")).agg(
        F.count_distinct("_source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )
    running = Window.orderBy("batch_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.withColumn("cumulative_rows", F.sum("rows").over(running).cast("long"))


def read_as_of(bronze: DataFrame, ts: _dt.datetime) -> DataFrame:
    """Bronze rows ingested at or before `ts`: the append-only table as it stood then."""
    return bronze.where(F.col("_ingestion_timestamp") <= F.lit(ts).cast("timestamp"))
