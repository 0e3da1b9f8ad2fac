"""Order lines batch by batch in arrival order, for all batches at once.

A batch is what landed at one time. When batches are taken in arrival order, a payload belongs to the first
batch that holds it, and the earliest valid copy of a transaction id is in Silver from its own batch on: no
later batch displaces it. So what each batch did follows from arrival times, and the number of Spark jobs
doesn't grow with the number of batches.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.month_table import month_of


def after_batch(rows: DataFrame, landed_at: _dt.datetime, arrival: str = "_ingestion_timestamp") -> DataFrame:
    """The rows that a table held once the batch of `landed_at` was processed.

    A table laid out by `arrival_month` (yyyyMM) is read up to that month only.
    """
    held = rows.where(F.col(arrival) <= F.lit(landed_at))
    if "arrival_month" in rows.columns:
        held = held.where(F.col("arrival_month") <= month_of(F.lit(landed_at)))
    return held


def batch_ledger(landed: DataFrame, bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row per batch: what became of its rows, and how large both tables were after it.

    `landed` are all landed lines, the others the tables made of them. Of a batch's rows,
    `repeated_rows` were known payloads, `rejected_rows` went to quarantine, `added_rows` to Silver, and
    `superseded_rows` were valid copies of an id that Silver had.
    """
    parts = {
        "landed_rows": landed.select("landed_at"),
        "rejected_rows": quarantine.select(F.col("ingestion_timestamp").alias("landed_at")),
        "added_rows": silver.select(F.col("_ingestion_timestamp").alias("landed_at")),
        "payloads": bronze.select(F.col("_ingestion_timestamp").alias("landed_at")),
    }
    tallies = [rows.groupBy("landed_at").agg(F.count(F.lit(1)).alias("rows")).withColumn("part", F.lit(part))
               for part, rows in parts.items()]
    batches = reduce(DataFrame.unionByName, tallies).groupBy("landed_at").agg(
        *[F.coalesce(F.sum(F.when(F.col("part") == part, F.col("rows"))), F.lit(0)).alias(part) for part in parts])
    # One row per landing time, far fewer than lines, so one task may add them up.
    so_far = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return batches.select(
        "landed_at", "landed_rows", (F.col("landed_rows") - F.col("payloads")).alias("repeated_rows"), "rejected_rows",
        "added_rows", (F.col("payloads") - F.col("rejected_rows") - F.col("added_rows")).alias("superseded_rows"),
        F.sum("added_rows").over(so_far).alias("silver_rows"), F.sum("rejected_rows").over(so_far).alias("quarantine_rows"))
