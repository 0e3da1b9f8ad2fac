"""Bronze layer: landed payloads once each, as received, with lineage.

`bronze_table` is the pure transformation; `load_bronze` writes all datasets,
failing before any write when a required dataset has nothing landed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.defaults import FIRST_BATCH, UPDATE_BATCH
from salesmart.functions.hashing import record_hash
from salesmart.operators.dedup import reduce_repeated
from salesmart.session import STORED
from salesmart.sources.landing import HIGH_VOLUME, LANDING_SPECS, LandingSpec, read_landing
from salesmart.sources.lineage import dedup_content, with_lineage

# Datasets whose Bronze table carries the `dt` partition column.
PARTITIONED = {"sales_transactions"}


def bronze_table(landed: DataFrame, spec: LandingSpec | str, batch_id: str = FIRST_BATCH) -> DataFrame:
    """Bronze rows of one landing dataset: one row per distinct payload.

    Payload columns are kept as received text. `_record_hash` identifies the
    payload; among copies, the lineage of the earliest landed one is kept.
    """
    spec = LANDING_SPECS[spec] if isinstance(spec, str) else spec
    stamped = with_lineage(landed, spec.payload, batch_id, with_dt=spec.name in PARTITIONED)
    return reduce_repeated(stamped, "_record_hash", dedup_content) if spec.name in HIGH_VOLUME else dedup_content(stamped)


def append_updates(bronze: DataFrame, updates: DataFrame, batch_id: str = UPDATE_BATCH) -> DataFrame:
    """Bronze after appending a change feed: only payloads not already present.

    `updates` are landing rows of the same payload columns as `bronze`. Each new
    payload is stamped with `batch_id` and appended once, so appending the same
    feed again adds nothing.
    """
    payload = [
        c for c in bronze.columns
        if c not in ("_source_file", "_ingestion_timestamp", "_source_system", "_batch_id",
                     "_record_hash", "dt")
    ]
    stamped = dedup_content(with_lineage(updates, payload, batch_id, with_dt="dt" in bronze.columns))
    fresh = stamped.join(bronze.select("_record_hash"), "_record_hash", "left_anti")
    return bronze.unionByName(fresh.select(*bronze.columns))


def landed_counts(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, int]:
    """Rows landed per dataset; a missing table counts 0.

    A count that needs no column is answered from Parquet footers, so this
    check reads no data.
    """
    from salesmart.sources.inventory import read_if_exists
    from salesmart.sources.landing import landing_table_path

    counts = {}
    for name in names:
        table = read_if_exists(spark, landing_table_path(root, name))
        counts[name] = 0 if table is None else table.count()
    return counts


def by_day(bronze: DataFrame, spec: LandingSpec) -> DataFrame:
    """Bronze rows brought together by `dt`, a large day in several partitions.

    The record hash follows from the payload, so it is made again in place of being moved.
    """
    moved = bronze.drop("_record_hash").hint("rebalance", "dt")
    return moved.withColumn("_record_hash", record_hash(spec.payload)).select(*bronze.columns)


def load_bronze(
    spark: SparkSession,
    root: str,
    target: str,
    batch_id: str = FIRST_BATCH,
    names: Iterable[str] | None = None,
) -> dict[str, int]:
    """Write one Bronze Parquet table per landing dataset under `target`.

    Required datasets are checked first: if any has no landed rows the load
    stops with an error naming all of them, before anything is written. Order
    lines are stored partitioned by `dt`, a large day as several files. Returns the rows
    written per table.
    """
    names = list(names or LANDING_SPECS)
    counts = landed_counts(spark, root, names)
    empty = [n for n in names if LANDING_SPECS[n].required and counts.get(n, 0) == 0]
    if empty:
        raise ValueError(f"empty landing datasets: {', '.join(sorted(empty))}")
    written: dict[str, int] = {}
    for name in names:
        if counts.get(name, 0) == 0:
            continue
        rows = Observation(f"bronze_{name}")
        df = bronze_table(read_landing(spark, root, name), name, batch_id)
        df = df.observe(rows, F.count(F.lit(1)).alias("rows"))
        path = os.path.join(target, name)
        if name in PARTITIONED:
            by_day(df, LANDING_SPECS[name]).write.options(**STORED).mode("overwrite").partitionBy("dt").parquet(path)
        else:
            df.write.options(**STORED).mode("overwrite").parquet(path)
        written[name] = rows.get["rows"]
    return written


def read_bronze(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a Bronze table written by :func:`load_bronze`, columns in Bronze order."""
    spec = LANDING_SPECS[name]
    df = spark.read.parquet(os.path.join(target, name))
    cols = list(spec.payload) + [
        "_source_file", "_ingestion_timestamp", "_source_system", "_batch_id", "_record_hash",
    ]
    if name in PARTITIONED:
        cols.append("dt")
    return df.select(*cols)


def bronze_tables(
    spark: SparkSession, root: str, batch_ids: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Lazy Bronze frames for every landing dataset present under `root`."""
    out = {}
    for name, spec in LANDING_SPECS.items():
        batch = (batch_ids or {}).get(name, FIRST_BATCH)
        out[name] = bronze_table(read_landing(spark, root, spec), spec, batch)
    return out
