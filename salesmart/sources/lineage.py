"""Bronze lineage: stamping, hashing and content deduplication.

Bronze keeps each distinct payload once, exactly as received, with where and
when it arrived. The same functions serve the batch loader and the streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.defaults import SOURCE_SYSTEM
from salesmart.functions.hashing import record_hash

LINEAGE_COLUMNS = ("_source_file", "_ingestion_timestamp", "_source_system", "_batch_id")

# A `dt=YYYY-MM-DD` folder in a landing path.
_DT_SEGMENT = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)"


def partition_date(path: Column | str) -> Column:
    """The date of the `dt=YYYY-MM-DD` folder in a path, NULL if there is none."""
    path = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(path, _DT_SEGMENT, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def with_lineage(
    df: DataFrame,
    payload: Sequence[str],
    batch_id: str | Column,
    system: str = SOURCE_SYSTEM,
    with_dt: bool = False,
) -> DataFrame:
    """Payload columns, the four lineage columns, `_record_hash` and optionally `dt`.

    `df` carries the payload plus `source_file` and `landed_at`.
    """
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    cols = [F.col(c) for c in payload] + [
        F.col("source_file").alias("_source_file"),
        F.col("landed_at").alias("_ingestion_timestamp"),
        F.lit(system).alias("_source_system"),
        batch.alias("_batch_id"),
        record_hash(payload).alias("_record_hash"),
    ]
    if with_dt:
        cols.append(partition_date("source_file").alias("dt"))
    return df.select(*cols)


def dedup_content(df: DataFrame) -> DataFrame:
    """One row per `_record_hash`, keeping the lineage of the earliest copy.

    The earliest copy is the one with the smallest `_ingestion_timestamp`, then
    the smallest `_source_file`. This is a grouped `min` over a struct led by
    those two fields, so Spark combines map-side before the shuffle: a payload
    repeated a million times sends one row per input partition, not a million.
    """
    cols = df.columns
    rest = [c for c in cols if c not in ("_record_hash", "_ingestion_timestamp", "_source_file")]
    first = F.min(
        F.struct(
            F.col("_ingestion_timestamp").alias("_t"),
            F.col("_source_file").alias("_f"),
            *[F.col(c) for c in rest],
        )
    ).alias("_first")
    out = df.groupBy("_record_hash").agg(first)
    return out.select(
        *[
            F.col("_record_hash")
            if c == "_record_hash"
            else F.col("_first._t").alias(c)
            if c == "_ingestion_timestamp"
            else F.col("_first._f").alias(c)
            if c == "_source_file"
            else F.col(f"_first.{c}").alias(c)
            for c in cols
        ]
    )
