"""Upserts expressed as joins, for tables stored as plain Parquet.

`upsert` merges changed columns into matched rows and inserts new keys;
`upsert_rows` replaces whole rows. Neither deletes. Both return the new table
state, which the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dedup import keep_latest


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Merge `source` into `target` by `key`.

    The source is first reduced to one row per key (the greatest `order_by`).
    A matched row takes the source's value for every column both tables share,
    so a NULL in the source overwrites; target-only columns are kept and
    source-only columns dropped. New keys are inserted. With no target the
    result is the source.
    """
    if order_by:
        source = keep_latest(source, key, order_by)
    if target is None:
        return source
    shared = [c for c in target.columns if c in source.columns and c != key]
    src = source.select(key, *shared, F.lit(True).alias("_in_source"))
    src = src.select(key, "_in_source", *[F.col(c).alias(f"_src_{c}") for c in shared])
    merged = target.join(src, key, "full_outer")
    hit = F.col("_in_source").isNotNull()
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.col(key))
        elif c in shared:
            out.append(F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def upsert_rows(target: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """Replace whole rows of `target` by `key` with those of `source`; insert new keys."""
    if target is None:
        return source
    kept = target.join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*target.columns))
