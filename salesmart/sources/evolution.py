"""Landing generations whose column sets grew over time, merged into one Bronze table.

Exports change shape: a later generation of a feed may carry columns an older
one lacked. Each generation is read with its own schema and the generations
are unioned by column name; rows of an older generation get NULL for columns
it did not have. The record hash covers every column of the merged payload,
so a payload is identified by all of its fields, including added ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.landing import LANDING_COLUMNS
from salesmart.sources.lineage import dedup_content, with_lineage


def merge_generations(generations: Sequence[DataFrame]) -> DataFrame:
    """Union generations by column name, oldest first; missing columns become NULL.

    Column order is that of the first generation followed by columns that
    later generations added, in the order they appeared.
    """
    if not generations:
        raise ValueError("no generations to merge")
    merged = generations[0]
    for gen in generations[1:]:
        merged = merged.unionByName(gen, allowMissingColumns=True)
    payload = [c for c in merged.columns if c not in LANDING_COLUMNS]
    return merged.select(*payload, *[c for c in LANDING_COLUMNS if c in merged.columns])


def read_generations(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet landing generations stored under `paths` and merge them."""
    return merge_generations([spark.read.parquet(p) for p in paths])


def bronze_from_generations(merged: DataFrame, batch_id: str) -> DataFrame:
    """Bronze rows of a merged landing table: lineage, hash over all payload columns, one row per payload."""
    payload = [c for c in merged.columns if c not in LANDING_COLUMNS]
    return dedup_content(with_lineage(merged, payload, batch_id))
