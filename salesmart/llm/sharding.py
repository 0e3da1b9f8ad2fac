"""Stable shards for documents by jump consistent hashing.

A document's shard follows from its key and the number of shards alone. With one more shard, about
one document in n + 1 moves, always into the new shard; no table of the ring is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.rows import map_batches, text_column

# Rows numbered by one task, on average.
SLOT_RANGE = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to `shards` - 1, of each unsigned 64-bit key.

    A key jumps from shard to shard at random steps that depend on the key alone, and stays at the
    last one below `shards`.
    """
    keys = keys.astype(np.uint64)
    shard, going = np.zeros(len(keys), np.int64), np.arange(len(keys))
    while len(going):
        keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
        step = (shard[going] + 1) * (2.0**31 / ((keys >> np.uint64(33)).astype(np.float64) + 1))
        on = step < shards
        going, keys = going[on], keys[on]
        shard[going] = step[on].astype(np.int64)
    return shard


def assign_shards(
    docs: DataFrame, shards: int, grown: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id`, `size` (UTF-8 bytes of the text plus 1), `text_crc32`, `shard` and `grown_shard`
    (the shard among `grown` shards, one more by default) for every row of `docs`.

    A null text has no bytes. Rows that repeat an id share its shard; a null id counts as one more
    key. Only the key reaches Python, so texts are neither copied nor shuffled.
    """
    grown = grown or shards + 1
    text = F.coalesce(text_column(docs, text_col), F.lit(""))
    key = text_column(docs, id_col)

    def start():
        def batch(ids, keys, sizes, crcs):
            hashed = keys.to_numpy(zero_copy_only=False).view(np.uint64)
            return ids, sizes, crcs, jump_hash(hashed, shards), jump_hash(hashed, grown)

        return batch

    columns = [key.cast("long"), F.xxhash64(key), F.octet_length(text).cast("long") + 1, F.crc32(text)]
    schema = "doc_id long, size long, text_crc32 long, shard int, grown_shard int"
    return map_batches(docs, columns, start, schema)


def number_slots(assigned: DataFrame) -> DataFrame:
    """Adds `slot`: the place of each row in its shard, from 0 without gaps.

    A shard may hold more rows than one task should sort. Rows are dealt by hash into ranges of a
    shard; ranges are numbered each on its own and start where the ranges before them end. Equal
    rows are numbered in any order.
    """
    ranges = assigned.count() // SLOT_RANGE + 1
    ranged = assigned.withColumn("_range", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(ranges)))
    counts = ranged.groupBy("shard", "_range").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_range").orderBy("doc_id", "text_crc32", "size")
    placed = ranged.withColumn("_place", F.row_number().over(within) - 1).join(starts, ["shard", "_range"])
    return placed.withColumn("slot", F.col("_start") + F.col("_place")).drop("_range", "_start", "_place")


def write_shards(docs: DataFrame, shards: int, path: str, id_col: str = "doc_id") -> None:
    """Write whole documents to `path`, one folder `shard=n` per shard, large shards as many files.

    The folder must not exist yet. `docs` must have no column named `shard`.
    """
    key = F.xxhash64(text_column(docs, id_col))

    @F.arrow_udf("int")
    def shard_of(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32())

    docs.withColumn("shard", shard_of(key)).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
