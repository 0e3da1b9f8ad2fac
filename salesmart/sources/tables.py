"""Table writes: plain, partitioned, and clustered on two columns for data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import STORED

# Bits per clustering column in the interleaved (Z-order) value.
Z_BITS = 16


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> None:
    """Write `df` as Parquet: create, overwrite or append, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _scaled(c: Column, lo: Column, hi: Column, bits: int) -> Column:
    """`c` mapped linearly onto 0 .. 2^bits - 1 between `lo` and `hi`."""
    top = (1 << bits) - 1
    span = (hi - lo).cast("double")
    pos = F.when(span > 0, (c - lo).cast("double") / span * top).otherwise(F.lit(0.0))
    return F.least(F.greatest(F.floor(pos), F.lit(0)), F.lit(top)).cast("long")


def z_value(a: Column, b: Column, bits: int = Z_BITS) -> Column:
    """Interleave the low `bits` bits of two non-negative longs: a's bits at even positions."""
    out = F.lit(0).cast("long")
    for i in range(bits):
        bit_a = F.shiftleft(F.shiftright(a, i).bitwiseAND(F.lit(1)), 2 * i)
        bit_b = F.shiftleft(F.shiftright(b, i).bitwiseAND(F.lit(1)), 2 * i + 1)
        out = out.bitwiseOR(bit_a).bitwiseOR(bit_b)
    return out


def cluster(df: DataFrame, columns: tuple[str, str], n_files: int,
            leading: str | None = None) -> DataFrame:
    """`df` range-partitioned into `n_files` parts along a Z-order curve of two columns.

    Each column is scaled between its minimum and maximum (one small global
    aggregate, run at once), the scaled values' bits are interleaved, and rows are range
    partitioned and sorted on that value, which isn't moved with them. Every output file then covers a
    compact box of both columns, so Parquet min/max statistics let a filter on
    either column skip most files. NULLs sort first. With `leading`, rows are
    ordered by that column first (a partition column written next), then by
    the curve.
    """
    a, b = columns
    bounds = df.agg(F.min(a), F.max(a), F.min(b), F.max(b)).first()
    alo, ahi, blo, bhi = (F.lit(v).cast(df.schema[c].dataType) for v, c in zip(bounds, (a, a, b, b)))
    z = z_value(_scaled(F.col(a), alo, ahi, Z_BITS), _scaled(F.col(b), blo, bhi, Z_BITS))
    first = [F.col(leading)] if leading else []
    ranged = df.repartitionByRange(n_files, *first, z).withColumn("_z", z)
    return ranged.sortWithinPartitions(*first, "_z").drop("_z")


def write_clustered(df: DataFrame, path: str, columns: tuple[str, str], n_files: int) -> None:
    """Write `df` as `n_files` Parquet files clustered on two columns (see :func:`cluster`)."""
    cluster(df, columns, n_files).write.options(**STORED).mode("overwrite").parquet(path)
