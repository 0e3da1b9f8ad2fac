"""Clustered writes keep every row and narrow per-file ranges of both columns."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salesmart.sources.tables import write_clustered, z_value


def _ranges(path, column):
    spans = []
    for f in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        idx = meta.schema.to_arrow_schema().get_field_index(column)
        lo = min(meta.row_group(i).column(idx).statistics.min for i in range(meta.num_row_groups))
        hi = max(meta.row_group(i).column(idx).statistics.max for i in range(meta.num_row_groups))
        spans.append(hi - lo)
    return spans


def test_z_value_interleaves_bits(spark):
    df = spark.createDataFrame([(0b11, 0b00), (0b00, 0b11), (0b10, 0b01)], "a long, b long")
    got = [r["z"] for r in df.select(z_value(F.col("a"), F.col("b"), 2).alias("z")).collect()]
    assert got == [0b0101, 0b1010, 0b0110]


def test_clustered_write_keeps_rows_and_narrows_file_ranges(spark):
    df = spark.range(20000).select(
        ((F.col("id") * 7919) % 1000).alias("date_key"), ((F.col("id") * 104729) % 5000).alias("customer_key"),
        F.col("id"))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    write_clustered(df, path, ("date_key", "customer_key"), 16)
    back = spark.read.parquet(path)
    assert sorted(r["id"] for r in back.select("id").collect()) == list(range(20000))
    for col, full in (("date_key", 999), ("customer_key", 4999)):
        spans = _ranges(path, col)
        assert len(spans) == 16 and sum(spans) / len(spans) < 0.6 * full
