"""Export of clean rows as headered CSV folders, one per day."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.lineage import partition_date


def export_daily_csv(
    df: DataFrame,
    path: str,
    date_col: str,
    columns: Sequence[str],
    fmt: str = "csv",
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write `columns` as headered CSV (or JSON lines) into one `dt=YYYY-MM-DD` folder per `date_col` day.

    Spaces inside values are preserved; dates are written yyyy-MM-dd and
    decimals as plain digits. Rows are clustered by day before the write so
    each day's folder gets few files, several for a large day, rather than one per
    input partition. `complete` adds the columns that `df` lacks once its rows are
    clustered, so that they aren't moved.
    """
    rows = df if complete else df.select(*dict.fromkeys([*columns, date_col]))
    rows = rows.hint("rebalance", date_col)
    out = (complete(rows) if complete else rows).select(*columns, F.col(date_col).alias("dt"))
    writer = out.write.mode("overwrite").partitionBy("dt")
    writer = writer.option("dateFormat", "yyyy-MM-dd")
    if fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
        return
    (
        writer.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per written day folder: number of CSV files and data rows (headers excluded)."""
    back = spark.read.option("header", True).option("multiLine", True).csv(path)
    files = back.select(F.col("_metadata.file_path").alias("_file"))
    return files.groupBy(partition_date("_file").alias("dt")).agg(
        F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )
