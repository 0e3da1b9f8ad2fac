"""Landing datasets: where raw exports arrive and what their payload is.

A landing dataset is a table of text columns plus two landing columns:
`source_file` (the path the rows came from; daily feeds sit in `dt=YYYY-MM-DD`
folders) and `landed_at` (when that file arrived). Landing data may be stored
as one Parquet table per dataset or as folders of CSV / JSON-lines files; the
readers below give both the same shape.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

LANDING_COLUMNS = ("source_file", "landed_at")


@dataclass(frozen=True)
class LandingSpec:
    """A landing dataset: its name, payload columns and storage format."""

    name: str
    payload: tuple[str, ...]
    file_format: str = "csv"
    required: bool = True

    @property
    def payload_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.payload])

    @property
    def landing_schema(self) -> T.StructType:
        return T.StructType(
            list(self.payload_schema.fields)
            + [
                T.StructField("source_file", T.StringType()),
                T.StructField("landed_at", T.TimestampType()),
            ]
        )


_CUSTOMER = (
    "customer_id", "customer_name", "customer_type", "customer_segment", "country", "state",
    "city", "region", "industry", "sales_rep_id", "customer_status", "created_date",
    "updated_date",
)

SALES_TRANSACTIONS = LandingSpec(
    "sales_transactions",
    (
        "transaction_id", "order_id", "transaction_date", "customer_id", "product_id",
        "quantity", "unit_price", "discount", "tax", "gross_amount", "net_amount", "currency",
        "region_id", "sales_rep_id", "transaction_status", "source_system",
    ),
)
SALES_ORDERS = LandingSpec(
    "sales_orders",
    (
        "order_id", "customer_id", "order_date", "order_status", "total_amount", "currency",
        "region_id", "sales_rep_id", "source_system",
    ),
)
CUSTOMER_MASTER = LandingSpec("customer_master", _CUSTOMER)
CUSTOMER_UPDATES = LandingSpec("customer_updates", _CUSTOMER)
PRODUCT_MASTER = LandingSpec(
    "product_master",
    (
        "product_id", "product_name", "product_category", "product_subcategory", "brand",
        "unit_price", "cost", "product_status", "effective_date", "updated_date",
    ),
)
# The product change feed has the master's layout. It is loaded on its own, after the master.
PRODUCT_UPDATES = LandingSpec("product_updates", PRODUCT_MASTER.payload)
FX_RATES = LandingSpec(
    "fx_rates", ("currency_code", "currency_name", "exchange_rate_to_usd", "effective_date")
)
SALES_REGIONS = LandingSpec(
    "sales_regions",
    ("region_id", "region_name", "country", "state", "territory"),
    file_format="json",
)
SALES_REPS = LandingSpec(
    "sales_reps",
    ("sales_rep_id", "sales_rep_name", "region_id", "sales_rep_email", "hire_date", "status"),
)

# Datasets that grow with the business (the rest are master and reference data).
HIGH_VOLUME = ("sales_transactions", "sales_orders")

LANDING_SPECS: dict[str, LandingSpec] = {
    s.name: s
    for s in (
        SALES_TRANSACTIONS, SALES_ORDERS, CUSTOMER_MASTER, CUSTOMER_UPDATES, PRODUCT_MASTER,
        FX_RATES, SALES_REGIONS, SALES_REPS,
    )
}


def landing_table_path(root: str, name: str) -> str:
    """Path of a landing dataset stored as one Parquet table under `root`."""
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """`df` redistributed round-robin when its scan has partitions for less than half of the cluster's cores.

    A landing export stored as one file with one row group is read by a single
    task, which would then hash, type and pre-aggregate every row alone. Large
    inputs arrive in many splits and pass through unchanged, so the extra
    shuffle only ever applies to inputs small enough to afford it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 >= cores:
        return df
    return df.repartition(cores)


def read_landing(spark: SparkSession, root: str, spec: LandingSpec | str) -> DataFrame:
    """Read a landing dataset stored as a Parquet table `<root>/<name>.parquet`.

    Only the payload and landing columns are selected, payload as text, so
    column pruning reaches the scan. A high-volume dataset whose scan is
    under-split is spread over the cores; master data is small and stays as read.
    """
    spec = LANDING_SPECS[spec] if isinstance(spec, str) else spec
    df = spark.read.parquet(landing_table_path(root, spec.name))
    cols = df.select(
        *[F.col(c).cast("string").alias(c) for c in spec.payload],
        F.col("source_file").cast("string").alias("source_file"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
    )
    return spread(cols) if spec.name in HIGH_VOLUME else cols


# The column that holds a damaged record as it was written.
DAMAGED = "_corrupt_record"
# What an unquoted empty CSV field stands for inside Spark, so that a quoted one stays an empty text.
_NO_VALUE = "\u0001"


def read_exports(reader: DataFrameReader | DataStreamReader, path: str, spec: LandingSpec | str, file_format: str) -> DataFrame:
    """Raw exports in a folder, read once (`spark.read`) or as a stream (`spark.readStream`).

    `file_format` is 'csv' (with a header that must name the declared columns, so a reordered export
    fails in place of shifting values) or 'json' (one record a line). Every payload column is text exactly as
    written, with line breaks; an unquoted empty CSV field is NULL. A record that can't be read has NULL
    in all payload columns and its text in `_corrupt_record`. `source_file` is the file's path and
    `landed_at` its modification time. A CSV file is read by one task, since its records may span lines.
    """
    spec = LANDING_SPECS[spec] if isinstance(spec, str) else spec
    schema = T.StructType([*spec.payload_schema.fields, T.StructField(DAMAGED, T.StringType())])
    reader = reader.schema(schema).option("columnNameOfCorruptRecord", DAMAGED).option("recursiveFileLookup", True)
    if file_format == "csv":
        reader = reader.options(header=True, enforceSchema=False, multiLine=True, escape='"', nullValue=_NO_VALUE,
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxCharsPerColumn=-1)
    elif file_format != "json":
        raise ValueError(f"exports are csv or json, not {file_format}")
    read = reader.format(file_format).load(path)
    return read.select(
        # A damaged record may have been read in part.
        *[F.when(F.col(DAMAGED).isNull(), F.col(c)).alias(c) for c in spec.payload],
        DAMAGED,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_csv(spark: SparkSession, path: str, spec: LandingSpec | str) -> DataFrame:
    """A folder of headered CSV exports (see `read_exports`)."""
    return read_exports(spark.read, path, spec, "csv")


def read_json(spark: SparkSession, path: str, spec: LandingSpec | str) -> DataFrame:
    """A folder of JSON-lines exports (see `read_exports`)."""
    return read_exports(spark.read, path, spec, "json")
