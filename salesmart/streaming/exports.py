"""Raw CSV and JSON-lines exports streamed into one Bronze table, each record exactly once.

The stream's checkpoint knows the files it has read, and its state store the hashes of all records seen, so
a batch is compared with the state of its own keys and Bronze is never scanned. Each format has its own
stream and partition of the table, since a file sink's log has one writer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.hashing import record_hash
from salesmart.sources.inventory import read_if_exists
from salesmart.sources.landing import DAMAGED, LANDING_SPECS, LandingSpec, read_exports

FORMATS = ("csv", "json")


def stream_exports(spark: SparkSession, path: str, spec: LandingSpec | str, file_format: str, checkpoint: str, target: str,
                   files_per_batch: int = 1000):
    """Start a stream of the new exports under `path` into `target`, which stops when all are read.

    Stopped at any point and started again, it goes on from its checkpoint; records are neither lost nor
    repeated. Of equal records one is kept. The state grows by one hash per distinct record: on large feeds
    set `spark.sql.streaming.stateStore.providerClass` to the RocksDB store, which keeps it on disk.
    """
    spec = LANDING_SPECS[spec] if isinstance(spec, str) else spec
    landed = read_exports(spark.readStream.option("maxFilesPerTrigger", files_per_batch), path, spec, file_format)
    records = landed.select(*spec.payload, DAMAGED, F.col("source_file").alias("_source_file"), F.col("landed_at").alias("_ingestion_timestamp"),
                            record_hash([*spec.payload, DAMAGED]).alias("_record_hash"))
    sink = records.dropDuplicates(["_record_hash"]).writeStream.format("parquet").option("path", f"{target}/file_format={file_format}")
    return sink.option("checkpointLocation", f"{checkpoint}/{file_format}").trigger(availableNow=True).start()


def read_streamed(spark: SparkSession, target: str, formats: Iterable[str] = FORMATS) -> DataFrame | None:
    """The Bronze table that `stream_exports` fills, with `file_format`; None before the first record.

    Each partition is read by its own log, which leaves out files of unfinished batches.
    """
    table = None
    for file_format in formats:
        part = read_if_exists(spark, f"{target}/file_format={file_format}")
        if part is not None:
            part = part.select(F.lit(file_format).alias("file_format"), "*")
            table = part if table is None else table.unionByName(part)
    return table
