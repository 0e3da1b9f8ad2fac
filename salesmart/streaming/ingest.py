"""Landing datasets ingested into Bronze as Structured Streaming queries.

A stream reads only files it has not processed (the checkpoint records them),
stamps lineage and the record hash exactly as the batch loader does, and
stops when nothing unread remains (`availableNow`). Two deduplication modes:

* `ingest_stream`: a payload already in Bronze, from this or any earlier run,
  is never appended again. Each micro-batch is reduced to its earliest copy
  per hash and anti-joined with the hashes already in the target, then
  appended; re-running a micro-batch after a failure appends nothing twice.
* `dedup_stream_within`: the same, but a micro-batch is compared only with the stored
  payloads that landed within a horizon of it, for feeds where comparing with
  all of Bronze is not affordable. Late rows are compared with those of their time.
"""

from __future__ import annotations

import datetime as _dt
import os
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.dedup import reduce_repeated
from salesmart.session import STORED
from salesmart.sources.bronze import PARTITIONED
from salesmart.sources.inventory import read_if_exists
from salesmart.sources.landing import HIGH_VOLUME, LANDING_SPECS, LandingSpec, spread
from salesmart.sources.lineage import dedup_content, with_lineage


@dataclass
class StreamReport:
    """What one stream appended in one run."""

    dataset: str
    run_id: str
    new_files: int = 0
    new_rows: int = 0
    batches: int = 0
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def add(self, files: int, rows: int) -> None:
        with self._lock:
            self.new_files += files
            self.new_rows += rows
            self.batches += 1


def read_landing_stream(
    spark: SparkSession,
    path: str,
    spec: LandingSpec,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over landing Parquet files carrying `source_file` and `landed_at`."""
    reader = spark.readStream.schema(spec.landing_schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _near(stored: DataFrame, fresh: DataFrame, horizon: _dt.timedelta) -> DataFrame:
    """Rows of `fresh` without a stored copy that landed at most `horizon` from them."""
    span = fresh.agg(F.min("_ingestion_timestamp").alias("low"), F.max("_ingestion_timestamp").alias("high")).first()
    if span["low"] is None:
        return fresh
    # The time range prunes the stored files that can't hold such a copy.
    recent = stored.where(F.col("_ingestion_timestamp").between(span["low"] - horizon, span["high"] + horizon))
    copies = recent.select("_record_hash", F.col("_ingestion_timestamp").alias("_landed"))
    apart = F.abs(F.unix_micros("_ingestion_timestamp") - F.unix_micros("_landed"))
    close = apart <= int(horizon.total_seconds() * 1_000_000)
    return fresh.join(copies, (fresh["_record_hash"] == copies["_record_hash"]) & close, "left_anti")


def _append_new(batch: DataFrame, spec: LandingSpec, run_id: str, target: str,
                report: StreamReport, horizon: _dt.timedelta | None = None) -> None:
    """Stamp one micro-batch of landing rows and append the payloads not yet in `target`.

    With a horizon, only copies that landed within it count as present.
    """
    rows = spread(batch) if spec.name in HIGH_VOLUME else batch
    stamped = with_lineage(rows, spec.payload, run_id, with_dt=spec.name in PARTITIONED)
    fresh = reduce_repeated(stamped, "_record_hash", dedup_content) if spec.name in HIGH_VOLUME else dedup_content(stamped)
    existing = read_if_exists(batch.sparkSession, target)
    if existing is not None and horizon is not None:
        fresh = _near(existing, fresh, horizon)
    elif existing is not None:
        fresh = fresh.join(existing.select("_record_hash"), "_record_hash", "left_anti")
    fresh = fresh.persist()
    try:
        stats = fresh.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("_source_file").alias("files")
        ).first()
        if stats["rows"]:
            # One partition per run: what a run appended is read by pruning.
            fresh.write.options(**STORED).mode("append").partitionBy("_batch_id").parquet(target)
        report.add(stats["files"], stats["rows"])
    finally:
        fresh.unpersist()


def ingest_stream(
    spark: SparkSession,
    path: str,
    spec: LandingSpec | str,
    checkpoint: str,
    target: str,
    run_id: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    horizon: _dt.timedelta | None = None,
):
    """Start one stream appending new payloads of a landing dataset to `target`.

    Returns the running query and its report; call `awaitTermination()`.
    """
    spec = LANDING_SPECS[spec] if isinstance(spec, str) else spec
    report = StreamReport(spec.name, run_id)
    stream = read_landing_stream(spark, path, spec, glob, max_files_per_trigger)
    query = (
        stream.writeStream.queryName(f"bronze_{spec.name}_{run_id}")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _epoch: _append_new(df, spec, run_id, target, report, horizon))
        .trigger(availableNow=True)
        .start()
    )
    return query, report


def table_source(table: DataFrame, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter that stream a landing table, stored as one file or as a folder of files."""
    single = any(os.path.basename(f) == f"{name}.parquet" for f in table.inputFiles())
    return (root, f"{name}.parquet") if single else (os.path.join(root, f"{name}.parquet"), None)


def ingest_streams(
    spark: SparkSession,
    root: str,
    checkpoint_root: str,
    target_root: str,
    run_id: str,
    names: list[str] | None = None,
    layout: str = "tables",
) -> DataFrame:
    """Run one stream per landing dataset concurrently until each has drained.

    `layout="tables"` reads `<root>/<name>.parquet` landing tables;
    `layout="folders"` reads a folder of landing files per dataset,
    `<root>/<name>/`. Each dataset has its own checkpoint folder and Bronze
    target. Returns new files and rows per dataset for this run.
    """
    started = []
    for name in names or list(LANDING_SPECS):
        if layout == "tables":
            table = read_if_exists(spark, os.path.join(root, f"{name}.parquet"))
            if table is None:
                continue
            src, glob = table_source(table, root, name)
        else:
            src, glob = os.path.join(root, name), None
            if read_if_exists(spark, src) is None:
                continue
        started.append(
            ingest_stream(
                spark, src, name, os.path.join(checkpoint_root, name),
                os.path.join(target_root, name), run_id, glob=glob,
            )
        )
    for query, _ in started:
        query.awaitTermination()
    rows = [(r.dataset, r.run_id, r.new_files, r.new_rows) for _, r in started]
    return spark.createDataFrame(
        rows, "dataset string, run_id string, new_files long, new_rows long"
    )


def dedup_stream_within(
    spark: SparkSession,
    path: str,
    spec: LandingSpec | str,
    checkpoint: str,
    target: str,
    horizon: _dt.timedelta = _dt.timedelta(days=7),
    batch_id: str = "stream",
    glob: str | None = None,
) -> None:
    """Stream a landing dataset to `target`, dropping repeats only within `horizon`.

    Each micro-batch is compared with the stored copies that landed within `horizon` of its rows, so
    the work doesn't grow with the table. A copy landing more than `horizon` from the kept ones may
    appear again; a copy within it never does. No row is lost for being late.
    """
    query, _ = ingest_stream(spark, path, spec, checkpoint, target, batch_id, glob=glob, horizon=horizon)
    query.awaitTermination()
