"""Named jobs that write tables: loads, streams, exports, audits and refreshes.

Each takes (spark, root of landing tables) and returns a DataFrame describing
or reading back what it wrote. Tables go to a fresh folder under the
session's shared checkpoint storage (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import datetime as _dt
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.defaults import AS_OF
from salesmart.operators import audit, cleanse, dims, fact, quality, replay, transactions
from salesmart.operators.dedup import keep_earliest
from salesmart.operators.fx import convert_currency
from salesmart.plans.incremental import incremental_runs
from salesmart.plans.reports import BRONZE_TRANSACTION_COLUMNS, DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS
from salesmart.plans.stored_dimensions import StoredDimension
from salesmart.plans.stored_lines import StoredLines, changed_months, price, restate_rates
from salesmart.plans.warehouse import Warehouse, warehouse_for
from salesmart.session import materialize, work_dir
from salesmart.sources import export, inventory
from salesmart.sources.bronze import bronze_table, load_bronze, read_bronze
from salesmart.sources.landing import CUSTOMER_UPDATES, LANDING_SPECS, PRODUCT_UPDATES, landing_table_path, read_landing
from salesmart.sources.lineage import with_lineage
from salesmart.sources.month_table import MONTH, MonthTable, month_of
from salesmart.streaming.ingest import dedup_stream_within, ingest_streams, table_source


_LOADS: dict[tuple, tuple[str, dict[str, int]]] = {}
_LOCK = threading.Lock()


def batch_load(spark: SparkSession, root: str) -> tuple[str, dict[str, int]]:
    """The session's full Bronze batch load of `root`: its folder and rows written per table.

    Run once per session and landing root; later callers read the same tables.
    """
    key = (id(spark), spark.sparkContext.applicationId, os.path.abspath(root))
    with _LOCK:
        if key not in _LOADS:
            target = work_dir(spark, "bronze")
            _LOADS[key] = (target, load_bronze(spark, root, target))
        return _LOADS[key]


def bronze_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Write all eight Bronze tables (order lines partitioned by day); return the order lines."""
    target, _ = batch_load(spark, root)
    return read_bronze(spark, target, "sales_transactions")


def bronze_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows written per Bronze table by a full batch load."""
    _, written = batch_load(spark, root)
    return spark.createDataFrame(sorted(written.items()), "table_name string, rows_written long")


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, rows and landing times per landing dataset, flagging empty ones."""
    return inventory.landing_inventory(spark, root)


_STREAMS: dict[tuple, tuple[str, DataFrame]] = {}


def stream_runs(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Two stream runs of every landing table into one Bronze folder, once per session.

    The second run restarts from the same checkpoints with no new input and
    must append nothing. Returns the Bronze folder and the per-run report.
    """
    key = (id(spark), spark.sparkContext.applicationId, os.path.abspath(root))
    with _LOCK:
        if key not in _STREAMS:
            base = work_dir(spark, "stream")
            ckpt, target = os.path.join(base, "checkpoints"), os.path.join(base, "bronze")
            first = ingest_streams(spark, root, ckpt, target, run_id="S1")
            again = ingest_streams(spark, root, ckpt, target, run_id="S2")
            report = first.unionByName(again)
            report.write.parquet(os.path.join(base, "report"))
            _STREAMS[key] = (target, spark.read.parquet(os.path.join(base, "report")))
        return _STREAMS[key]


def bronze_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream every landing table into Bronze, then restart once with no new input.

    Returns the Bronze order lines.
    """
    target, _ = stream_runs(spark, root)
    return spark.read.parquet(os.path.join(target, "sales_transactions")).select(
        *BRONZE_TRANSACTION_COLUMNS
    )


def stream_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """New files and rows each stream appended, per landing table and run."""
    return stream_runs(spark, root)[1]


def stream_dedup_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Stream order lines, dropping repeated payloads within a 7-day landing horizon."""
    base = work_dir(spark, "horizon")
    target = os.path.join(base, "bronze")
    table = spark.read.parquet(landing_table_path(root, "sales_transactions"))
    source, glob = table_source(table, root, "sales_transactions")
    dedup_stream_within(
        spark, source, "sales_transactions", os.path.join(base, "checkpoint"), target,
        horizon=_dt.timedelta(days=7), batch_id="B1", glob=glob,
    )
    return spark.read.parquet(target).select(*BRONZE_TRANSACTION_COLUMNS)


def export_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver order lines as CSV, one folder per transaction day; report each folder."""
    wh, path = warehouse_for(spark, root), work_dir(spark, "export")
    rates = wh.silver_exchange_rate
    # Lines are brought together by day without what follows from the rest, and with their hashes as bytes.
    bare = wh.silver_lines.select(*transactions.SILVER_TRANSACTION_COLUMNS).drop("fx_rate", *transactions.USD_AMOUNTS.values())

    def complete(lines: DataFrame) -> DataFrame:
        hashed = lines.withColumn("_record_hash", F.lower(F.hex("_record_hash")))
        return convert_currency(hashed, rates, "transaction_date", transactions.USD_AMOUNTS)

    export.export_daily_csv(bare.withColumn("_record_hash", F.unhex("_record_hash")), path, "transaction_date",
                            transactions.SILVER_TRANSACTION_COLUMNS, complete=complete)
    return export.export_summary(spark, path)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and lineage columns of each Bronze table; a missing one gives zeros."""
    wh = warehouse_for(spark, root)
    tables = {}
    for name in LANDING_SPECS:
        present = inventory.read_if_exists(spark, os.path.join(root, f"{name}.parquet"))
        if present is None:
            tables[name] = None
        elif name == "sales_transactions":
            tables[name] = wh.bronze_transactions.select(*BRONZE_TRANSACTION_COLUMNS)
        else:
            tables[name] = wh.bronze(name)
    return audit.table_profile(spark, tables)


def quality_audit_run(spark: SparkSession, root: str) -> DataFrame:
    """Append one audit row for a full load to the audit table; return that row."""
    wh = warehouse_for(spark, root)
    start = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    silver, quarantine = wh.silver_transactions, wh.quarantine
    end = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    row = audit.audit_run(
        wh.bronze_transactions, silver, quarantine, run_id="R1", as_of=wh.as_of,
        start_time=start, end_time=end,
    )
    path = os.path.join(work_dir(spark, "audit"), "audit")
    row.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    """Latest runs of the audit table filled by an initial load, a refresh and a replay."""
    runs = incremental_runs(spark, root)
    return audit.audit_history(runs.audit_table(), 10)


def count_delta(spark: SparkSession, root: str) -> DataFrame:
    """Table counts after a load to 2026-01-01, after the later rows, and after a replay."""
    return incremental_runs(spark, root).count_delta()


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every state table after the first load, the refresh and a replay of the refresh."""
    return incremental_runs(spark, root).refresh_report()


def quarantine_revalidation(
    spark: SparkSession,
    root: str,
    cutoff: _dt.datetime = _dt.datetime(2025, 1, 1),
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Lines quarantined before `cutoff` only for unknown customers or products that now pass."""
    old = Warehouse(spark, root, as_of=as_of, landed_before=cutoff)
    new = warehouse_for(spark, root)
    old_flags = old.flagged
    new_flags = quality.flag_transactions(
        old.typed_transactions,
        new.silver_customer.select("customer_id"),
        new.silver_product.select("product_id"),
        as_of,
    )
    referential = F.array(F.lit("DQ_011"), F.lit("DQ_012"))
    was = old_flags.where(
        (F.size("_errors") > 0) & (F.size(F.array_except("_errors", referential)) == 0)
    ).select("_record_hash", "transaction_id", "customer_id", "product_id",
             F.array_join("_errors", ",").alias("old_errors"))
    now_valid = quality.valid_rows(new_flags).select("_record_hash")
    released = was.join(now_valid, "_record_hash", "left_semi")

    # Carry the release through: drop released lines from the old quarantine and
    # upsert them into the old Silver, where the earliest copy per id still wins.
    store = work_dir(spark, "revalidation")
    hashes = released.select("_record_hash")
    old.quarantine.join(hashes, "_record_hash", "left_anti").write.parquet(
        os.path.join(store, "transaction_quarantine"))
    freed = materialize(new_flags.join(hashes, "_record_hash", "left_semi"))
    candidates = transactions.silver_transactions(freed, new.silver_exchange_rate, keep_arrival=True)
    upserted = keep_earliest(
        old.silver_transactions_arrival.unionByName(candidates), "transaction_id",
        list(transactions.ARRIVAL_ORDER))
    upserted.write.parquet(os.path.join(store, "silver_transactions"))
    return released


def daily_batch_replay(spark: SparkSession, root: str) -> DataFrame:
    """Take order lines in one landing batch after the other; return Silver after the last.

    Silver, quarantine and the ledger of batches are stored. Both tables are laid out by month of arrival, so
    `after_batch` reads them as they stood after any batch without reading what arrived in later months.
    """
    wh, folder = warehouse_for(spark, root), work_dir(spark, "replay")
    tables = {"silver_transactions": (wh.silver_transactions_arrival, "_ingestion_timestamp"),
              "quarantine": (wh.quarantine, "ingestion_timestamp")}
    for name, (rows, arrival) in tables.items():
        rows.withColumn("arrival_month", month_of(arrival)).write.partitionBy("arrival_month").parquet(f"{folder}/{name}")
    batch_replay_ledger(spark, root).coalesce(1).write.parquet(f"{folder}/ledger")
    stored = spark.read.parquet(f"{folder}/silver_transactions")
    return stored.select(*transactions.SILVER_TRANSACTION_COLUMNS)


def batch_replay_ledger(spark: SparkSession, root: str) -> DataFrame:
    """What each landing batch of order lines added, repeated, superseded and had rejected."""
    wh = warehouse_for(spark, root)
    return replay.batch_ledger(
        wh.landing("sales_transactions"), wh.flagged, wh.silver_transactions_arrival, wh.quarantine)


def customer_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Customer history rebuilt by applying each landed change file in landing order."""
    wh = warehouse_for(spark, root)
    landed = read_landing(spark, root, "customer_updates")
    stamped = with_lineage(landed, LANDING_SPECS["customer_updates"].payload, wh.update_batch)
    per_group = cleanse.clean_customers(stamped, per="_ingestion_timestamp")
    replayed = dims.dim_customer_replay(
        wh.dim_customer_initial, per_group, "_ingestion_timestamp", wh.as_of
    )
    return replayed.select(*DIM_CUSTOMER_COLUMNS)


def warehouse_resume(
    spark: SparkSession,
    root: str,
    cutoff: _dt.datetime = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc),
    as_of: _dt.date = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Continue stored order lines with what has landed since; report the months whose revenue changed.

    `store` is the warehouse's fixed folder. An empty or new one first gets the rows landed before
    `cutoff`; one that holds loads is continued as it is, so without new rows no month is reported.
    """
    store = store or work_dir(spark, "lines")

    def load(landed_before: _dt.datetime | None) -> None:
        wh = Warehouse(spark, root, as_of=as_of, landed_before=landed_before)
        lines = StoredLines(spark, store, as_of)
        lines.load(f"L{len(lines.loads()) + 1}", wh.landing("sales_transactions"), wh.silver_customer, wh.silver_product, wh.silver_exchange_rate)

    if not StoredLines(spark, store, as_of).loads():
        load(cutoff)
    before = len(MonthTable(spark, f"{store}/silver_transactions").writes())
    load(None)
    lines = StoredLines(spark, store, as_of)
    return changed_months(lines.silver(before), lines.silver())


def late_rate_restatement(
    spark: SparkSession, root: str, cutoff: _dt.datetime = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)
) -> DataFrame:
    """Re-price stored order lines and their fact rows by exchange rates that landed at or after `cutoff`.

    Silver and the fact are stored first as they stood with the earlier rates. Returns every restated line.
    """
    wh, folder = warehouse_for(spark, root), work_dir(spark, "restatement")
    landed = wh.landing("fx_rates").where(F.col("landed_at") < F.lit(cutoff))
    earlier = cleanse.clean_exchange_rates(bronze_table(landed, "fx_rates", wh.first_batch))
    silver, facts = MonthTable(spark, f"{folder}/silver_transactions"), MonthTable(spark, f"{folder}/fact_sales")
    month = month_of("transaction_date")
    silver.replace(price(wh.silver_lines, earlier).withColumn(MONTH, month))
    lines = silver.read().select(*transactions.SILVER_TRANSACTION_COLUMNS)
    facts.replace(fact.fact_sales(wh.match(lines)).withColumn(MONTH, month))
    return restate_rates(silver, facts, wh.silver_exchange_rate, f"{folder}/restated").select(
        "transaction_id", "transaction_date", "currency", "old_fx_rate", "new_fx_rate", "old_net_sales_usd",
        "new_net_sales_usd", "difference_usd")


def master_change_ledger(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, store: str | None = None) -> DataFrame:
    """Apply every customer and product change file to the stored dimensions once; return the ledger.

    `store` is the warehouse's fixed folder; by default a new one. Files in its ledger are skipped, so
    another run without new files changes nothing.
    """
    wh, store = Warehouse(spark, root, as_of=as_of), store or work_dir(spark, "dimensions")
    customers, products = (StoredDimension(spark, store, name, as_of) for name in ("customer", "product"))
    customers.apply(wh.dim_customer_initial, wh.landing(CUSTOMER_UPDATES))
    products.apply(wh.dim_product, wh.landing(PRODUCT_UPDATES))
    return customers.ledger().unionByName(products.ledger())


def dim_product_scd2(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, store: str | None = None) -> DataFrame:
    """Apply the product change feed, as one change, to the stored product dimension; return all versions.

    The dimension's ledger reports the versions closed and opened, and skips a feed applied before.
    """
    wh = warehouse_for(spark, root)
    products = StoredDimension(spark, store or work_dir(spark, "dimensions"), "product", as_of)
    products.apply(wh.dim_product, wh.landing(PRODUCT_UPDATES), file=F.lit("all product updates"))
    return products.versions().select(*DIM_PRODUCT_COLUMNS)
