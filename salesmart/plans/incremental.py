"""Incremental loads: each run carries newly landed rows through every layer.

State tables live under a store folder. Order lines are kept by `StoredLines`: a run reads only new
landing files, releases quarantined lines whose customer or product has landed, and re-prices stored
lines whose exchange rate has changed. Silver and the fact are kept by month, and a run replaces only the
months it touches. Small tables (dimensions, marts) get a new version folder per run. After the lines a run

1. rebuilds the dimensions from the (small) masters;
2. recomputes the fact for the touched months and for months holding lines of customers or products
   whose versions changed, keeping rows whose content did not change;
3. recomputes the customer marts for the customers those months or version changes touch, and appends
   one audit row.

The store also keeps a log of finished runs, so a loader started later on the same store continues from
them. Its first run rebuilds the fact whole.

A run with no new files and unchanged masters rewrites nothing and only logs itself, so replaying a load
leaves every table but the audit log as it was.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import threading
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.defaults import AS_OF
from salesmart.operators import audit, fact, marts, transactions
from salesmart.operators.joins import broadcast_if_small
from salesmart.plans.stored_lines import StoredLines
from salesmart.plans.warehouse import Warehouse
from salesmart.session import STORED, work_dir
from salesmart.sources.inventory import read_if_exists
from salesmart.sources.month_table import MONTH, MonthTable, month_of
from salesmart.sources.tables import cluster

STATE_TABLES = (
    "bronze_transactions", "transaction_quarantine", "silver_transactions", "dim_customer",
    "dim_product", "fact_sales", "mart_customer_monthly", "mart_customer_segmentation",
)


@dataclass
class RunResult:
    run_id: str
    versions: dict[str, str]
    counts: dict[str, int]
    step_seconds: dict[str, float] = field(default_factory=dict)
    fingerprints: dict[str, tuple] = field(default_factory=dict)


def table_fingerprints(tables: dict[str, DataFrame]) -> dict[str, tuple]:
    """Row count and an order-independent checksum of every column, per table, in one job."""
    parts = [
        df.agg(
            F.lit(name).alias("t"),
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h"),
        )
        for name, df in tables.items()
    ]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return {r["t"]: (r["n"], r["h"]) for r in combined.collect()}


class _Clock:
    """Seconds spent per step of a run, for the run report."""

    def __init__(self) -> None:
        self.steps: dict[str, float] = {}
        self._last = time.monotonic()

    def mark(self, step: str) -> None:
        now = time.monotonic()
        self.steps[step] = round(now - self._last, 3)
        self._last = now


class IncrementalLoader:
    """Runs incremental loads of the landing data under `root` into `store`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        store: str,
        as_of: _dt.date = AS_OF,
        run_time: _dt.datetime | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.store = store
        self.as_of = as_of
        # Fact rows carry the time of the run that wrote them; a fixed `run_time`
        # stamps every run with the same instant instead.
        self.run_time = run_time
        self.runs_path = os.path.join(store, "runs")
        self.runs: list[RunResult] = self._finished_runs()
        self.audit_path = os.path.join(store, "audit")
        self.lines = StoredLines(spark, store, as_of)
        self.fact_table = MonthTable(spark, os.path.join(store, "fact_sales"))
        self._fingerprint: tuple | None = None
        self._ref_prints: dict[str, tuple] | None = None

    def _finished_runs(self) -> list[RunResult]:
        """The runs that loaders finished on this store, oldest first."""
        log = read_if_exists(self.spark, self.runs_path)
        if log is None:
            return []
        return [RunResult(r["run_id"], json.loads(r["versions"]), json.loads(r["counts"]))
                for r in log.orderBy("n").collect()]

    def _finish(self, result: RunResult) -> RunResult:
        """Log a run as finished: later runs build on its tables."""
        self.runs.append(result)
        row = (len(self.runs), result.run_id, json.dumps(result.versions), json.dumps(result.counts))
        self.spark.createDataFrame([row], "n int, run_id string, versions string, counts string").coalesce(
            1).write.mode("append").parquet(self.runs_path)
        return result

    def _path(self, table: str, n: int) -> str:
        return os.path.join(self.store, table, f"v{n}")

    def table(self, name: str) -> DataFrame:
        """A state table as the last finished run left it."""
        stored = {"bronze_transactions": self.lines.bronze, "transaction_quarantine": self.lines.quarantine,
                  "silver_transactions": self.lines.silver, "fact_sales": self.fact_table.read}
        return stored[name]() if name in stored else self.spark.read.parquet(self.runs[-1].versions[name])

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result to the store and read it back."""
        path = os.path.join(self.store, "staging", name)
        df.write.options(**STORED).mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _write(self, table: str, df: DataFrame, n: int) -> str:
        path = self._path(table, n)
        df.write.options(**STORED).mode("overwrite").parquet(path)
        return path

    def run(self, run_id: str, landed_before: _dt.datetime | None = None) -> RunResult:
        """Load rows landed before `landed_before` (all rows when None) that are not loaded yet."""
        spark, n = self.spark, len(self.runs) + 1
        started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        run_time = self.run_time or started.replace(microsecond=0)
        wh = Warehouse(spark, self.root, as_of=self.as_of, run_time=run_time,
                       landed_before=landed_before, store=os.path.join(self.store, f"layers_v{n}"))
        versions: dict[str, str] = {}
        clock = _Clock()

        # Nothing new: keep the stored tables and only log the run.
        landed = wh.landing("sales_transactions")
        fingerprint = master_fingerprint(wh)
        if self.runs and fingerprint == self._fingerprint and not self.lines.has_new_files(landed):
            prev = self.runs[-1]
            self._log_run(run_id, started)
            clock.mark("audit")
            return self._finish(RunResult(run_id, dict(prev.versions), dict(prev.counts), clock.steps, dict(prev.fingerprints)))
        self._fingerprint = fingerprint

        # Order lines, from Bronze to Silver.
        months = self.lines.load(run_id, landed, wh.silver_customer, wh.silver_product, wh.silver_exchange_rate).months
        silver = self.lines.silver()
        clock.mark("silver")
        # Dimensions, fact, marts.
        # The run's warehouse already stored its customer dimension as a table.
        dim_customer = wh.dim_customer
        versions["dim_customer"] = os.path.join(wh.store, "dim_customer")
        versions["dim_product"] = self._write("dim_product", wh.dim_product, n)
        dim_product = spark.read.parquet(versions["dim_product"])
        # The fact is partitioned by month too. Months to rebuild: those whose
        # Silver rows changed, plus those holding lines of customers or products
        # whose versions changed; reference tables that changed rebuild everything.
        prev_dims = self.runs[-1].versions if self.runs else None
        ref_prints = table_fingerprints({"dim_region": wh.dim_region, "dim_sales_rep": wh.dim_sales_rep})
        ref_changed = ref_prints != self._ref_prints
        self._ref_prints = ref_prints
        affected = None
        if prev_dims is not None and months is not None and not ref_changed:
            moved = [
                silver.join(changed_keys(spark.read.parquet(prev_dims[table]), dim, key), key, "left_semi").select(MONTH)
                for table, dim, key in (("dim_customer", dim_customer, "customer_id"),
                                        ("dim_product", dim_product, "product_id"))
            ]
            moved = moved[0].union(moved[1]).distinct()
            affected = sorted(set(months) | {r[MONTH] for r in moved.collect()})
        scope = silver if affected is None else silver.where(F.col(MONTH).isin(affected))
        cand = fact.fact_candidates(
            scope.select(*transactions.SILVER_TRANSACTION_COLUMNS),
            broadcast_if_small(wh.dim_date), dim_customer, dim_product,
            broadcast_if_small(wh.dim_region), broadcast_if_small(wh.dim_sales_rep),
            run_time=run_time,
        )
        new_fact = fact.fact_sales(cand).withColumn(MONTH, month_of("transaction_date"))
        if affected is not None:
            prev_fact = self.fact_table.read().where(F.col(MONTH).isin(affected))
            new_fact = keep_unchanged(prev_fact, new_fact, "sales_key")
        staging = self._stage(new_fact, f"fact_staging_v{n}")
        # Customers whose mart rows can change: those with lines in the rewritten
        # months (before or after) and those whose dimension versions changed.
        mart_customers = None
        if affected is not None:
            before = prev_fact.select("customer_key")
            moved_keys = changed_keys(
                spark.read.parquet(prev_dims["dim_customer"]), dim_customer, "customer_key")
            mart_customers = self._stage(
                before.unionByName(staging.select("customer_key")).unionByName(moved_keys).distinct(),
                f"mart_customers_v{n}",
            )
        n_files = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.fact_table.replace(cluster(staging, FACT_CLUSTER, n_files, leading=MONTH), affected)
        fact_sales = self.fact_table.read().drop(MONTH)
        # Customer marts: recompute only the affected customers' rows from all of
        # their lines (first purchase and lifetime revenue span every month) and
        # keep the other customers' rows of the previous version.
        mart_lines = fact_sales
        if mart_customers is not None:
            mart_lines = fact_sales.join(mart_customers, "customer_key", "left_semi")
        enriched = fact.enrich_sales(mart_lines, broadcast_if_small(wh.dim_date),
                                     broadcast_if_small(wh.dim_region), dim_product, dim_customer)
        monthly = marts.customer_monthly(enriched)
        segments = marts.customer_segmentation(mart_lines, dim_customer)
        if mart_customers is not None:
            others = {
                t: self.table(t).join(mart_customers, "customer_key", "left_anti")
                for t in ("mart_customer_monthly", "mart_customer_segmentation")
            }
            monthly = others["mart_customer_monthly"].unionByName(monthly)
            segments = others["mart_customer_segmentation"].unionByName(segments)
        versions["mart_customer_monthly"] = self._write("mart_customer_monthly", monthly, n)
        versions["mart_customer_segmentation"] = self._write("mart_customer_segmentation", segments, n)

        clock.mark("gold")
        self._log_run(run_id, started)
        state = {t: spark.read.parquet(versions[t]) if t in versions else self.table(t) for t in STATE_TABLES}
        prints = table_fingerprints(state)
        counts = {t: fp[0] for t, fp in prints.items()}
        clock.mark("audit")
        return self._finish(RunResult(run_id, versions, counts, clock.steps, prints))

    def _log_run(self, run_id: str, started: _dt.datetime) -> None:
        ended = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        audit.audit_run(
            self.lines.bronze(), self.lines.silver(), self.lines.quarantine(), run_id, self.as_of, started, ended,
            pipeline_name="incremental_refresh",
        ).write.mode("append").parquet(self.audit_path)

    def audit_table(self) -> DataFrame:
        return self.spark.read.parquet(self.audit_path)


# Columns that the fact's files are clustered on within each month.
FACT_CLUSTER = ("date_key", "customer_key")


def changed_keys(old: DataFrame, new: DataFrame, id_col: str) -> DataFrame:
    """Ids whose versions differ between two states of a dimension."""
    cols = [c for c in new.columns if c in old.columns]
    diff = old.select(*cols).exceptAll(new.select(*cols)).unionByName(
        new.select(*cols).exceptAll(old.select(*cols)))
    return diff.select(id_col).distinct()


MASTERS = ("customer_master", "customer_updates", "product_master", "fx_rates", "sales_regions",
           "sales_reps")


def master_fingerprint(wh: Warehouse) -> tuple:
    """Row count and an order-independent content checksum of each master's landed rows.

    One small aggregate over the (small) master tables; equal fingerprints mean
    the masters a run would rebuild dimensions from have not changed.
    """
    parts = [
        wh.landing(name).agg(
            F.lit(name).alias("name"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*wh.landing(name).columns).cast("decimal(38,0)")).alias("checksum"),
        )
        for name in MASTERS
    ]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return tuple(sorted(tuple(r) for r in combined.collect()))


def keep_unchanged(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """`new`, except that a row equal to its old version in every column but the
    timestamps keeps the old row, so an unchanged row is not rewritten."""
    stamps = ("created_timestamp", "updated_timestamp")
    content = [c for c in new.columns if c not in stamps]
    o = old.select(*[F.col(c).alias(f"_old_{c}") for c in old.columns])
    joined = new.join(o, new[key] == o[f"_old_{key}"], "left")
    same = F.lit(True)
    for c in content:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    created = F.coalesce(F.col("_old_created_timestamp"), F.col("created_timestamp"))
    out = []
    for c in new.columns:
        if c == "created_timestamp":
            out.append(created.alias(c))
        elif c == "updated_timestamp":
            out.append(F.when(same, F.col("_old_updated_timestamp")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


class IncrementalRuns:
    """A first load to `cutoff`, a refresh with the rows landed later, and a replay."""

    def __init__(self, spark: SparkSession, root: str, cutoff: _dt.datetime, as_of: _dt.date = AS_OF):
        self.loader = IncrementalLoader(spark, root, work_dir(spark, "incremental"), as_of=as_of)
        self.first = self.loader.run("I1", landed_before=cutoff)
        self.refresh = self.loader.run("I2")
        self.replay = self.loader.run("I3")

    def audit_table(self) -> DataFrame:
        return self.loader.audit_table()

    def count_delta(self) -> DataFrame:
        spark = self.loader.spark
        names = ("bronze_transactions", "silver_transactions", "transaction_quarantine", "fact_sales")
        rows = []
        for t in names:
            before, after, replay = (r.counts[t] for r in (self.first, self.refresh, self.replay))
            rows.append((t, before, after, after - before, replay - after))
        schema = "table_name string, before long, after long, delta long, replay_delta long"
        return spark.createDataFrame(rows, schema)

    def refresh_report(self) -> DataFrame:
        """Rows per state table after each run, and whether the replay changed any row."""
        spark = self.loader.spark
        rows = []
        for t in STATE_TABLES:
            changed = self.replay.fingerprints[t] != self.refresh.fingerprints[t]
            rows.append((t, self.first.counts[t], self.refresh.counts[t], self.replay.counts[t], changed))
        logged = {r["run_id"]: r["n"] for r in self.audit_table().groupBy("run_id").agg(F.count("*").alias("n")).collect()}
        first, refresh, replay = (logged.get(r.run_id, 0) for r in (self.first, self.refresh, self.replay))
        rows.append(("audit", first, first + refresh, first + refresh + replay, replay > 0))
        schema = ("table_name string, after_first long, after_refresh long, after_replay long, "
                  "replay_changed boolean")
        return spark.createDataFrame(rows, schema)


_RUNS: dict[tuple, IncrementalRuns] = {}
_LOCK = threading.Lock()


def incremental_runs(
    spark: SparkSession, root: str, cutoff: _dt.datetime = _dt.datetime(2026, 1, 1)
) -> IncrementalRuns:
    """The three incremental runs for `root` in this session, run once and shared."""
    key = (id(spark), spark.sparkContext.applicationId, os.path.abspath(root), cutoff)
    with _LOCK:
        runs = _RUNS.get(key)
        if runs is None:
            runs = IncrementalRuns(spark, root, cutoff)
            _RUNS[key] = runs
        return runs
