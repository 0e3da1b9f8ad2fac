"""The warehouse: every layer built from one landing root, each computed once.

`Warehouse` names each table of the Bronze, Silver and Gold layers as a lazy
property. The large or widely shared ones are materialised the first time
they are used (written to a store, checkpointed, or persisted), so reports
read stored layers the way scheduled jobs read each other's tables, instead of
re-deriving Bronze for every report.
"""

from __future__ import annotations

import datetime as _dt
import os
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.defaults import AS_OF, FIRST_BATCH, UPDATE_BATCH
from salesmart.functions.hashing import record_hash
from salesmart.operators import cleanse, costs, dims, fact, marts, quality, reach, transactions
from salesmart.operators.joins import BROADCAST_MAX_IDS, BROADCAST_MAX_ROWS, broadcast_if_small
from salesmart.session import materialize, shared_storage, work_dir
from salesmart.sources.bronze import append_updates, bronze_table
from salesmart.sources.landing import HIGH_VOLUME, LANDING_SPECS, PRODUCT_MASTER, PRODUCT_UPDATES, LandingSpec, read_landing
from salesmart.sources.tables import write_clustered


class Warehouse:
    """All layers for the landing data under `root`.

    Parameters: `as_of` is the business date (future-date rule, budget,
    reports); `run_time` stamps fact rows (default: now, fixed once per
    warehouse); `landed_before` restricts the landing data to rows landed
    before that instant, which is how an earlier state of the warehouse is
    rebuilt; `store` is the folder the materialised layers are written to as
    Parquet tables (default: a fresh folder under the session's shared
    checkpoint storage; without one, layers are persisted instead).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: _dt.date = AS_OF,
        run_time: _dt.datetime | None = None,
        first_batch: str = FIRST_BATCH,
        update_batch: str = UPDATE_BATCH,
        landed_before: _dt.datetime | None = None,
        store: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.run_time = run_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self.first_batch = first_batch
        self.update_batch = update_batch
        self.landed_before = landed_before
        self.store = store

    # -- helpers -------------------------------------------------------------
    def _keep(self, name: str, df: DataFrame, small: bool = False) -> DataFrame:
        """Store a layer once: as a Parquet table in the store, else persisted.

        `small` layers (reference data and dimensions bounded by the number of
        regions, reps, days or master records) are persisted instead: caching
        is lazy, so they cost no job of their own and fill on first use.
        """
        if small:
            return materialize(df, None)
        if self.store is None:
            self.store = default_store(self.spark)
        path = os.path.join(self.store, name) if self.store else None
        return materialize(df, path)

    def landing(self, spec: LandingSpec | str) -> DataFrame:
        df = read_landing(self.spark, self.root, spec)
        if self.landed_before is not None:
            df = df.where(F.col("landed_at") < F.lit(self.landed_before))
        return df

    # -- Bronze --------------------------------------------------------------
    def bronze(self, name: str) -> DataFrame:
        """Bronze rows of one landing dataset (the change feed stamped with the update batch)."""
        cache = self.__dict__.setdefault("_bronze", {})
        if name not in cache:
            batch = self.update_batch if name == "customer_updates" else self.first_batch
            table = bronze_table(self.landing(name), name, batch)
            if name in HIGH_VOLUME:
                # The hash follows from the payload and would take half of the stored table.
                stored = self._keep(f"bronze_{name}", table.drop("_record_hash"))
                hashed = stored.withColumn("_record_hash", record_hash(LANDING_SPECS[name].payload))
                cache[name] = hashed.select(*table.columns)
            else:
                cache[name] = self._keep(f"bronze_{name}", table, small=True)
        return cache[name]

    @cached_property
    def bronze_transactions(self) -> DataFrame:
        return self.bronze("sales_transactions")

    @cached_property
    def bronze_customers(self) -> DataFrame:
        """Bronze customers: the master export plus new payloads of the change feed."""
        return append_updates(
            self.bronze("customer_master"), self.landing("customer_updates"), self.update_batch
        )

    # -- Silver --------------------------------------------------------------
    @cached_property
    def silver_customer(self) -> DataFrame:
        return self._keep("silver_customer", cleanse.clean_customers(self.bronze_customers), small=True)

    @cached_property
    def silver_customer_master(self) -> DataFrame:
        return cleanse.clean_customers(self.bronze("customer_master"))

    @cached_property
    def silver_customer_changes(self) -> DataFrame:
        return cleanse.clean_customers(self.bronze("customer_updates"))

    @cached_property
    def silver_product(self) -> DataFrame:
        return self._keep(
            "silver_product", cleanse.clean_products(self.bronze("product_master")), small=True
        )

    @cached_property
    def product_cost_periods(self) -> DataFrame:
        """Cost periods from the master exports and the change feed together."""
        landed = self.landing(PRODUCT_MASTER).unionByName(self.landing(PRODUCT_UPDATES))
        bronze = bronze_table(landed, PRODUCT_MASTER, self.first_batch)
        return self._keep("product_cost_periods", costs.cost_periods(bronze), small=True)

    @cached_property
    def silver_exchange_rate(self) -> DataFrame:
        return self._keep(
            "silver_exchange_rate", cleanse.clean_exchange_rates(self.bronze("fx_rates")), small=True
        )

    @cached_property
    def typed_transactions(self) -> DataFrame:
        return cleanse.type_transactions(self.bronze_transactions)

    @cached_property
    def _checked(self) -> DataFrame:
        flagged = quality.flag_transactions(
            self.typed_transactions,
            self.silver_customer.select("customer_id"),
            self.silver_product.select("product_id"),
            self.as_of,
        )
        return quality.compact_raw(flagged)

    @cached_property
    def flagged(self) -> DataFrame:
        """Every Bronze line typed, with the ids of the rules it fails."""
        return self._keep("flagged_transactions", self._checked)

    @property
    def checked(self) -> DataFrame:
        """The flagged lines, stored or not: what reads them once or twice needn't store them all."""
        return self.__dict__.get("flagged", self._checked)

    @cached_property
    def _silver(self) -> DataFrame:
        self.quarantine
        return transactions.silver_transactions(
            self.checked, self.silver_exchange_rate, keep_arrival=True
        )

    @cached_property
    def silver_transactions_arrival(self) -> DataFrame:
        """Silver lines with their arrival time, the stored form used by upserts; rejected lines are quarantined."""
        return self._keep("silver_transactions", self._silver)

    @property
    def silver_lines(self) -> DataFrame:
        """The same lines, stored or not: what writes them elsewhere at once needn't store them here first."""
        return self.__dict__.get("silver_transactions_arrival", self._silver)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return self.silver_transactions_arrival.select(*transactions.SILVER_TRANSACTION_COLUMNS)

    @cached_property
    def quarantine(self) -> DataFrame:
        return self._keep("quarantine", quality.quarantine_rows(self.checked, self.first_batch))

    @cached_property
    def superseded(self) -> DataFrame:
        return transactions.superseded_rows(self.flagged)

    @cached_property
    def silver_orders_and_dropped(self) -> tuple[DataFrame, DataFrame]:
        return cleanse.clean_orders(self.bronze("sales_orders"), self.silver_exchange_rate)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return self.silver_orders_and_dropped[0]

    # -- Gold dimensions ----------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep("dim_date", dims.dim_date(self.spark), small=True)

    @cached_property
    def dim_region(self) -> DataFrame:
        return self._keep("dim_region", dims.dim_region(self.bronze("sales_regions")), small=True)

    @cached_property
    def dim_sales_rep(self) -> DataFrame:
        return self._keep("dim_sales_rep", dims.dim_sales_rep(self.bronze("sales_reps")), small=True)

    @cached_property
    def dim_customer_initial(self) -> DataFrame:
        return dims.dim_customer_initial(self.silver_customer_master, self.as_of)

    @cached_property
    def dim_customer(self) -> DataFrame:
        """Type-2 customer dimension after applying the change feed."""
        applied = dims.dim_customer_apply(
            self.dim_customer_initial, self.silver_customer_changes, self.as_of
        )
        return self._keep("dim_customer", applied)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep("dim_product", dims.dim_product(self.silver_product, self.as_of), small=True)

    @cached_property
    def lookup_dims(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Calendar, region and rep dimensions, each marked for broadcast after its size check."""
        return (
            broadcast_if_small(self.dim_date),
            broadcast_if_small(self.dim_region),
            broadcast_if_small(self.dim_sales_rep),
        )

    # -- Gold fact and marts -------------------------------------------------
    def match(self, silver: DataFrame) -> DataFrame:
        """Silver lines with every dimension lookup done, in the layout of fact candidates."""
        dates, regions, reps = self.lookup_dims
        return fact.fact_candidates(
            silver,
            dates,
            self.dim_customer,
            self.dim_product,
            regions,
            reps,
            run_time=self.run_time,
        )

    @cached_property
    def fact_candidates(self) -> DataFrame:
        cand = self.match(self.silver_transactions)
        if self.store is None:
            self.store = default_store(self.spark)
        if self.store is None:
            return materialize(cand, None)
        # Stored clustered on (date_key, customer_key) so filters on either skip files. Left out is what follows
        # from the rest: the sales key, which is the transaction id, the run's time, and the ids that a matched
        # line has keys for.
        columns = cand.columns
        ids = {c: F.when(F.col("_reason").isNotNull(), F.col(c)) for c in ("customer_id", "region_id", "sales_rep_id")}
        stamp = F.lit(self.run_time).cast("timestamp")
        again = {"sales_key": F.col("transaction_id"), "created_timestamp": stamp, "updated_timestamp": stamp}
        cand = cand.withColumns(ids).drop(*again)
        # Clustering reads its rows several times. Lookups that are broadcast are made again each time, which takes
        # less than storing the rows; a join that moves every line is made once.
        if self.dim_customer.count() > BROADCAST_MAX_IDS or self.dim_product.count() > BROADCAST_MAX_ROWS:
            cand = materialize(cand, os.path.join(self.store, "fact_joined"))
        path = os.path.join(self.store, "fact_candidates")
        n_files = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        write_clustered(cand, path, ("date_key", "customer_key"), n_files)
        return self.spark.read.parquet(path).withColumns(again).select(*columns)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact.fact_sales(self.fact_candidates)

    @cached_property
    def fact_unmatched(self) -> DataFrame:
        return fact.fact_unmatched(self.fact_candidates)

    def _enrich(self, columns: tuple[str, ...]) -> DataFrame:
        dates, regions, _ = self.lookup_dims
        return fact.enrich_sales(
            self.fact_sales,
            dates,
            regions,
            self.dim_product,
            self.dim_customer,
            columns,
        )

    @cached_property
    def enriched(self) -> DataFrame:
        return self._keep("enriched_sales", self._enrich(fact.ENRICHED_COLUMNS))

    @cached_property
    def _mart_lines(self) -> DataFrame:
        return self._enrich(tuple(c for c in fact.ENRICHED_COLUMNS if c != "customer_name"))

    @property
    def mart_lines(self) -> DataFrame:
        """The enriched lines without customer names, stored or not: a mart reads a few columns of them once."""
        return self.__dict__.get("enriched", self._mart_lines)

    @cached_property
    def customer_monthly(self) -> DataFrame:
        return self._keep("mart_customer_monthly", marts.customer_monthly(self.mart_lines))

    @cached_property
    def order_reach(self) -> DataFrame:
        """Summaries that give distinct orders and customers of any days, beside the daily revenue mart."""
        return self._keep("mart_order_reach", reach.reach_summaries(self.mart_lines))

    @cached_property
    def segmentation(self) -> DataFrame:
        return self._keep(
            "mart_customer_segmentation", marts.customer_segmentation(self.fact_sales, self.dim_customer)
        )

    @cached_property
    def budget_monthly(self) -> DataFrame:
        return marts.budget_monthly(self.dim_date, as_of=self.as_of)


def default_store(spark: SparkSession) -> str | None:
    """A fresh folder for layer tables under the shared storage, or None without one."""
    return work_dir(spark, "warehouse") if shared_storage(spark) else None


_WAREHOUSES: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def warehouse_for(spark: SparkSession, root: str, **params) -> Warehouse:
    """The warehouse for `root` in this session, built once and shared by reports.

    Reports in one session read the same materialised layers, as scheduled
    report jobs read the tables of the load jobs.
    """
    key = (id(spark), spark.sparkContext.applicationId, os.path.abspath(root),
           tuple(sorted(params.items())))
    with _LOCK:
        wh = _WAREHOUSES.get(key)
        if wh is None:
            wh = Warehouse(spark, root, **params)
            _WAREHOUSES[key] = wh
        return wh
