"""Type-2 dimensions kept across sessions, with a ledger of the change files applied to them.

Each change file is applied once, in order of landing. All new files of a run are applied in one pass over
the changed keys, however many there are, with the versions that one file after another would give.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.defaults import AS_OF, UPDATE_BATCH
from salesmart.functions import trailing_digits_key
from salesmart.operators import cleanse, scd2
from salesmart.operators.dims import CUSTOMER_TRACKED, PRODUCT_TRACKED
from salesmart.session import materialize
from salesmart.sources.inventory import read_if_exists
from salesmart.sources.landing import CUSTOMER_UPDATES, PRODUCT_UPDATES, LandingSpec
from salesmart.sources.lineage import with_lineage


@dataclass(frozen=True)
class Feed:
    """What a dimension's change feed looks like and which attributes make a version."""

    spec: LandingSpec
    clean: Callable[..., DataFrame]
    id_col: str
    key_col: str
    version_key: str
    tracked: tuple[str, ...]
    starts: tuple[str, ...]


FEEDS = {
    "customer": Feed(CUSTOMER_UPDATES, cleanse.clean_customers, "customer_id", "customer_key", "customer_key",
                     tuple(CUSTOMER_TRACKED), ("created_date", "updated_date")),
    "product": Feed(PRODUCT_UPDATES, cleanse.clean_products, "product_id", "product_key", "product_id",
                    tuple(PRODUCT_TRACKED), ("effective_date", "updated_date")),
}


class StoredDimension:
    """One dimension ('customer' or 'product') under `store`.

    A run writes the dimension's new state and the ledger of its files to a new folder, then a row to the
    log. A run that fails before that changes nothing, and earlier states stay readable.
    """

    def __init__(self, spark: SparkSession, store: str, name: str, as_of: _dt.date = AS_OF) -> None:
        self.spark = spark
        self.name = name
        self.feed = FEEDS[name]
        self.path = f"{store}/dim_{name}"
        self.as_of = as_of

    def _folders(self) -> list[str]:
        log = read_if_exists(self.spark, f"{self.path}/log")
        return [] if log is None else [r["folder"] for r in log.orderBy("n").collect()]

    def versions(self) -> DataFrame | None:
        """All versions as the last run left them; None before the first run."""
        folders = self._folders()
        return self.spark.read.parquet(f"{folders[-1]}/versions") if folders else None

    def ledger(self) -> DataFrame:
        """Every applied file with the keys it added, changed and left, and the dimension's size afterwards."""
        return self.spark.read.parquet(*[f"{f}/ledger" for f in self._folders()])

    def apply(self, initial: DataFrame, landed: DataFrame, file: Column | None = None) -> int:
        """Apply the change files of `landed` that the ledger lacks; returns how many there were.

        The first run starts from `initial`. `landed` has the feed's payload with `source_file` and
        `landed_at`; `file` names a row's change file, by default its `source_file`.
        """
        folders, feed = self._folders(), self.feed
        rows = landed.withColumn("source_file", F.col("source_file") if file is None else file)
        if folders:
            rows = rows.join(self.ledger().select("source_file"), "source_file", "left_anti")
        folder = f"{self.path}/{uuid.uuid4().hex}"
        files = materialize(rows.groupBy("source_file").agg(F.min("landed_at").alias("landed_at")), f"{folder}/files")
        new_files = files.count()
        if folders and not new_files:
            return 0
        dim = self.versions() if folders else materialize(initial, f"{folder}/initial")

        per_file = feed.clean(with_lineage(rows, feed.spec.payload, UPDATE_BATCH), per="_source_file")
        per_file = per_file.join(files.withColumnRenamed("source_file", "_source_file"), "_source_file")
        keyed = per_file.select(trailing_digits_key(feed.id_col).alias(feed.key_col), *per_file.columns,
                                F.struct("landed_at", "_source_file").alias("_arrival"))
        updated = F.coalesce(F.col("updated_date"), F.lit(self.as_of))
        steps = scd2.scd2_steps(dim, keyed, feed.version_key, feed.tracked, "_arrival",
                                scd2.default_start(*feed.starts, as_of=self.as_of), updated)
        steps = materialize(steps, f"{folder}/steps")
        scd2.scd2_from_steps(dim, steps, feed.version_key).write.parquet(f"{folder}/versions")
        self._count(dim, steps).write.parquet(f"{folder}/ledger")
        log = self.spark.createDataFrame([(len(folders) + 1, folder)], "n int, folder string")
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return new_files

    def _count(self, dim: DataFrame, steps: DataFrame) -> DataFrame:
        """The new rows of the ledger. A file is one row, so the running totals are over few rows."""
        kinds = {"new_keys": "new", "changed_keys": "changed", "unchanged_keys": "unchanged"}
        files = steps.where("change_type is not null").groupBy("_arrival").agg(
            *[F.count_if(F.col("change_type") == kind).alias(name) for name, kind in kinds.items()])
        before = dim.agg(F.count("*").alias("_total"), F.count_if("is_current").alias("_current"))
        so_far = Window.partitionBy(F.lit(self.name)).orderBy("_arrival").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        opened = F.sum(F.col("new_keys") + F.col("changed_keys")).over(so_far)
        return files.crossJoin(F.broadcast(before)).select(
            F.lit(self.name).alias("dimension"), F.col("_arrival._source_file").alias("source_file"), F.col("_arrival.landed_at").alias("landed_at"),
            *kinds, (F.col("_total") + opened).alias("total_versions"), (F.col("_current") + F.sum("new_keys").over(so_far)).alias("current_versions"))
