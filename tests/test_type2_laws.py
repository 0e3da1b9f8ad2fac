"""Type-2 laws on real and odd tables: one current version per key, no overlapping intervals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.plans import jobs, reports


def _check_laws(dim):
    per_key = dim.groupBy("customer_key").agg(F.count_if("is_current").alias("cur"))
    assert per_key.where("cur <> 1").count() == 0
    w = Window.partitionBy("customer_key").orderBy("effective_start_date", F.col("is_current"))
    ordered = dim.withColumn("_next_start", F.lead("effective_start_date").over(w))
    overlaps = ordered.where(
        F.col("_next_start").isNotNull()
        & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") > F.col("_next_start")))
    )
    assert overlaps.count() == 0
    assert dim.where(F.col("effective_end_date") < F.col("effective_start_date")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimension_and_replay_laws(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    _check_laws(reports.dim_customer_scd2(spark, root))
    _check_laws(jobs.customer_history_replay(spark, root))
