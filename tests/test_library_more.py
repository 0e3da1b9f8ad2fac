"""More library functions: whole-row upserts, product changes, history views, listings, laws."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

from rows import T0, landing
from salesmart.operators import cleanse, dims, scd2, upsert
from salesmart.sources.bronze import bronze_table
from salesmart.sources.history import load_history, read_as_of


def test_upsert_rows_replaces_whole_rows_and_inserts(spark):
    target = spark.createDataFrame([("k1", 1, "a"), ("k2", 2, "b")], "k string, n int, s string")
    source = spark.createDataFrame([("k1", None, "z"), ("k3", 3, "c")], "k string, n int, s string")
    out = {r["k"]: (r["n"], r["s"]) for r in upsert.upsert_rows(target, source, "k").collect()}
    assert out == {"k1": (None, "z"), "k2": (2, "b"), "k3": (3, "c")}


def test_product_change_closes_and_opens_versions(spark):
    first = bronze_table(landing(spark, "product_master", [{"product_id": "P1001", "cost": "6.00"}]), "product_master")
    dim = dims.dim_product(cleanse.clean_products(first))
    later = bronze_table(landing(spark, "product_master", [
        {"product_id": "P1001", "cost": "7.00", "updated_date": "2024-06-01"},
        {"product_id": "P2002"},
    ], landed=T0 + _dt.timedelta(days=200)), "product_master")
    out = dims.dim_product_apply(dim, cleanse.clean_products(later)).collect()
    versions = sorted((r["product_key"], str(r["cost"]), r["is_current"]) for r in out)
    assert versions == [(1001, "6.00", False), (1001, "7.00", True), (2002, "6.00", True)]


def test_history_with_one_version_minimum_lists_every_customer(spark):
    dim = spark.createDataFrame(
        [(1, "a", True), (2, "b", False), (2, "c", True)], "customer_key long, customer_name string, is_current boolean")
    assert scd2.scd2_history(dim, "customer_key", ["customer_key", "customer_name"], 1).count() == 3
    assert scd2.scd2_history(dim, "customer_key", ["customer_key", "customer_name"], 2).count() == 2


def test_time_travel_and_load_history_laws(spark):
    rows = [{"transaction_id": f"T{i}", "landed_at": T0 + _dt.timedelta(days=i % 3), "source_file": f"f{i % 3}"}
            for i in range(9)]
    bronze = bronze_table(landing(spark, "sales_transactions", rows), "sales_transactions")
    hist = load_history(bronze).orderBy("batch_time").collect()
    assert hist[-1]["cumulative_rows"] == bronze.count() == 9
    assert [r["rows"] for r in hist] == [3, 3, 3]
    counts = [read_as_of(bronze, T0 + _dt.timedelta(days=d)).count() for d in range(4)]
    assert counts == sorted(counts) and counts[-1] == 9


def test_upsert_reduces_source_to_latest_per_key_first(spark):
    target = spark.createDataFrame([("k1", "old", 1)], "k string, v string, seq int")
    source = spark.createDataFrame([("k1", "mid", 2), ("k1", "new", 3), ("k2", "x", 1)], "k string, v string, seq int")
    out = {r["k"]: r["v"] for r in upsert.upsert(target, source, "k", order_by=["seq"]).collect()}
    assert out == {"k1": "new", "k2": "x"}
    assert {r["k"]: r["v"] for r in upsert.upsert(None, source, "k", order_by=["seq"]).collect()} == out
