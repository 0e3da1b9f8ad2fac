"""Incremental loads end where one pass ends, and a replay changes nothing."""

from __future__ import annotations

import datetime as _dt
import os
from decimal import Decimal

import pytest

from rows import landing
from salesmart.plans import jobs
from salesmart.plans.incremental import IncrementalLoader, incremental_runs
from salesmart.plans.warehouse import Warehouse


def test_incremental_runs_match_one_pass_and_replay_is_a_no_op(spark, sf0001):
    runs = incremental_runs(spark, sf0001)
    delta = {r["table_name"]: r for r in runs.count_delta().collect()}
    one_pass = Warehouse(spark, sf0001)
    expect = {
        "bronze_transactions": one_pass.bronze_transactions.count(),
        "silver_transactions": one_pass.silver_transactions.count(),
        "transaction_quarantine": one_pass.quarantine.count(),
        "fact_sales": one_pass.fact_sales.count(),
    }
    for table, rows in expect.items():
        assert delta[table]["after"] == rows, table
        assert delta[table]["replay_delta"] == 0, table
        assert delta[table]["before"] <= rows
    expected = one_pass.silver_transactions
    silver_inc = runs.loader.table("silver_transactions").select(*expected.columns)
    assert silver_inc.exceptAll(expected).count() == 0 and expected.exceptAll(silver_inc).count() == 0
    stamps = ["created_timestamp", "updated_timestamp"]
    fact_inc = runs.loader.table("fact_sales").drop("txn_month", *stamps)
    fact_one = one_pass.fact_sales.drop(*stamps).select(*fact_inc.columns)
    assert fact_inc.exceptAll(fact_one).count() == 0 and fact_one.exceptAll(fact_inc).count() == 0
    for table, expect_df in (("mart_customer_monthly", one_pass.customer_monthly),
                             ("mart_customer_segmentation", one_pass.segmentation)):
        got = spark.read.parquet(runs.refresh.versions[table]).select(*expect_df.columns)
        assert got.exceptAll(expect_df).count() == 0 and expect_df.exceptAll(got).count() == 0, table
    report = {r["table_name"]: r for r in runs.refresh_report().collect()}
    assert not any(r["replay_changed"] for t, r in report.items() if t != "audit")
    assert runs.audit_table().count() == 3
    # A loader started anew on the same store goes on from there and adds nothing.
    again = IncrementalLoader(spark, sf0001, runs.loader.store).run("I4")
    assert again.counts == runs.replay.counts


def _rates(spark, *rows):
    return spark.createDataFrame([("EUR", "Euro", Decimal(rate), _dt.date(2024, month, 1)) for month, rate in rows],
                                 "currency_code string, currency_name string, exchange_rate_to_usd decimal(18,6), effective_date date")


def test_quarantine_revalidation_releases_only_referential_failures(spark, sf001):
    released = jobs.quarantine_revalidation(spark, sf001).collect()
    assert all(set(r["old_errors"].split(",")) <= {"DQ_011", "DQ_012"} for r in released)
    hashes = {r["_record_hash"] for r in released}
    one_pass = Warehouse(spark, sf001)
    valid_now = {r["_record_hash"] for r in one_pass.silver_transactions.select("_record_hash").collect()}
    superseded = {r["_record_hash"] for r in one_pass.superseded.select("_record_hash").collect()}
    assert hashes <= valid_now | superseded
