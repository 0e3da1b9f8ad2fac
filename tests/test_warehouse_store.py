"""The fact is built without storing or moving what follows from other columns or layers."""

from __future__ import annotations

import datetime as _dt
import os

import pyarrow.parquet as pq

from salesmart.plans.warehouse import Warehouse


def test_build_stores_each_line_once_a_layer(spark, sf0001):
    run_time = _dt.datetime(2026, 3, 1, 12)
    wh = Warehouse(spark, sf0001, run_time=run_time)
    fact, unmatched = wh.fact_sales, wh.fact_unmatched
    layers = set(os.listdir(wh.store.removeprefix("file:")))
    assert {"silver_transactions", "quarantine", "fact_candidates"} <= layers and "flagged_transactions" not in layers
    stored = pq.read_schema(next(f"{d}/{f}" for d, _, files in os.walk(f"{wh.store.removeprefix('file:')}/fact_candidates")
                                 for f in files if f.endswith(".parquet"))).names
    assert not {"sales_key", "created_timestamp", "updated_timestamp"} & set(stored)

    rows = fact.selectExpr("count(*) n", "count_if(sales_key = transaction_id) keyed", "min(created_timestamp) low", "max(updated_timestamp) high").first()
    assert rows["n"] == rows["keyed"] > 0 and rows["low"] == rows["high"]
    lines = {r["transaction_id"]: r for r in wh.silver_transactions.collect()}
    left = unmatched.collect()
    assert len(left) + rows["n"] == len(lines)
    assert all(r[c] == lines[r["transaction_id"]][c] for r in left for c in ("customer_id", "region_id", "sales_rep_id"))
    # The flagged lines, once asked for, hold what Silver and quarantine came from.
    assert wh.flagged.where("size(_errors) > 0").count() == wh.quarantine.count()


def test_joined_lines_are_stored_once(spark, sf0001):
    """The fact is joined and clustered without a stored copy between, and marts read it without another."""
    wh = Warehouse(spark, sf0001)
    assert wh.customer_monthly.count() > 0 and wh.order_reach.count() > 0
    assert not {"fact_joined", "enriched_sales"} & set(os.listdir(wh.store.removeprefix("file:")))
    # The marts' lines are the enriched ones but for the customers' names.
    columns = wh.mart_lines.columns
    lines = wh.mart_lines.collect()
    assert "customer_name" not in columns and sorted(map(str, lines)) == sorted(map(str, wh.enriched.select(*columns).collect()))
