"""Laws the layers obey on the sample tables: clean Silver, reconciled currencies, complete fact."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.plans import reports


def test_silver_holds_no_rejected_defects(spark, sf001):
    row = reports.silver_summary(spark, sf001).first()
    assert (row["null_customers"], row["null_net"], row["negative_quantity"]) == (0, 0, 0)
    assert row["distinct_ids"] == row["total_rows"]


def test_every_currency_reconciles(spark, sf001):
    statuses = {r["status"] for r in reports.reconciliation(spark, sf001).collect()}
    assert statuses == {"RECONCILED"}


def test_fact_and_unmatched_lines_make_up_silver(spark, sf001):
    silver = reports.silver_transactions(spark, sf001).count()
    assert reports.fact_sales(spark, sf001).count() + reports.fact_unmatched(spark, sf001).count() == silver


def test_daily_mart_revenue_sums_to_the_fact(spark, sf001):
    mart = reports.mart_revenue_daily(spark, sf001).agg(F.sum("revenue_usd")).first()[0]
    fact = reports.fact_sales(spark, sf001).agg(F.sum("net_sales")).first()[0]
    assert mart == fact


def test_last_cumulative_batch_count_is_the_bronze_count(spark, sf001):
    last = reports.load_history(spark, sf001).orderBy(F.desc("batch_time")).first()
    assert last["cumulative_rows"] == reports.bronze_transactions(spark, sf001).count()


def test_region_shares_sum_to_about_100(spark, sf001):
    total = reports.revenue_by_region(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert abs(total - 100.0) < 0.1
