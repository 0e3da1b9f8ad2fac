"""Estimating reports stay within their error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.plans import reports
from salesmart.plans.warehouse import warehouse_for


def test_approx_monthly_customers_within_five_percent(spark, sf001):
    approx = reports.approx_monthly_customers(spark, sf001)
    wh = warehouse_for(spark, sf001)
    exact = (
        wh.fact_sales.join(wh.dim_date.select("date_key", "year_month"), "date_key")
        .join(wh.dim_region.select("region_key", "region_name"), "region_key")
        .groupBy("year_month", "region_name")
        .agg(F.count(F.lit(1)).alias("lines_exact"), F.count_distinct("customer_key").alias("exact"))
    )
    rows = approx.join(exact, ["year_month", "region_name"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r["lines"] == r["lines_exact"]
        assert abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_pareto_share_approx_within_two_percent(spark, sf001):
    exact = reports.pareto_share(spark, sf001).first()
    approx = reports.pareto_share_approx(spark, sf001).first()
    assert approx["customers"] == exact["customers"]
    assert abs(approx["top_revenue_share_pct"] - exact["top_revenue_share_pct"]) <= 0.02 * exact["top_revenue_share_pct"]
