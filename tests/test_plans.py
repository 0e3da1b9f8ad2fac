"""Physical plans: no Python evaluation, no Cartesian products, pushdown and pruning at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesmart.plans import reports

REPORTS = [
    "revenue_trend", "revenue_kpis", "revenue_by_region", "revenue_by_category", "revenue_by_segment",
    "revenue_by_segment_at_sale", "top_customers", "top_products", "actual_vs_budget",
    "customer_kpis", "customer_retention", "purchase_frequency", "segment_mix", "at_risk_customers",
    "move_attribution", "mart_revenue_daily", "mart_product_performance", "fact_summary",
    "monthly_summary", "reconciliation", "rule_failures", "raw_health", "scd2_stats",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm_without_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan, f"{name}: {bad}"


def test_time_travel_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(reports.bronze_as_of(spark, sf0001))
    assert "PushedFilters: [IsNotNull(_ingestion_timestamp), LessThanOrEqual(_ingestion_timestamp" in plan


def test_health_counts_read_only_the_columns_they_use(spark, sf0001):
    plan = _plan(reports.raw_health(spark, sf0001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("unit_price" not in line and "_source_file" not in line for line in read)
