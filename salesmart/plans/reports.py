"""Named jobs over a landing root: each takes (spark, root) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each reads the
landing tables under `root` through the shared :class:`Warehouse`, so all
reports of one session reuse the same Bronze, Silver and Gold layers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import affinity, audit, bridge, costs, customers, dedup, marts, quality, reach, repurchase, restatement, revenue, scd2
from salesmart.operators.dims import CUSTOMER_TRACKED
from salesmart.operators.fact import FACT_COLUMNS
from salesmart.plans.warehouse import warehouse_for


BRONZE_TRANSACTION_COLUMNS = (
    "transaction_id", "order_id", "transaction_date", "customer_id", "product_id", "quantity",
    "unit_price", "discount", "tax", "gross_amount", "net_amount", "currency", "region_id",
    "sales_rep_id", "transaction_status", "source_system", "_source_file", "_ingestion_timestamp",
    "_source_system", "_batch_id", "_record_hash", "dt",
)
DIM_CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_name", "customer_type", "customer_segment",
    "country", "state", "city", "region", "industry", "sales_rep_id", "customer_status",
    "created_date", "updated_date", "effective_start_date", "effective_end_date", "is_current",
)
DIM_PRODUCT_COLUMNS = (
    "product_key", "product_id", "product_name", "product_category", "product_subcategory",
    "brand", "unit_price", "cost", "product_status", "effective_date", "updated_date",
    "effective_start_date", "effective_end_date", "is_current",
)


# -- Bronze ------------------------------------------------------------------
def bronze_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Bronze order lines: each distinct payload once with lineage, hash and day."""
    return warehouse_for(spark, root).bronze_transactions.select(*BRONZE_TRANSACTION_COLUMNS)


def raw_health(spark: SparkSession, root: str) -> DataFrame:
    """Health counts over raw Bronze order lines, before any cleansing."""
    wh = warehouse_for(spark, root)
    return quality.raw_health(wh.bronze_transactions, wh.as_of)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids still on several Bronze rows, such as re-sent corrections."""
    return dedup.duplicate_keys(warehouse_for(spark, root).bronze_transactions, "transaction_id")


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion batch of Bronze order lines: time, files, rows and running total."""
    from salesmart.sources.history import load_history as history

    return history(warehouse_for(spark, root).bronze_transactions)


def bronze_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Bronze order lines as they stood at the end of 2025-06-30 (UTC)."""
    from salesmart.sources.history import read_as_of

    ts = _dt.datetime(2025, 6, 30, 23, 59, 59)
    return read_as_of(bronze_transactions(spark, root), ts)


def customer_updates_append(spark: SparkSession, root: str) -> DataFrame:
    """Bronze customers after appending the change feed's new payloads."""
    cols = [c for c in warehouse_for(spark, root).bronze_customers.columns]
    return warehouse_for(spark, root).bronze_customers.select(*cols)


# -- Silver ------------------------------------------------------------------
def silver_customer(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).silver_customer


def silver_product(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).silver_product


def silver_exchange_rate(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).silver_exchange_rate


def transaction_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze order line typed and normalised, with its failed rule ids."""
    return warehouse_for(spark, root).flagged.select(
        "_record_hash", "transaction_id", "transaction_date", "customer_id", "product_id",
        "quantity", "net_amount", "currency", "transaction_status", "_errors",
    )


def silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).silver_transactions


def transaction_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).quarantine


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).silver_orders


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_summary(warehouse_for(spark, root).quarantine)


def rule_failures(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return quality.rule_failures(wh.flagged, quality.rule_catalog(spark, wh.as_of))


def rejected_amount(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejected_amount(warehouse_for(spark, root).quarantine)


def silver_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.silver_summary(warehouse_for(spark, root).silver_transactions)


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return audit.reconcile(wh.bronze_transactions, wh.silver_transactions, wh.quarantine, wh.superseded)


def order_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header total and clean lines agree, and what explains the others."""
    wh = warehouse_for(spark, root)
    rejected = wh.flagged.where(F.size("_errors") > 0)
    return restatement.order_line_reconciliation(wh.silver_orders, wh.silver_transactions, rejected)


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Revenue known when each month closed, and what landed after that."""
    return restatement.month_close_restatement(warehouse_for(spark, root).silver_transactions_arrival)


# -- Dimensions ----------------------------------------------------------------
def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).dim_date


def dim_region(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).dim_region


def dim_sales_rep(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).dim_sales_rep


def dim_customer_initial(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).dim_customer_initial.select(*DIM_CUSTOMER_COLUMNS)


def dim_customer_scd2(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).dim_customer.select(*DIM_CUSTOMER_COLUMNS)


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).dim_product.select(*DIM_PRODUCT_COLUMNS)


def product_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods during which each product had one cost."""
    return warehouse_for(spark, root).product_cost_periods


def scd2_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed's customers classified against the initial dimension."""
    from salesmart.operators.dims import with_customer_key

    wh = warehouse_for(spark, root)
    src = with_customer_key(wh.silver_customer_changes)
    out = scd2.scd2_changes(wh.dim_customer_initial, src, "customer_key", CUSTOMER_TRACKED)
    return out.select("customer_id", "customer_key", "change_type", "changed_columns")


def scd2_apply_report(spark: SparkSession, root: str) -> DataFrame:
    """Versions the change feed closed and opened, with the dimension's total and current rows."""
    from salesmart.operators.dims import with_customer_key

    wh = warehouse_for(spark, root)
    src = with_customer_key(wh.silver_customer_changes)
    changes = scd2.scd2_changes(wh.dim_customer_initial, src, "customer_key", CUSTOMER_TRACKED)
    return scd2.scd2_apply_report(changes, wh.dim_customer)


def silver_orders_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Order headers left out of Silver because their total is missing or negative."""
    dropped = warehouse_for(spark, root).silver_orders_and_dropped[1]
    return dropped.select(
        "order_id", "customer_id", "order_date", "total_amount", "currency", "_source_file",
        "_record_hash",
    )


def scd2_stats(spark: SparkSession, root: str) -> DataFrame:
    return scd2.scd2_stats(warehouse_for(spark, root).dim_customer, "customer_key")


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    cols = ["customer_key", "customer_id", "customer_name", "region", "customer_segment",
            "customer_status", "effective_start_date", "effective_end_date", "is_current"]
    return scd2.scd2_history(warehouse_for(spark, root).dim_customer, "customer_key", cols, 2)


# -- Fact ----------------------------------------------------------------------
def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).fact_sales.select(*FACT_COLUMNS)


def fact_unmatched(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).fact_unmatched


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).enriched


def fact_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.fact_summary(warehouse_for(spark, root).fact_sales)


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return marts.monthly_summary(wh.fact_sales, wh.dim_date)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products bought in the same orders, and how much more often than chance."""
    return affinity.product_affinity(warehouse_for(spark, root).fact_sales)


def profit_at_dated_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit at the product cost of each sale date, beside the profit booked."""
    wh = warehouse_for(spark, root)
    matched = wh.fact_candidates.where(F.col("_reason").isNull())
    return costs.profit_at_dated_cost(matched, wh.product_cost_periods)


# -- Marts ---------------------------------------------------------------------
def mart_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.revenue_daily(warehouse_for(spark, root).mart_lines)


def order_reach_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct orders and customers by month, by category, by both and in total."""
    return reach.reach_rollup(warehouse_for(spark, root).order_reach)


def mart_customer_monthly(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).customer_monthly


def mart_customer_segmentation(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).segmentation


def mart_product_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.product_performance(warehouse_for(spark, root).mart_lines)


def mart_budget_monthly(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).budget_monthly


# -- Revenue reports -------------------------------------------------------------
def revenue_kpis(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.revenue_kpis(wh.fact_sales, wh.dim_date, wh.as_of)


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.revenue_trend(wh.fact_sales, wh.dim_date)


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.revenue_by_region(wh.fact_sales, wh.dim_region)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.revenue_by_category(wh.fact_sales, wh.dim_product)


def revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.revenue_by_segment(wh.fact_sales, wh.dim_customer)


def revenue_by_segment_at_sale(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.revenue_by_segment_at_sale(wh.fact_sales, wh.dim_customer)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.top_customers(wh.fact_sales, wh.dim_customer)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.top_products(wh.fact_sales, wh.dim_product)


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue change by volume, price, exchange rates, and products gained or lost."""
    return bridge.revenue_bridge(warehouse_for(spark, root).fact_candidates.where(F.col("_reason").isNull()))


def actual_vs_budget(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.actual_vs_budget(wh.fact_sales, wh.dim_date, wh.budget_monthly, wh.as_of)


def approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return revenue.approx_monthly_customers(wh.fact_sales, wh.dim_date, wh.dim_region)


# -- Customer reports ------------------------------------------------------------
def customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return customers.customer_kpis(wh.customer_monthly, wh.dim_customer, wh.as_of)


def acquisition_trend(spark: SparkSession, root: str) -> DataFrame:
    return customers.acquisition_trend(warehouse_for(spark, root).customer_monthly)


def new_vs_existing_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_vs_existing(warehouse_for(spark, root).customer_monthly)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.retention(warehouse_for(spark, root).customer_monthly)


def purchase_frequency(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_frequency(warehouse_for(spark, root).fact_sales)


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_mix(warehouse_for(spark, root).segmentation)


def pareto_share(spark: SparkSession, root: str) -> DataFrame:
    return customers.pareto_share(warehouse_for(spark, root).segmentation)


def pareto_share_approx(spark: SparkSession, root: str) -> DataFrame:
    return customers.pareto_share_approx(warehouse_for(spark, root).segmentation)


def at_risk_customers(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return customers.at_risk(wh.fact_sales, wh.segmentation, wh.as_of)


def repurchase_scoring(
    spark: SparkSession, root: str, score_date: _dt.date = _dt.date(2026, 3, 1), horizon_days: int = 90
) -> DataFrame:
    """How likely each customer is to buy again within `horizon_days` from `score_date`."""
    return repurchase.repurchase_scores(warehouse_for(spark, root).fact_sales, score_date, horizon_days)


def move_attribution(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    return customers.move_attribution(wh.fact_sales, wh.dim_customer, wh.dim_region, wh.dim_date)


