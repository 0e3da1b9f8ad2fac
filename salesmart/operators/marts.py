"""Gold marts: aggregates over the (enriched) fact, rebuilt on each run.

Every mart is a grouped aggregate, which Spark computes as partial aggregates
per input partition and a final merge after one shuffle on the group key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.defaults import AS_OF, DAILY_BUDGET, SEGMENT_HIGH, SEGMENT_LOW
from salesmart.functions.money import half_up, money, pct, ratio


def _measures() -> list[Column]:
    return [
        money(F.sum("net_sales")).alias("revenue_usd"),
        money(F.sum("profit_amount")).alias("profit_usd"),
        F.sum("quantity").cast("double").alias("units_sold"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("line_items"),
    ]


def revenue_daily(enriched: DataFrame) -> DataFrame:
    """By date, region, product category and line status. Returned lines count positive."""
    return enriched.groupBy(
        "calendar_date", "region_name", "product_category", "transaction_status"
    ).agg(*_measures())


def customer_monthly(enriched: DataFrame) -> DataFrame:
    """By customer, month and line region, with first purchase date and new flag.

    The first purchase date is a per-customer minimum taken from the monthly
    aggregate (far smaller than the fact) and joined back, not a window over the
    fact, so a customer with a huge share of lines is not sorted in one task.
    """
    monthly = enriched.groupBy(
        "customer_key", "year_month", "region_name", "customer_segment", "customer_type", "country"
    ).agg(*_measures(), F.min("transaction_date").alias("_first_in_group"))
    first = monthly.groupBy("customer_key").agg(
        F.min("_first_in_group").alias("first_purchase_date")
    )
    out = monthly.join(first, "customer_key")
    return out.select(
        "customer_key", "year_month", "region_name", "customer_segment", "customer_type",
        "country", "revenue_usd", "profit_usd", "units_sold", "orders", "line_items",
        "first_purchase_date",
        (F.col("year_month") == F.date_format("first_purchase_date", "yyyy-MM")).alias(
            "is_new_customer"
        ),
    )


def segment_label(revenue: Column, high: float, low: float) -> Column:
    return (
        F.when(revenue > F.lit(high), F.lit("High Value"))
        .when(revenue > F.lit(low), F.lit("Medium Value"))
        .otherwise(F.lit("Low Value"))
    )


def customer_segmentation(
    fact: DataFrame, dim_customer: DataFrame, high: float = SEGMENT_HIGH, low: float = SEGMENT_LOW
) -> DataFrame:
    """Lifetime revenue, orders and value segment per buying customer."""
    per = fact.groupBy("customer_key").agg(
        money(F.sum("net_sales")).alias("lifetime_revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    names = dim_customer.where("is_current").select("customer_key", "customer_name")
    out = per.join(names, "customer_key", "left")
    return out.select(
        "customer_key", "customer_name", "lifetime_revenue", "orders",
        segment_label(F.col("lifetime_revenue"), high, low).alias("customer_segment_value"),
    )


def product_performance(enriched: DataFrame) -> DataFrame:
    """Per product: measures, average selling price and share of all revenue.

    The grand total is a one-row aggregate of the per-product rows, joined to
    each of them (a broadcast of one row) rather than a global window.
    """
    per = enriched.groupBy(
        "product_key", "product_name", "product_category", "product_subcategory"
    ).agg(
        *_measures(),
        F.sum("gross_amount_usd").alias("_gross"),
        F.sum("quantity").alias("_qty"),
    )
    total = per.agg(F.sum("revenue_usd").alias("_total"))
    out = per.crossJoin(F.broadcast(total))
    return out.select(
        "product_key", "product_name", "product_category", "product_subcategory",
        "revenue_usd", "profit_usd", "units_sold", "orders", "line_items",
        ratio(F.col("_gross"), F.col("_qty"), 2).alias("avg_selling_price"),
        pct(F.col("revenue_usd"), F.col("_total")).alias("revenue_pct"),
    )


def budget_monthly(
    dim_date: DataFrame, daily_budget: float = DAILY_BUDGET, as_of: _dt.date = AS_OF
) -> DataFrame:
    """Budget per month: calendar days up to `as_of` times the daily budget.

    The month of `as_of` is prorated; later months have no budget yet.
    """
    return (
        dim_date.where(F.col("calendar_date") <= F.lit(as_of))
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("budget_days"))
        .select(
            "year_month",
            "budget_days",
            half_up(F.col("budget_days") * F.lit(daily_budget).cast("decimal(18,2)"), 2).alias(
                "budget_usd"
            ),
        )
    )


def fact_summary(fact: DataFrame) -> DataFrame:
    """One row: rows, distinct sales, customers, products, regions, revenue, profit, margin."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("sales_key").alias("distinct_sales"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("product_key").alias("products"),
        F.count_distinct("region_key").alias("regions"),
        F.sum("net_sales").alias("_rev"),
        F.sum("profit_amount").alias("_profit"),
    )
    return agg.select(
        "total_rows", "distinct_sales", "customers", "products", "regions",
        money("_rev").alias("total_revenue"),
        money("_profit").alias("total_profit"),
        pct(F.col("_profit"), F.col("_rev")).alias("margin_pct"),
    )


def monthly_summary(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar year and month: revenue, profit, distinct orders and customers."""
    cal = dim_date.select("date_key", "year", "month")
    return (
        fact.join(cal, "date_key")
        .groupBy("year", "month")
        .agg(
            money(F.sum("net_sales")).alias("revenue"),
            money(F.sum("profit_amount")).alias("profit"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_key").alias("customers"),
        )
    )
