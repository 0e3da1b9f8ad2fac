"""Revenue reports over the sales fact.

Reports aggregate first and join dimension attributes to the (small)
aggregate afterwards where they can, so the fact is shuffled once per report.
Money is summed as decimal and rounded half-up once, at the end; shares are
computed from unrounded sums.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.defaults import AS_OF, TOP_N
from salesmart.functions.money import half_up, money, pct
from salesmart.operators.joins import valid_on


def _month_of(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return fact.join(dim_date.select("date_key", "year_month"), "date_key")


def _prev_month(year_month: F.Column) -> F.Column:
    return F.date_format(F.add_months(F.to_date(F.concat(year_month, F.lit("-01"))), -1), "yyyy-MM")


def revenue_kpis(fact: DataFrame, dim_date: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Headline figures for the latest month with a sale on or before `as_of`.

    The month may be partial. Growth compares with the previous calendar month
    and is NULL when that month had no rows or zero revenue. The latest sale is
    looked up first, so that only the rows of two months are aggregated.
    """
    dated, day = _month_of(fact, dim_date), F.col("transaction_date")
    last_sale = dated.where(day <= F.lit(as_of)).agg(F.max(day)).first()[0] or as_of
    month = last_sale.replace(day=1)
    previous = (month - _dt.timedelta(days=1)).replace(day=1)
    following = (month + _dt.timedelta(days=31)).replace(day=1)
    monthly = (
        dated.where((day >= F.lit(previous)) & (day < F.lit(following)))
        .groupBy("year_month")
        .agg(
            F.sum("net_sales").alias("rev"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.sum("profit_amount").alias("prof"),
            F.max(day <= F.lit(as_of)).alias("_reported"),
        )
    )
    cur = monthly.where((F.col("year_month") == F.lit(f"{month:%Y-%m}")) & F.col("_reported")).drop("_reported")
    prev = monthly.select(F.col("year_month").alias("_pm"), F.col("rev").alias("_prev_rev"))
    out = cur.join(prev, _prev_month(F.col("year_month")) == F.col("_pm"), "left")
    return out.select(
        "year_month",
        half_up("rev", 0).alias("total_revenue"),
        pct(F.col("rev") - F.col("_prev_rev"), F.col("_prev_rev")).alias("revenue_growth_pct"),
        "total_orders",
        "total_customers",
        half_up(F.try_divide(F.col("rev"), F.col("total_orders")), 2).alias("avg_order_value"),
        half_up("prof", 0).alias("profit"),
    )


def revenue_trend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders per month with sales."""
    return (
        _month_of(fact, dim_date)
        .groupBy("year_month")
        .agg(
            half_up(F.sum("net_sales"), 0).alias("revenue"),
            half_up(F.sum("profit_amount"), 0).alias("profit"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy("year_month")
    )


def revenue_by_region(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Revenue per region name and its share of all fact revenue."""
    per_key = fact.groupBy("region_key").agg(F.sum("net_sales").alias("_rev"))
    names = dim_region.select("region_key", "region_name")
    per = per_key.join(names, "region_key").groupBy("region_name").agg(F.sum("_rev").alias("_rev"))
    total = fact.agg(F.sum("net_sales").alias("_total"))
    out = per.crossJoin(F.broadcast(total))
    return out.select(
        "region_name",
        half_up("_rev", 0).alias("revenue"),
        pct(F.col("_rev"), F.col("_total")).alias("share_pct"),
    )


def revenue_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and units per current product category; each line counted once."""
    per_product = fact.groupBy("product_key").agg(
        F.sum("net_sales").alias("_rev"), F.sum("quantity").alias("_units")
    )
    cats = dim_product.where("is_current").select("product_key", "product_category")
    return (
        per_product.join(cats, "product_key")
        .groupBy("product_category")
        .agg(half_up(F.sum("_rev"), 0).alias("revenue"), F.sum("_units").cast("double").alias("units"))
    )


def revenue_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and buying customers per current customer segment."""
    per_customer = fact.groupBy("customer_key").agg(F.sum("net_sales").alias("_rev"))
    segs = dim_customer.where("is_current").select("customer_key", "customer_segment")
    return (
        per_customer.join(segs, "customer_key")
        .groupBy("customer_segment")
        .agg(
            half_up(F.sum("_rev"), 0).alias("revenue"),
            F.count(F.lit(1)).alias("customers"),
        )
    )


def revenue_by_segment_at_sale(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue per customer segment valid on each sale's date."""
    versions = dim_customer.select(
        F.col("customer_key").alias("_ck"),
        "customer_segment",
        F.col("effective_start_date").alias("_s"),
        F.col("effective_end_date").alias("_e"),
    )
    matched = fact.join(
        versions,
        (fact["customer_key"] == versions["_ck"])
        & valid_on(fact["transaction_date"], versions["_s"], versions["_e"]),
    )
    return matched.groupBy("customer_segment").agg(
        money(F.sum("net_sales")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_key").alias("customers"),
    )


def top_customers(fact: DataFrame, dim_customer: DataFrame, n: int = TOP_N) -> DataFrame:
    """The `n` customers with the highest revenue; ties go to the smaller key.

    The ranking is a top-k (`orderBy` + `limit`), which Spark runs as a
    per-partition bounded heap and a final merge; names are joined to the
    `n` winners only.
    """
    per = fact.groupBy("customer_key").agg(
        F.sum("net_sales").alias("_rev"), F.count_distinct("order_id").alias("orders")
    )
    top = per.orderBy(F.desc("_rev"), F.asc("customer_key")).limit(n)
    names = dim_customer.where("is_current").select("customer_key", "customer_name")
    return top.join(names, "customer_key", "left").select(
        "customer_key", "customer_name", money("_rev").alias("revenue"), "orders"
    )


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = TOP_N) -> DataFrame:
    """The `n` products with the highest revenue, each counted once."""
    per = fact.groupBy("product_key").agg(
        F.sum("net_sales").alias("_rev"), F.sum("quantity").cast("double").alias("units")
    )
    top = per.orderBy(F.desc("_rev"), F.asc("product_key")).limit(n)
    names = dim_product.where("is_current").select("product_key", "product_name")
    return top.join(names, "product_key", "left").select(
        "product_key", "product_name", money("_rev").alias("revenue"), "units"
    )


def actual_vs_budget(
    fact: DataFrame, dim_date: DataFrame, budget: DataFrame, as_of: _dt.date = AS_OF
) -> DataFrame:
    """Actual revenue to `as_of` against budget for every budget month."""
    actual = (
        _month_of(fact.where(F.col("transaction_date") <= F.lit(as_of)), dim_date)
        .groupBy("year_month")
        .agg(F.sum("net_sales").alias("_actual"))
    )
    out = budget.join(actual, "year_month", "left").withColumn(
        "_actual", F.coalesce("_actual", F.lit(0).cast("decimal(28,2)"))
    )
    diff = F.col("_actual") - F.col("budget_usd")
    return out.select(
        "year_month",
        "budget_usd",
        half_up("_actual", 0).alias("actual_usd"),
        half_up(diff, 0).alias("variance"),
        pct(diff, F.col("budget_usd")).alias("variance_pct"),
    )


def approx_monthly_customers(
    fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Lines (exact) and an HyperLogLog++ estimate of distinct customers per month and region.

    `rsd` is the relative standard deviation of the estimate; at 0.01 a 5 %
    error is five standard deviations away. The sketch is merged map-side, so
    the state per group is a few kilobytes regardless of the customer count.
    """
    joined = _month_of(fact, dim_date).join(dim_region.select("region_key", "region_name"), "region_key")
    return joined.groupBy("year_month", "region_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_key", rsd).alias("approx_customers"),
    )

