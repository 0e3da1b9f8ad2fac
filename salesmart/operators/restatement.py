"""What changed after the books were read: late lines and unexplained totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import money, pct

DAY_MICROS = 86_400_000_000


def month_close_restatement(silver: DataFrame) -> DataFrame:
    """Per month of sale: revenue known when the month closed, revenue that landed later, and both.

    `silver` holds Silver lines with `_ingestion_timestamp`, when their kept copy landed. A month closes
    at 00:00 UTC on the first day of the next one, whatever the session's time zone.
    """
    closes = F.unix_date(F.add_months(F.trunc("transaction_date", "month"), 1)).cast("long") * DAY_MICROS
    late = F.unix_micros("_ingestion_timestamp") >= closes
    amount = F.col("net_sales_usd")
    months = silver.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month")).agg(
        money(F.coalesce(F.sum(F.when(~late, amount)), F.lit(0))).alias("revenue_at_close"),
        money(F.coalesce(F.sum(F.when(late, amount)), F.lit(0))).alias("late_revenue"),
        money(F.coalesce(F.sum(amount), F.lit(0))).alias("final_revenue"),
        F.count_if(late).alias("late_lines"),
        F.max("_ingestion_timestamp").alias("last_landed_at"),
    )
    return months.select(
        "year_month", "revenue_at_close", "late_revenue", "final_revenue", "late_lines",
        pct("late_revenue", "final_revenue").alias("late_pct"), "last_landed_at",
    )


def order_line_reconciliation(
    orders: DataFrame, silver: DataFrame, rejected: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Each order's header total against its clean lines, and whether rejected lines explain a gap.

    `orders` has one row per order; `rejected` holds the quarantined lines' `order_id`. Amounts are in
    the order's own currency. The three inputs are stacked and grouped once, which takes one shuffle of
    partly summed rows in place of two outer joins.
    """
    none = F.lit(None).cast("decimal(18,2)")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def part(df: DataFrame, header, amount, line, reject) -> DataFrame:
        return df.select("order_id", header.alias("header"), amount.alias("amount"), line.alias("line"), reject.alias("reject"))

    stacked = (
        part(orders, F.col("total_amount"), none, zero, zero)
        .unionByName(part(silver, none, F.col("net_amount"), one, zero))
        .unionByName(part(rejected, none, none, zero, one))
    )
    totals = stacked.groupBy("order_id").agg(
        F.max("header").alias("header_total"),
        money(F.coalesce(F.sum("amount"), F.lit(0))).alias("line_total"),
        F.sum("line").alias("lines"),
        F.sum("reject").alias("rejected_lines"),
    )
    difference = F.col("header_total") - F.col("line_total")
    status = (
        F.when(F.col("header_total").isNull(), "NO_HEADER")
        .when(F.abs(difference) <= F.lit(tolerance), "MATCHED")
        .when(F.col("rejected_lines") > 0, "REJECTED_LINES")
        .when(F.col("lines") == 0, "NO_LINES")
        .otherwise("MISMATCH")
    )
    return totals.select(
        "order_id", "header_total", "line_total", money(difference).alias("difference"), "lines",
        "rejected_lines", status.alias("status"),
    )
