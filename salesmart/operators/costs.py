"""Product costs over time, and profit restated at the cost of the sale date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import money, pct
from salesmart.functions.parsing import exact_date, exact_decimal
from salesmart.operators.dedup import keep_latest
from salesmart.operators.joins import asof_join_fallback


def cost_periods(bronze_products: DataFrame) -> DataFrame:
    """The periods [`valid_from`, `valid_to`) during which each product had one cost.

    A row changes the cost at its `updated_date`, else its `effective_date`; rows without a date or a
    cost are ignored. Of several rows for one day, the one landed last counts. Days with the same cost
    as the day before them open no period, however late they landed. `previous_cost` and `change_pct`
    compare a period with the one before it. Windows run per product over its few change dates.
    """
    typed = bronze_products.select(
        "product_id",
        exact_decimal("cost").alias("cost"),
        F.coalesce(exact_date("updated_date"), exact_date("effective_date")).alias("valid_from"),
        "_ingestion_timestamp",
        "_record_hash",
    ).where(F.col("cost").isNotNull() & F.col("valid_from").isNotNull())
    daily = keep_latest(typed, ["product_id", "valid_from"], ["_ingestion_timestamp", "_record_hash"])
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    opening = daily.withColumn("previous_cost", F.lag("cost").over(in_order)).where(
        F.col("previous_cost").isNull() | (F.col("cost") != F.col("previous_cost"))
    )
    return opening.select(
        "product_id",
        "cost",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        "previous_cost",
        pct(F.col("cost") - F.col("previous_cost"), "previous_cost").alias("change_pct"),
    )


def profit_at_dated_cost(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Per month: revenue, the profit booked, and the profit at the cost of each sale date.

    `fact` holds fact rows with their `product_id`. A sale before a product's first period takes that
    period's cost. Rows without a booked profit or a dated cost are counted in `uncosted_lines` and left
    out of both profits.
    """
    dated = asof_join_fallback(
        fact.select("product_id", "transaction_date", "quantity", "net_sales", "profit_amount"),
        periods, "product_id", "transaction_date", ["cost"], start="valid_from", end="valid_to",
    )
    profit = money(F.col("net_sales") - F.col("quantity").try_cast("decimal(24,6)") * F.col("cost"))
    costed = F.col("profit_amount").isNotNull() & F.col("dated").isNotNull()
    months = (
        dated.withColumn("dated", profit)
        .groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month"))
        .agg(
            money(F.sum("net_sales")).alias("revenue"),
            money(F.coalesce(F.sum(F.when(costed, F.col("profit_amount"))), F.lit(0))).alias("booked_profit"),
            money(F.coalesce(F.sum(F.when(costed, F.col("dated"))), F.lit(0))).alias("dated_profit"),
            F.count_if(~costed).alias("uncosted_lines"),
        )
    )
    return months.select(
        "year_month", "revenue", "booked_profit", "dated_profit",
        money(F.col("dated_profit") - F.col("booked_profit")).alias("profit_change"),
        "uncosted_lines",
    )
