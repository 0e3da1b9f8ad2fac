"""Why revenue changed from one month to the next: volume, price, exchange rates, and products won or lost."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import half_up, money

_GROUP = ("product_key", "currency")


def _with_month_before(lines: DataFrame) -> DataFrame:
    """Each product and currency by month: its totals there, and those of the month before.

    A month's totals are also sent to the month after it, so both meet in one grouping, without a join.
    """
    monthly = lines.groupBy(*_GROUP, F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum("quantity").alias("units"), F.sum("net_amount").alias("local"), F.sum("net_sales").alias("usd"))
    totals = F.struct("units", "local", "usd")
    none = F.when(F.lit(False), totals)
    sides = F.array(
        F.struct(F.col("month"), totals.alias("now"), none.alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("now"), totals.alias("before")))
    both = monthly.select(*_GROUP, F.explode(sides).alias("side")).select(*_GROUP, "side.*")
    return both.groupBy(*_GROUP, "month").agg(F.max("now").alias("now"), F.max("before").alias("before"))


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """One row per month with sales: the revenue before, five effects that add up to the change, the revenue.

    `lines` are fact rows with `net_amount`, in the line's own currency. A product in one currency goes on
    if its units and revenue are known and above 0 in both months. Its change is then split in turn: units at the old
    revenue per unit (volume), the own-currency price (price), the rate to USD (currency). All else was gained or lost.
    """
    groups = _with_month_before(lines)
    units, local, usd = (F.col(f"now.{c}").cast("double") for c in ("units", "local", "usd"))
    units0, local0, usd0 = (F.col(f"before.{c}").cast("double") for c in ("units", "local", "usd"))
    above_0 = reduce(and_, [c > 0 for c in (units, local, usd, units0, local0, usd0)])
    at_old_price, at_old_rate = units * usd0 / units0, local * usd0 / local0

    def effect(change: Column) -> Column:
        # Summed as decimals, so that the order of the rows doesn't matter.
        total = F.sum(F.when(F.col("goes_on"), change.try_cast("decimal(28,10)")))
        return half_up(F.coalesce(total, F.lit(0)), 2).cast("double")

    def total(amount: Column) -> Column:
        return money(F.coalesce(F.sum(amount), F.lit(0)))

    months = groups.withColumn("goes_on", F.coalesce(above_0, F.lit(False))).groupBy("month").agg(
        F.count("now").alias("groups"),
        total(F.col("before.usd")).alias("previous_revenue"),
        total(F.col("now.usd")).alias("revenue"),
        effect(at_old_price - usd0).alias("volume_effect"),
        effect(at_old_rate - at_old_price).alias("price_effect"),
        effect(usd - at_old_rate).alias("currency_effect"),
        total(F.when(~F.col("goes_on"), F.col("now.usd"))).alias("gained_revenue"),
        total(F.when(~F.col("goes_on"), -F.col("before.usd"))).alias("lost_revenue"))
    return months.where("groups > 0").select(
        F.date_format("month", "yyyy-MM").alias("year_month"), "previous_revenue", "revenue", "volume_effect",
        "price_effect", "currency_effect", "gained_revenue", "lost_revenue")
