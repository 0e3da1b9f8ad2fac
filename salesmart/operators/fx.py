"""Currency conversion at the rate in force on a date.

Rates are a small, bounded table (a few rows per currency per year), so they
are turned into validity intervals and broadcast after a check of their number: each line finds its rate by
an equi-join on the currency with a range condition, with no shuffle of the
lines and at most one match per line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import money
from salesmart.operators.joins import broadcast_if_small


def rate_intervals(rates: DataFrame) -> DataFrame:
    """Each rate valid from its effective date until the currency's next one."""
    w = Window.partitionBy("currency_code").orderBy("effective_date")
    return rates.select(
        F.col("currency_code").alias("_fx_code"),
        F.col("exchange_rate_to_usd").alias("_fx_rate"),
        F.col("effective_date").alias("_fx_from"),
        F.lead("effective_date").over(w).alias("_fx_until"),
    )


def changed_rate_periods(old: DataFrame, new: DataFrame) -> DataFrame:
    """`currency_code`, `starts` and `ends` (null: open) of the periods in which two rate tables differ.

    Before a currency's first rate both count as 1. The tables hold a few rates per currency and year.
    """
    def dated(rates: DataFrame, name: str) -> DataFrame:
        return rates.select("currency_code", F.col("effective_date").alias("starts"), F.col("exchange_rate_to_usd").alias(name))

    both = dated(old, "_old").unionByName(dated(new, "_new"), allowMissingColumns=True)
    days = both.groupBy("currency_code", "starts").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    w = Window.partitionBy("currency_code").orderBy("starts")

    def in_force(name: str):
        return F.coalesce(F.last(name, ignorenulls=True).over(w), F.lit(1))

    periods = days.select("currency_code", "starts", F.lead("starts").over(w).alias("ends"), (in_force("_old") != in_force("_new")).alias("_differ"))
    return periods.where("_differ").drop("_differ")


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    date_col: str,
    amounts: Mapping[str, str],
    currency_col: str = "currency",
    rate_col: str = "fx_rate",
) -> DataFrame:
    """Add the rate in force on `date_col` and USD amounts rounded half-up to cents.

    The rate is the currency's latest one effective on or before the date, or 1
    when there is none. `amounts` maps each source column to its USD column.
    """
    iv = broadcast_if_small(rate_intervals(rates))
    d = F.col(date_col)
    cond = (
        (F.col(currency_col) == F.col("_fx_code"))
        & (F.col("_fx_from") <= d)
        & (F.col("_fx_until").isNull() | (d < F.col("_fx_until")))
    )
    joined = df.join(iv, cond, "left")
    rate = F.coalesce(F.col("_fx_rate"), F.lit(1).cast("decimal(18,6)")).cast("decimal(18,6)")
    out = joined.withColumn(rate_col, rate)
    out = out.withColumns({usd: money(F.col(src) * F.col(rate_col)) for src, usd in amounts.items()})
    return out.drop("_fx_code", "_fx_rate", "_fx_from", "_fx_until")
