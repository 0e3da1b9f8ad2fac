"""Which customers will buy again soon, learned from what customers like them did before."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize

# Spans before a date, in days, over which purchase days are counted.
SPANS = (30, 90, 180, 365)
FEATURES = ("recency", "frequency", "tenure", "rate", "overdue", *[f"last_{days}" for days in SPANS])


def purchase_days(fact: DataFrame, before: _dt.date) -> DataFrame:
    """Each customer's purchase days before a date, once each, all days of a customer in one partition.

    With many customers few of their days would meet before a shuffle, and a history takes far more room than
    a day. So the days are moved, and histories are then made where they lie.
    """
    days = fact.where(F.col("transaction_date") < F.lit(before)).select("customer_key", "transaction_date")
    return days.repartition("customer_key").distinct()


def _histories(days: DataFrame, dates: list[_dt.date], horizon_days: int) -> DataFrame:
    """Each customer's purchases before each date, and whether one followed within the horizon.

    `days` holds a customer's purchase days. All dates are answered in one grouping.
    """
    day = F.col("transaction_date")

    def history(date: _dt.date) -> Column:
        ago = F.date_diff(F.lit(date), day)
        past = ago > 0
        return F.struct(
            F.lit(date).alias("date"),
            F.max(F.when(past, day)).alias("last_purchase_date"),
            F.min(F.when(past, day)).alias("first_purchase_date"),
            F.count_if(past).alias("purchases"),
            *[F.count_if(past & (ago <= span)).alias(f"days_{span}") for span in SPANS],
            F.max(((ago <= 0) & (ago > -horizon_days)).cast("double")).alias("bought"),
        )

    rows = days.groupBy("customer_key").agg(F.array(*[history(d) for d in dates]).alias("history"))
    return rows.select("customer_key", F.inline("history")).where(F.col("last_purchase_date").isNotNull())


def _with_features(histories: DataFrame, horizon_days: int) -> DataFrame:
    """`features`: how recent, frequent and regular a customer's purchases are."""
    recency = F.date_diff("date", "last_purchase_date")
    tenure = F.date_diff("date", "first_purchase_date")
    rate = F.col("purchases") / F.greatest(tenure, F.lit(horizon_days))
    columns = {
        "recency": F.log1p(recency), "frequency": F.log1p("purchases"), "tenure": F.log1p(tenure),
        # The chance of a purchase if they came at random, at the customer's own rate.
        "rate": 1 - F.exp(-rate * horizon_days), "overdue": F.log1p(rate * recency),
    } | {f"last_{span}": F.log1p(f"days_{span}") for span in SPANS}
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(histories.withColumns(columns))


def repurchase_scores(
    fact: DataFrame, score_date: _dt.date, horizon_days: int = 90, periods: int = 4
) -> DataFrame:
    """Per customer with a purchase before `score_date`: the last one, and the chance of another.

    The chance is for the `horizon_days` from `score_date` on. It is learned from the `periods` spans of that
    length that end by `score_date`; later rows play no part. If in all of them every customer bought, or none
    did, or there were no customers yet, all get the share that bought, with one buyer and one other added.
    """
    days = purchase_days(fact, score_date)
    dates = [score_date - _dt.timedelta(days=horizon_days * n) for n in range(periods + 1)]
    rows = materialize(_with_features(_histories(days, dates, horizon_days), horizon_days))
    known, now = rows.where(F.col("date") < F.lit(score_date)), rows.where(F.col("date") == F.lit(score_date))
    seen = known.agg(F.count("*").alias("customers"), F.coalesce(F.sum("bought"), F.lit(0.0)).alias("buyers")).first()
    if 0 < seen["buyers"] < seen["customers"]:
        model = LogisticRegression(labelCol="bought", regParam=1e-4).fit(known)
        # Written out as columns: the fitted model holds the session, which can't be sent to tasks once rows were observed.
        weighted = [F.lit(float(weight)) * F.col(name) for name, weight in zip(FEATURES, model.coefficients)]
        chance = 1 / (1 + F.exp(-sum(weighted, F.lit(float(model.intercept)))))
    else:
        chance = F.lit((seen["buyers"] + 1) / (seen["customers"] + 2))
    return now.select("customer_key", "last_purchase_date", chance.alias("purchase_probability"))
