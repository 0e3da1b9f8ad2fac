"""Scores find customers who are due, use no later rows, and are defined without anything to learn from."""

from __future__ import annotations

import datetime as _dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from salesmart.operators.repurchase import _histories, purchase_days, repurchase_scores

DATE = _dt.date(2025, 7, 1)


def _fact(spark, rows):
    return spark.createDataFrame(rows, "customer_key long, transaction_date date")


def test_finds_who_buys_again(spark):
    rng, rows = random.Random(3), []
    for customer in range(400):
        gap = rng.choice([10, 20, 200, 400])  # days between purchases, made up for the test
        day = _dt.date(2023, 6, 1) + _dt.timedelta(days=rng.randrange(gap))
        while day < DATE + _dt.timedelta(days=90):
            rows += [(customer, day)] * rng.randint(1, 3)
            day += _dt.timedelta(days=rng.randint(gap // 2, gap * 3 // 2))
    fact = _fact(spark, rows)
    got = {r["customer_key"]: r for r in repurchase_scores(fact, DATE).collect()}
    past = {c: max(d for k, d in rows if k == c and d < DATE) for c in {k for k, d in rows if d < DATE}}
    assert {c: r["last_purchase_date"] for c, r in got.items()} == past

    buyers = {c for c, d in rows if d >= DATE}
    chances = {c: r["purchase_probability"] for c, r in got.items()}
    share = sum(c in buyers for c in got) / len(got)
    pairs = [(b, o) for b in got if b in buyers for o in got if o not in buyers]

    def ranked(value):
        return sum((value[b] > value[o]) + (value[b] == value[o]) / 2 for b, o in pairs) / len(pairs)

    assert ranked(chances) > ranked(past) + 0.03
    assert sum((p - (c in buyers)) ** 2 for c, p in chances.items()) / len(got) < share * (1 - share)

    earlier = {r["customer_key"]: r["purchase_probability"] for r in repurchase_scores(fact.where(fact["transaction_date"] < DATE), DATE).collect()}
    assert all(abs(earlier[c] - p) < 1e-6 for c, p in chances.items())


def test_nothing_to_learn_from(spark):
    assert repurchase_scores(_fact(spark, []), DATE).collect() == []
    new = repurchase_scores(_fact(spark, [(1, _dt.date(2025, 6, 30)), (2, DATE)]), DATE).collect()
    assert [tuple(r) for r in new] == [(1, _dt.date(2025, 6, 30), 0.5)]


def test_scores_after_a_load_counted_its_rows(spark):
    """Loads count the rows they write by observing them; scores still come from the same session."""
    rows = Observation()
    spark.range(3).observe(rows, F.count("*").alias("rows")).collect()
    assert rows.get["rows"] == 3
    days = [(c, DATE - _dt.timedelta(days=d)) for c in range(20) for d in range(c + 1, 700, 9 * c + 20)]  # made up for the test
    got = repurchase_scores(_fact(spark, days), DATE).collect()
    assert len(got) == 20 and all(0 < r["purchase_probability"] < 1 for r in got)


def test_histories_are_not_moved(spark):
    """Days are shuffled once, by customer; the far larger histories are made in place."""
    days = purchase_days(_fact(spark, [(1, _dt.date(2025, 6, 30)), (1, _dt.date(2025, 6, 30)), (2, DATE)]), DATE)
    assert [tuple(r) for r in days.collect()] == [(1, _dt.date(2025, 6, 30))]
    plan = _histories(days, [DATE], 90)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
