"""Estimated distinct orders and customers stay close to exact counts, for rollups and for any other choice."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators.reach import LEVELS, reach, reach_summaries
from salesmart.plans import reports
from salesmart.plans.warehouse import warehouse_for


def _exact(rows, *by):
    return rows.groupBy(*by).agg(F.count("*").alias("n"), F.countDistinct("order_id").alias("o"), F.countDistinct("customer_key").alias("c"))


def _close(got, exact) -> None:
    assert got["lines"] == exact["n"]
    assert abs(got["approx_orders"] - exact["o"]) <= 0.05 * exact["o"] and abs(got["approx_customers"] - exact["c"]) <= 0.05 * exact["c"]


def test_rollup(spark, sf001):
    got = {(r["level"], r["year_month"], r["product_category"]): r for r in reports.order_reach_rollup(spark, sf001).collect()}
    enriched, seen = warehouse_for(spark, sf001).enriched, 0
    for level, by in LEVELS.items():
        for r in _exact(enriched, *by).collect():
            _close(got[level, r["year_month"] if "year_month" in by else None, r["product_category"] if "product_category" in by else None], r)
            seen += 1
    assert seen == len(got)


def test_any_days_and_an_order_in_two_categories(spark):
    rows = [(f"2024-01-0{d}", "2024-01", c, f"O{o}", o % 40) for o in range(300) for d in (1, 2, 3) for c in ("a", None)]
    lines = spark.createDataFrame(rows, "calendar_date string, year_month string, product_category string, order_id string, customer_key long")
    some = reach_summaries(lines).where("calendar_date <> '2024-01-02'")
    _close(reach(some).first(), _exact(lines.where("calendar_date <> '2024-01-02'")).first())
    assert {r["product_category"]: r["approx_orders"] for r in reach(some, "product_category").collect()}.keys() == {"a", None}
    assert tuple(reach(some.where(F.lit(False))).first()) == (0, 0, 0)
