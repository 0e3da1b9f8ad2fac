"""Distinct orders and customers for any days and categories, from small summaries that can be merged.

Distinct counts of a mart can't be added up: an order with lines in two categories counts in both. A sketch
of the ids can be merged, and its size is bounded however many ids it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch has 2^14 cells, 16 KB at most; its standard error is 0.8 %.
SKETCH_BITS = 14

LEVELS = {
    "month_category": ("year_month", "product_category"),
    "month": ("year_month",),
    "category": ("product_category",),
    "total": (),
}


def reach_summaries(enriched: DataFrame) -> DataFrame:
    """Per calendar date and product category: exact lines, and sketches of the orders and customers."""
    return enriched.groupBy("calendar_date", "year_month", "product_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"),
    )


def reach(summaries: DataFrame, *by: str) -> DataFrame:
    """Lines and estimated distinct orders and customers of `summaries`, whole or grouped.

    Filter the summaries first to ask for other days or categories. A NULL category is a group of its own.
    """
    return summaries.groupBy(*by).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("orders")), F.lit(0)).alias("approx_orders"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("approx_customers"),
    )


def reach_rollup(summaries: DataFrame) -> DataFrame:
    """`reach` by month and category, by each alone, and in total; a column not grouped by is NULL."""
    rows = None
    for level, by in LEVELS.items():
        part = reach(summaries, *by)
        columns = [F.col(c) if c in by else F.lit(None).cast("string").alias(c) for c in ("year_month", "product_category")]
        part = part.select(F.lit(level).alias("level"), *columns, "lines", "approx_orders", "approx_customers")
        rows = part if rows is None else rows.unionByName(part)
    return rows
