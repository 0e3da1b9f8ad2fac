"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_affinity(fact: DataFrame) -> DataFrame:
    """Every pair of products found in one order: orders with both, with each, and the lift.

    `lift` is how many times more often the two meet than if orders chose products independently. A
    product counts once per order. Pairs come from an equality join of the distinct order and product
    pairs with themselves, so a large order can be split between tasks, and no order is gathered whole.
    """
    bought = fact.select("order_id", "product_key").distinct()
    a = bought.select("order_id", F.col("product_key").alias("product_key_a"))
    b = bought.select("order_id", F.col("product_key").alias("product_key_b"))
    pairs = (
        a.join(b, "order_id")
        .where("product_key_a < product_key_b")
        .groupBy("product_key_a", "product_key_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    each = bought.groupBy("product_key").agg(F.count("order_id").alias("orders"))
    orders = fact.agg(F.count_distinct("order_id").alias("_n"))
    lift = F.col("orders_together").cast("double") * F.col("_n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(each.toDF("product_key_a", "orders_a"), "product_key_a")
        .join(each.toDF("product_key_b", "orders_b"), "product_key_b")
        .crossJoin(orders)
        .select("product_key_a", "product_key_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
