"""The sales fact: one row per clean order line, matched to its dimensions.

Lines are matched point-in-time: the customer version valid on the sale date
(a sale on a change date takes the new version) and the product cost valid on
that date, falling back to the product's earliest cost. Lines that cannot be
matched are reported with the first failing check rather than dropped
silently.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import money
from salesmart.operators.dims import date_key
from salesmart.operators.joins import BROADCAST_MAX_IDS, BROADCAST_MAX_ROWS, broadcast_if_small, valid_on

FACT_COLUMNS = (
    "sales_key", "transaction_id", "order_id", "date_key", "customer_key", "product_key",
    "region_key", "sales_rep_key", "quantity", "gross_amount_usd", "discount_usd", "tax_usd",
    "net_sales", "cost_amount", "profit_amount", "currency", "fx_rate", "transaction_status",
    "transaction_date", "created_timestamp", "updated_timestamp",
)


def product_costs(dim_product: DataFrame) -> DataFrame:
    """One row per product id: its key, earliest cost and all versions' intervals and costs.

    Product versions per id are few, so the intervals travel as an array and a
    line picks its cost with a higher-order `filter`: one equi-join per line, no
    fan-out over versions and no second join for the fallback.
    """
    version = F.struct(
        F.col("effective_start_date").alias("start"),
        F.col("effective_end_date").alias("end"),
        F.col("cost").alias("cost"),
    )
    return dim_product.groupBy("product_id").agg(
        F.first("product_key").alias("_product_key"),
        F.min_by("cost", F.struct("effective_start_date", "effective_end_date")).alias("_first_cost"),
        F.collect_list(version).alias("_versions"),
    )


def fact_candidates(
    silver: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_region: DataFrame,
    dim_sales_rep: DataFrame,
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Silver lines with every dimension lookup done and a `_reason` when unmatched.

    `dim_date`, `dim_region` and `dim_sales_rep` are bounded reference tables
    and are expected to arrive already marked for broadcast when small. The
    customer lookup is an equi-join on the id with the validity range as a
    residual condition; at most one version matches.
    """
    lines = silver.withColumn("date_key", date_key("transaction_date"))
    dates = dim_date.select(F.col("date_key").alias("_dk"))
    lines = lines.join(dates, lines["date_key"] == dates["_dk"], "left")

    cust = broadcast_if_small(dim_customer.select(
        F.col("customer_id").alias("_cid"),
        "customer_key",
        F.col("effective_start_date").alias("_cs"),
        F.col("effective_end_date").alias("_ce"),
    ), BROADCAST_MAX_IDS)
    lines = lines.join(
        cust,
        (lines["customer_id"] == cust["_cid"])
        & valid_on(lines["transaction_date"], cust["_cs"], cust["_ce"]),
        "left",
    )

    costs = broadcast_if_small(product_costs(dim_product))
    lines = lines.join(costs, lines["product_id"] == costs["product_id"], "left").drop(
        costs["product_id"]
    )
    d = F.col("transaction_date")
    valid = F.filter("_versions", lambda v: (v["start"] <= d) & (v["end"].isNull() | (d < v["end"])))
    valid_cost = F.get(valid, 0)["cost"]
    lines = lines.withColumn("_cost", F.coalesce(valid_cost, F.col("_first_cost")))

    regions = dim_region.select(F.col("region_id").alias("_rid"), "region_key")
    lines = lines.join(regions, lines["region_id"] == regions["_rid"], "left")
    reps = dim_sales_rep.select(F.col("sales_rep_id").alias("_sid"), "sales_rep_key")
    lines = lines.join(reps, lines["sales_rep_id"] == reps["_sid"], "left")

    reason = (
        F.when(F.col("_dk").isNull(), F.lit("DATE"))
        .when(F.col("_cid").isNull(), F.lit("CUSTOMER"))
        .when(F.col("_rid").isNull(), F.lit("REGION"))
        .when(F.col("_sid").isNull(), F.lit("REP"))
    )
    qty_cost = F.col("quantity").try_cast("decimal(24,6)") * F.col("_cost")
    stamp = F.lit(run_time).cast("timestamp") if run_time else F.current_timestamp()
    return lines.select(
        F.col("transaction_id").alias("sales_key"),
        "transaction_id",
        "order_id",
        "date_key",
        "customer_key",
        F.col("_product_key").alias("product_key"),
        "region_key",
        "sales_rep_key",
        "quantity",
        "gross_amount_usd",
        "discount_usd",
        "tax_usd",
        F.col("net_sales_usd").alias("net_sales"),
        money(qty_cost).alias("cost_amount"),
        money(F.col("net_sales_usd") - qty_cost).alias("profit_amount"),
        "currency",
        "fx_rate",
        "transaction_status",
        "transaction_date",
        stamp.alias("created_timestamp"),
        stamp.alias("updated_timestamp"),
        "customer_id",
        "product_id",
        "region_id",
        "sales_rep_id",
        "net_amount",
        reason.alias("_reason"),
    )


def fact_sales(candidates: DataFrame) -> DataFrame:
    """Matched lines in fact layout."""
    return candidates.where(F.col("_reason").isNull()).select(*FACT_COLUMNS)


def fact_unmatched(candidates: DataFrame) -> DataFrame:
    """Lines the fact leaves out, with the first failing check."""
    return candidates.where(F.col("_reason").isNotNull()).select(
        "transaction_id", "transaction_date", "customer_id", "region_id", "sales_rep_id",
        F.col("_reason").alias("reason"),
    )


ENRICHED_COLUMNS = (
    "sales_key", "order_id", "date_key", "customer_key", "product_key", "region_key", "quantity",
    "gross_amount_usd", "net_sales", "profit_amount", "transaction_status", "transaction_date",
    "calendar_date", "year", "month", "year_month", "region_name", "product_name",
    "product_category", "product_subcategory", "customer_name", "customer_segment",
    "customer_type", "country", "customer_status",
)


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))


def enrich_sales(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_region: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    columns: tuple[str, ...] = ENRICHED_COLUMNS,
) -> DataFrame:
    """Fact rows with calendar, region and CURRENT product and customer attributes.

    Only `columns` are kept. Without the customers' names, more customers can be broadcast in place of moving every line.
    """
    cal = dim_date.select("date_key", "calendar_date", "year", "month", "year_month")
    reg = dim_region.select("region_key", "region_name")
    prod = current_versions(dim_product).select(
        "product_key", "product_name", "product_category", "product_subcategory"
    )
    cust = current_versions(dim_customer).select(
        "customer_key", "customer_name", "customer_segment", "customer_type", "country",
        "customer_status",
    )
    named = "customer_name" in columns
    cust = broadcast_if_small(cust if named else cust.drop("customer_name"), BROADCAST_MAX_ROWS if named else BROADCAST_MAX_IDS)
    out = (
        fact.join(cal, "date_key")
        .join(reg, "region_key", "left")
        .join(broadcast_if_small(prod), "product_key")
        .join(cust, "customer_key")
    )
    return out.select(*columns)
