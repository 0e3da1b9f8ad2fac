"""Gold dimensions: calendar, region, sales rep, customer and product."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.defaults import AS_OF, CALENDAR_END, CALENDAR_START, FISCAL_START_MONTH
from salesmart.functions.parsing import exact_date, trailing_digits_key
from salesmart.operators.dedup import keep_latest
from salesmart.operators.scd2 import default_start, scd2_apply, scd2_apply_sequence, scd2_initial

CUSTOMER_TRACKED = (
    "customer_name", "customer_type", "customer_segment", "country", "state", "city", "region",
    "industry", "sales_rep_id", "customer_status",
)
PRODUCT_TRACKED = (
    "product_name", "product_category", "product_subcategory", "brand", "unit_price", "cost",
    "product_status",
)


def date_key(c: str | F.Column) -> F.Column:
    """yyyyMMdd integer key of a date."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def dim_date(
    spark: SparkSession,
    start: _dt.date = CALENDAR_START,
    end: _dt.date = CALENDAR_END,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """One row per calendar day from `start` to `end`, with ISO and fiscal parts.

    The fiscal year is named for the calendar year it starts in: with an April
    start, 2024-03-31 is fiscal 2023 month 12 and 2024-04-01 fiscal 2024 month 1.
    `day_of_week` is ISO (Monday 1) and `week` the ISO week number.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("calendar_date"))
    fiscal = F.add_months(F.col("calendar_date"), -(fiscal_start_month - 1))
    return base.select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        F.dayofmonth("calendar_date").alias("day"),
        F.date_format("calendar_date", "EEEE").alias("day_name"),
        (F.weekday("calendar_date") + 1).alias("day_of_week"),
        F.weekofyear("calendar_date").alias("week"),
        F.month("calendar_date").alias("month"),
        F.date_format("calendar_date", "MMMM").alias("month_name"),
        F.quarter("calendar_date").alias("quarter"),
        F.year("calendar_date").alias("year"),
        F.date_format("calendar_date", "yyyy-MM").alias("year_month"),
        (F.weekday("calendar_date") >= 5).alias("is_weekend"),
        F.month(fiscal).alias("fiscal_month"),
        F.quarter(fiscal).alias("fiscal_quarter"),
        F.year(fiscal).alias("fiscal_year"),
    )


def dim_region(bronze_regions: DataFrame) -> DataFrame:
    """One row per region id, attributes as received; the last landed copy wins."""
    latest = keep_latest(bronze_regions, "region_id", ["_ingestion_timestamp", "_record_hash"])
    return latest.select(
        trailing_digits_key("region_id").alias("region_key"),
        "region_id", "region_name", "country", "state", "territory",
    )


def dim_sales_rep(bronze_reps: DataFrame) -> DataFrame:
    """One row per rep id: latest hire date, then latest landing, then greatest hash."""
    typed = bronze_reps.withColumn("hire_date", exact_date("hire_date"))
    latest = keep_latest(typed, "sales_rep_id", ["hire_date", "_ingestion_timestamp", "_record_hash"])
    return latest.select(
        trailing_digits_key("sales_rep_id").alias("sales_rep_key"),
        "sales_rep_id", "sales_rep_name", "region_id", "sales_rep_email", "hire_date", "status",
    )


def with_customer_key(silver_customers: DataFrame) -> DataFrame:
    return silver_customers.select(
        trailing_digits_key("customer_id").alias("customer_key"), *silver_customers.columns
    )


def dim_customer_initial(silver_customers: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """First load: each cleansed customer is one open, current version.

    The version starts at `created_date`, else `updated_date`, else `as_of`.
    """
    start = default_start("created_date", "updated_date", as_of=as_of)
    return scd2_initial(with_customer_key(silver_customers), "customer_key", start)


def dim_customer_apply(dim: DataFrame, silver_changes: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Apply cleansed customer changes to the Type-2 customer dimension.

    New keys start at created, else updated, else `as_of`; a change to a
    tracked attribute takes effect at its `updated_date` (else `as_of`), never
    before the current version's start.
    """
    return scd2_apply(
        dim,
        with_customer_key(silver_changes),
        "customer_key",
        CUSTOMER_TRACKED,
        new_start=default_start("created_date", "updated_date", as_of=as_of),
        change_date=F.coalesce(F.col("updated_date"), F.lit(as_of)),
    )


def dim_customer_replay(
    dim: DataFrame, changes_by_group: DataFrame, order_col: str, as_of: _dt.date = AS_OF
) -> DataFrame:
    """Apply groups of cleansed changes (one row per key per group) in `order_col` order."""
    return scd2_apply_sequence(
        dim,
        with_customer_key(changes_by_group).withColumn(order_col, F.col(order_col)),
        "customer_key",
        CUSTOMER_TRACKED,
        order_col,
        new_start=default_start("created_date", "updated_date", as_of=as_of),
        change_date=F.coalesce(F.col("updated_date"), F.lit(as_of)),
    )


def dim_product(silver_products: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """First load of the Type-2 product dimension, keyed by the id's digits."""
    keyed = silver_products.select(
        trailing_digits_key("product_id").alias("product_key"), *silver_products.columns
    )
    start = default_start("effective_date", "updated_date", as_of=as_of)
    return scd2_initial(keyed, "product_key", start)


def dim_product_apply(dim: DataFrame, silver_changes: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Apply a later product load with the customer dimension's rules; versions belong to a product id."""
    keyed = silver_changes.select(
        trailing_digits_key("product_id").alias("product_key"), *silver_changes.columns
    )
    return scd2_apply(
        dim,
        keyed,
        "product_id",
        PRODUCT_TRACKED,
        new_start=default_start("effective_date", "updated_date", as_of=as_of),
        change_date=F.coalesce(F.col("updated_date"), F.lit(as_of)),
    )
