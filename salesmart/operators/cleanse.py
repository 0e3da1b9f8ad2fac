"""Silver cleansing of master data, rates, order headers and order lines.

Each function takes a Bronze frame (payload text plus lineage) and returns typed,
normalised rows. Master data keeps one current row per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.defaults import STATUS_SYNONYMS
from salesmart.functions.parsing import exact_date, exact_decimal, exact_double
from salesmart.functions.text import normalise_code, normalise_status, title_words
from salesmart.operators.dedup import keep_latest, reduce_repeated

CUSTOMER_COLUMNS = (
    "customer_id", "customer_name", "customer_type", "customer_segment", "country", "state",
    "city", "region", "industry", "sales_rep_id", "customer_status", "created_date",
    "updated_date",
)
PRODUCT_COLUMNS = (
    "product_id", "product_name", "product_category", "product_subcategory", "brand",
    "unit_price", "cost", "product_status", "effective_date", "updated_date",
)
ORDER_COLUMNS = (
    "order_id", "customer_id", "order_date", "order_status", "total_amount", "currency",
    "region_id", "sales_rep_id", "source_system", "total_amount_usd",
)
RATE_COLUMNS = ("currency_code", "currency_name", "exchange_rate_to_usd", "effective_date")

# Digits with an optional fraction and no sign: an exchange rate.
_UNSIGNED_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def clean_customers(bronze: DataFrame, per: str | None = None) -> DataFrame:
    """One typed row per customer id, the most recently updated one.

    Names and places are trimmed; type and segment are trimmed and title-cased
    word by word; status is trimmed and upper-cased; dates must be exact
    yyyy-MM-dd. Ids compare exactly. The kept row has the greatest
    `updated_date` (NULLs last), then the latest landing, then the greatest hash.
    With `per`, a lineage column, one row is kept per id and value of that column, which is returned
    too: the form a change feed is replayed in.
    """
    typed = bronze.select(
        *([F.col(per).alias("_per")] if per else []),
        "customer_id",
        F.trim("customer_name").alias("customer_name"),
        title_words("customer_type").alias("customer_type"),
        title_words("customer_segment").alias("customer_segment"),
        F.trim("country").alias("country"),
        F.trim("state").alias("state"),
        F.trim("city").alias("city"),
        "region",
        "industry",
        "sales_rep_id",
        F.upper(F.trim("customer_status")).alias("customer_status"),
        exact_date("created_date").alias("created_date"),
        exact_date("updated_date").alias("updated_date"),
        "_ingestion_timestamp",
        "_record_hash",
    )
    return _latest(typed, "customer_id", CUSTOMER_COLUMNS, per)


def _latest(typed: DataFrame, key: str, columns: Sequence[str], per: str | None) -> DataFrame:
    order = ["updated_date", "_ingestion_timestamp", "_record_hash"]
    if per:
        return keep_latest(typed, [key, "_per"], order).select(*columns, F.col("_per").alias(per))
    return keep_latest(typed, key, order).select(*columns)


def clean_products(bronze: DataFrame, per: str | None = None) -> DataFrame:
    """One typed row per product id, the most recently updated one.

    Text attributes are trimmed with their case kept; status is trimmed and
    upper-cased; price and cost are plain signed numbers or NULL (a NULL price
    keeps the row); dates must be exact yyyy-MM-dd. `per` is as for customers.
    """
    typed = bronze.select(
        *([F.col(per).alias("_per")] if per else []),
        "product_id",
        F.trim("product_name").alias("product_name"),
        F.trim("product_category").alias("product_category"),
        F.trim("product_subcategory").alias("product_subcategory"),
        F.trim("brand").alias("brand"),
        exact_decimal("unit_price").alias("unit_price"),
        exact_decimal("cost").alias("cost"),
        F.upper(F.trim("product_status")).alias("product_status"),
        exact_date("effective_date").alias("effective_date"),
        exact_date("updated_date").alias("updated_date"),
        "_ingestion_timestamp",
        "_record_hash",
    )
    return _latest(typed, "product_id", PRODUCT_COLUMNS, per)


def clean_exchange_rates(bronze: DataFrame) -> DataFrame:
    """One positive rate to USD per currency code and effective date.

    Codes are trimmed and upper-cased; rates must be unsigned numbers above 0;
    dates exact. Among rows for the same code and date the one landed last
    wins, then the larger rate. Codes outside the transaction currencies stay.
    """
    typed = bronze.select(
        normalise_code("currency_code").alias("currency_code"),
        "currency_name",
        F.when(
            F.col("exchange_rate_to_usd").rlike(_UNSIGNED_NUMBER),
            F.col("exchange_rate_to_usd").try_cast("decimal(18,6)"),
        ).alias("exchange_rate_to_usd"),
        exact_date("effective_date").alias("effective_date"),
        "_ingestion_timestamp",
    ).where(
        F.col("exchange_rate_to_usd").isNotNull()
        & (F.col("exchange_rate_to_usd") > 0)
        & F.col("effective_date").isNotNull()
    )
    latest = keep_latest(
        typed, ["currency_code", "effective_date"], ["_ingestion_timestamp", "exchange_rate_to_usd"]
    )
    return latest.select(*RATE_COLUMNS)


def type_transactions(bronze: DataFrame) -> DataFrame:
    """Order lines typed and normalised, with lineage, ready for validation.

    Dates must be exact yyyy-MM-dd; quantity and money must be plain signed
    numbers, else NULL. Status is trimmed, inner spaces collapsed, upper-cased
    and 'SHIPPED' read as 'COMPLETED'; currency trimmed and upper-cased. The
    raw payload is kept in `_raw` so a rejected line can be quarantined as
    received.
    """
    payload = [
        "transaction_id", "order_id", "transaction_date", "customer_id", "product_id",
        "quantity", "unit_price", "discount", "tax", "gross_amount", "net_amount", "currency",
        "region_id", "sales_rep_id", "transaction_status", "source_system",
    ]
    return bronze.select(
        "transaction_id",
        "order_id",
        exact_date("transaction_date").alias("transaction_date"),
        "customer_id",
        "product_id",
        exact_double("quantity").alias("quantity"),
        exact_decimal("unit_price").alias("unit_price"),
        exact_decimal("discount").alias("discount"),
        exact_decimal("tax").alias("tax"),
        exact_decimal("gross_amount").alias("gross_amount"),
        exact_decimal("net_amount").alias("net_amount"),
        normalise_code("currency").alias("currency"),
        "region_id",
        "sales_rep_id",
        normalise_status("transaction_status", STATUS_SYNONYMS).alias("transaction_status"),
        "source_system",
        "_source_file",
        "_ingestion_timestamp",
        "_record_hash",
        F.struct(*[F.col(c) for c in payload]).alias("_raw"),
    )


def clean_orders(bronze: DataFrame, rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed order headers with a USD total, one per order id, and the dropped headers.

    Headers with a missing or negative total are dropped (and returned second,
    so the caller can report them). The USD total uses the currency's rate in
    force on the order date, 1 when there is none. Among copies of an order the
    one landed last wins, then the greatest file, then the greatest hash, so a
    re-sent header replaces the earlier one.
    """
    from salesmart.operators.fx import convert_currency

    typed = bronze.select(
        "order_id",
        "customer_id",
        exact_date("order_date").alias("order_date"),
        normalise_code("order_status").alias("order_status"),
        exact_decimal("total_amount").alias("total_amount"),
        normalise_code("currency").alias("currency"),
        "region_id",
        "sales_rep_id",
        "source_system",
        "_ingestion_timestamp",
        "_source_file",
        "_record_hash",
    )
    keep = F.col("total_amount").isNotNull() & (F.col("total_amount") >= 0)
    dropped = typed.where(~keep)
    usd = convert_currency(
        typed.where(keep), rates, date_col="order_date", amounts={"total_amount": "total_amount_usd"}
    )
    order = ["_ingestion_timestamp", "_source_file", "_record_hash"]
    latest = reduce_repeated(usd, "order_id", lambda rows: keep_latest(rows, "order_id", order))
    return latest.select(*ORDER_COLUMNS), dropped


__all__ = [
    "clean_customers",
    "clean_products",
    "clean_exchange_rates",
    "type_transactions",
    "clean_orders",
]
