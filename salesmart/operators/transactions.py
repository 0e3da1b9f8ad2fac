"""Silver order lines: valid lines, one per transaction id, in USD."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.defaults import STATUS_LABELS
from salesmart.operators.dedup import keep_earliest, reduce_repeated
from salesmart.operators.fx import convert_currency
from salesmart.operators.quality import valid_rows

SILVER_TRANSACTION_COLUMNS = (
    "transaction_id", "order_id", "transaction_date", "customer_id", "product_id", "quantity",
    "unit_price", "discount", "tax", "gross_amount", "net_amount", "currency", "region_id",
    "sales_rep_id", "transaction_status", "source_system", "fx_rate", "gross_amount_usd",
    "discount_usd", "tax_usd", "net_sales_usd", "_source_file", "_record_hash",
)

# The order that decides which copy of a transaction id is kept.
ARRIVAL_ORDER = ("_ingestion_timestamp", "_source_file", "_record_hash")

USD_AMOUNTS = {
    "gross_amount": "gross_amount_usd",
    "discount": "discount_usd",
    "tax": "tax_usd",
    "net_amount": "net_sales_usd",
}


def relabel_status(c: str = "transaction_status") -> F.Column:
    """Normalised status shown as a label: COMPLETED -> 'Completed'; others unchanged."""
    out = F.col(c)
    for raw, label in STATUS_LABELS.items():
        out = F.when(F.col(c) == raw, F.lit(label)).otherwise(out)
    return out


def silver_transactions(flagged: DataFrame, rates: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Valid lines, the earliest copy per transaction id, converted to USD.

    Validation runs before deduplication, so a valid copy beats an invalid
    earlier one while a later correction of a valid line loses. The rate is
    the one in force on the transaction date (1 when none). With
    `keep_arrival`, `_ingestion_timestamp` is kept for later upserts.
    """
    # Repeated ids are sought among all lines, so that this pass reads few columns and checks no rule.
    lines = flagged.withColumn("_valid", F.size("_errors") == 0).drop("_errors", "_raw", "_raw_json")
    kept = reduce_repeated(lines, "transaction_id", lambda copies: _earliest(copies.where("_valid"))).where("_valid")
    labelled = kept.withColumn("transaction_status", relabel_status())
    usd = convert_currency(labelled, rates, date_col="transaction_date", amounts=USD_AMOUNTS)
    cols = list(SILVER_TRANSACTION_COLUMNS) + (["_ingestion_timestamp"] if keep_arrival else [])
    return usd.select(*cols)


def _earliest(lines: DataFrame) -> DataFrame:
    return keep_earliest(lines, "transaction_id", list(ARRIVAL_ORDER))


def superseded_rows(flagged: DataFrame) -> DataFrame:
    """Valid lines not kept because an earlier copy of their transaction id won.

    They follow from the flagged lines alone, so that a line lost from Silver isn't taken for one.
    """
    valid = valid_rows(flagged)
    kept = reduce_repeated(valid.select("transaction_id", *ARRIVAL_ORDER), "transaction_id", _earliest).select("_record_hash")
    return valid.join(kept, "_record_hash", "left_anti")
