"""Data-quality rules, rejection and the summaries built on them.

A rule is an id, a bucket, a description and a boolean column that is true
when a row is INVALID. A NULL predicate passes. Rules run on typed and
normalised columns, so a value that failed to parse is NULL and caught by
the completeness rules.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.defaults import AS_OF, SOURCE_SYSTEM, VALID_CURRENCIES, VALID_STATUSES
from salesmart.functions.money import money
from salesmart.functions.parsing import exact_date, exact_decimal, exact_double
from salesmart.operators.joins import BROADCAST_MAX_IDS, broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """A quality rule: the row is invalid when `predicate` is true."""

    rule_id: str
    bucket: str
    description: str
    predicate: Callable[[], Column]


def transaction_rules(as_of: _dt.date = AS_OF) -> list[Rule]:
    """The row-level rules for order lines, DQ_001 to DQ_010, in order."""
    return [
        Rule("DQ_001", "completeness", "transaction_id is missing",
             lambda: F.col("transaction_id").isNull()),
        Rule("DQ_002", "completeness", "customer_id is missing",
             lambda: F.col("customer_id").isNull()),
        Rule("DQ_003", "completeness", "product_id is missing",
             lambda: F.col("product_id").isNull()),
        Rule("DQ_004", "completeness", "transaction_date is missing or not a yyyy-MM-dd date",
             lambda: F.col("transaction_date").isNull()),
        Rule("DQ_005", "completeness", "net_amount is missing or not a number",
             lambda: F.col("net_amount").isNull()),
        Rule("DQ_006", "validity", "quantity is negative",
             lambda: F.col("quantity") < 0),
        Rule("DQ_007", "validity", "net_amount is negative",
             lambda: F.col("net_amount") < 0),
        Rule("DQ_008", "validity", "transaction_date is after the as-of date",
             lambda: F.col("transaction_date") > F.lit(as_of)),
        Rule("DQ_009", "domain", "currency is missing or not a supported code",
             lambda: F.col("currency").isNull() | ~F.col("currency").isin(*VALID_CURRENCIES)),
        Rule("DQ_010", "domain", "transaction_status is missing or not COMPLETED/RETURNED",
             lambda: F.col("transaction_status").isNull()
             | ~F.col("transaction_status").isin(*VALID_STATUSES)),
    ]


# Referential rules, checked by joins rather than row predicates.
REFERENTIAL_RULES = (
    ("DQ_012", "referential_integrity", "customer_id is not a known customer"),
    ("DQ_011", "referential_integrity", "product_id is not a known product"),
)


def rule_catalog(spark: SparkSession, as_of: _dt.date = AS_OF) -> DataFrame:
    """All twelve rules as rows: rule_id, bucket, description."""
    rows = [(r.rule_id, r.bucket, r.description) for r in transaction_rules(as_of)]
    rows += list(REFERENTIAL_RULES)
    schema = "rule_id string, bucket string, description string"
    return spark.createDataFrame(sorted(rows), schema)


def apply_rules(df: DataFrame, rules: Sequence[Rule], errors_col: str = "_errors") -> DataFrame:
    """Add `errors_col`: the ids of the rules whose predicate is true, in rule order."""
    flags = [F.when(r.predicate(), F.lit(r.rule_id)) for r in rules]
    return df.withColumn(errors_col, F.array_compact(F.array(*flags)))


def flag_orphans(
    df: DataFrame,
    known: DataFrame,
    column: str,
    rule_id: str,
    known_column: str | None = None,
    errors_col: str = "_errors",
) -> DataFrame:
    """Append `rule_id` to the errors of rows whose `column` is not a known key.

    `known` holds the valid keys in `known_column` (default: `column`); keys
    compare exactly. A NULL key is not known, so it fails too. The rows are
    kept; only their error list grows. The known keys are deduplicated first,
    so a repeated dimension key cannot multiply rows.
    """
    kc = known_column or column
    marker = f"_known_{rule_id}"
    keys = known.select(F.col(kc).alias(marker)).where(F.col(marker).isNotNull()).distinct()
    # Master ids are far fewer than lines: broadcast them when their count is
    # within bound, so the lines are not shuffled (and a hot customer id does
    # not land in one task); beyond the bound it is a shuffled join.
    keys = broadcast_if_small(keys, BROADCAST_MAX_IDS)
    joined = df.join(keys, df[column] == keys[marker], "left")
    missing = F.col(marker).isNull()
    grown = F.when(missing, F.array_append(F.col(errors_col), F.lit(rule_id))).otherwise(
        F.col(errors_col)
    )
    return joined.withColumn(errors_col, grown).drop(marker)


def flag_transactions(
    typed: DataFrame,
    customer_ids: DataFrame,
    product_ids: DataFrame,
    as_of: _dt.date = AS_OF,
) -> DataFrame:
    """Typed order lines with `_errors`: DQ_001..DQ_010, then DQ_012, then DQ_011."""
    flagged = apply_rules(typed, transaction_rules(as_of))
    flagged = flag_orphans(flagged, customer_ids, "customer_id", "DQ_012")
    return flag_orphans(flagged, product_ids, "product_id", "DQ_011")


def valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("_errors") == 0)


def rejected_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("_errors") > 0)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("record_data", T.StringType()),
        T.StructField("error_reason", T.ArrayType(T.StringType())),
        T.StructField("source_system", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("_record_hash", T.StringType()),
    ]
)


def raw_json(raw: str = "_raw") -> Column:
    """The received payload struct as JSON text, NULL fields written as null."""
    return F.to_json(F.col(raw), {"ignoreNullFields": "false"})


def compact_raw(flagged: DataFrame) -> DataFrame:
    """Flagged lines keeping the received payload only where a line was rejected.

    Valid lines never need it, so storing `_raw_json` for rejects alone keeps
    the stored flagged table close to the size of the typed columns.
    """
    return flagged.withColumn(
        "_raw_json", F.when(F.size("_errors") > 0, raw_json())
    ).drop("_raw")


def quarantine_rows(flagged: DataFrame, batch_id: str, system: str = SOURCE_SYSTEM) -> DataFrame:
    """Rejected lines as received: JSON payload (NULLs written as null), reasons, lineage."""
    payload = F.col("_raw_json") if "_raw_json" in flagged.columns else raw_json()
    return rejected_rows(flagged).select(
        payload.alias("record_data"),
        F.col("_errors").alias("error_reason"),
        F.lit(system).alias("source_system"),
        F.lit(batch_id).alias("batch_id"),
        F.col("_ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("_source_file").alias("source_file"),
        "_record_hash",
    )


def append_quarantine(existing: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Quarantine after appending only hashes not already quarantined."""
    if existing is None:
        return new_rows
    fresh = new_rows.join(existing.select("_record_hash"), "_record_hash", "left_anti")
    return existing.unionByName(fresh)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rows per exact combination of failed rules, joined by ',' in stored order."""
    return (
        quarantine.groupBy(F.array_join("error_reason", ",").alias("error_reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), "error_reason")
    )


def rule_failures(
    flagged: DataFrame, catalog: DataFrame, ids: Sequence[str] | None = None
) -> DataFrame:
    """Failures per selected rule, with bucket and description; zero when none failed.

    Each row's error list is exploded, so a row failing several rules counts
    once under each. The counts are combined map-side before the shuffle and
    joined to the (12-row) rule catalog.
    """
    counts = (
        flagged.select(F.explode("_errors").alias("rule_id"))
        .groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    cat = catalog if ids is None else catalog.where(F.col("rule_id").isin(*ids))
    return cat.join(F.broadcast(counts), "rule_id", "left").select(
        "rule_id", "bucket", "description",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
    )


def rejected_amount(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows and the net amount their stored payloads carried.

    `net_amount` is read back from the JSON payload; a NULL, missing or
    unreadable value counts 0. Amounts stay in their source currencies.
    """
    net = exact_decimal(F.get_json_object("record_data", "$.net_amount"))
    return quarantine.agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        money(F.coalesce(F.sum(net), F.lit(0))).alias("rejected_net"),
    )


def raw_health(bronze: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Health counts over raw Bronze lines, text compared exactly as received."""
    numeric_qty = exact_double("quantity")
    date = exact_date("transaction_date")
    return bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count_if(numeric_qty < 0).alias("negative_quantity"),
        F.count_if(date > F.lit(as_of)).alias("future_dates"),
        F.count_if(
            F.col("currency").isNull() | ~F.col("currency").isin(*VALID_CURRENCIES)
        ).alias("invalid_currency"),
        F.count_if(
            F.col("transaction_status").isNull()
            | ~F.col("transaction_status").isin("Completed", "Returned")
        ).alias("invalid_status"),
    ).select(
        "total_rows",
        "distinct_ids",
        (F.col("total_rows") - F.col("distinct_ids")).alias("duplicate_rows"),
        "null_customers",
        "negative_quantity",
        "future_dates",
        "invalid_currency",
        "invalid_status",
    )


def silver_summary(silver: DataFrame) -> DataFrame:
    """Counts over Silver lines that confirm no rejected defect got through."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count_if(F.col("net_amount").isNull()).alias("null_net"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        money(F.coalesce(F.sum("net_sales_usd"), F.lit(0))).alias("total_net_usd"),
    )
