"""Column expressions: strict parsing, record hash, normalisation and rounding."""

from __future__ import annotations

import datetime as _dt
import decimal
from decimal import Decimal

from pyspark.sql import functions as F

from rows import T0, landing
from salesmart.functions import (
    exact_date, exact_decimal, exact_double, half_up, normalise_code, normalise_status, pct,
    record_hash, title_words, trailing_digits_key,
)
from salesmart.defaults import STATUS_SYNONYMS
from salesmart.functions.money import money, ratio
from salesmart.operators.cleanse import clean_exchange_rates
from salesmart.operators.fx import changed_rate_periods
from salesmart.operators.quality import raw_health


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_exact_date_rejects_time_suffix_short_and_impossible_dates(spark):
    assert _one(spark, exact_date("v"), "2024-09-01") == _dt.date(2024, 9, 1)
    for bad in ["2024-09-01 08:15:00", "2024-9-1", "2025-02-30", "2024/01/03", "2024-01-", None]:
        assert _one(spark, exact_date("v"), bad) is None, bad


def test_exact_numbers(spark):
    assert _one(spark, exact_decimal("v"), "-12.5") == decimal.Decimal("-12.50")
    assert _one(spark, exact_decimal("v"), "1.005") == decimal.Decimal("1.01")
    for bad in ["3 pcs", "1e3", "", " 4", "n/a", None]:
        assert _one(spark, exact_decimal("v"), bad) is None, bad
        assert _one(spark, exact_double("v"), bad) is None, bad
    assert _one(spark, exact_double("v"), "0") == 0.0


def test_record_hash_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    hashes = [r["h"] for r in df.select(record_hash(["x", "y", "z"]).alias("h")).collect()]
    assert hashes[0] != hashes[1]


def test_record_hash_is_length_prefixed_sha256(spark):
    import hashlib

    df = spark.createDataFrame([("ab|c", None)], "x string, y string")
    got = df.select(record_hash(["x", "y"]).alias("h")).first()["h"]
    assert got == hashlib.sha256("4:ab|c|-".encode()).hexdigest()


def test_normalisation(spark):
    assert _one(spark, normalise_status("v", STATUS_SYNONYMS), " shipped ") == "COMPLETED"
    assert _one(spark, normalise_status("v", STATUS_SYNONYMS), "com  pleted") == "COM PLETED"
    assert _one(spark, normalise_code("v"), " usd ") == "USD"
    assert _one(spark, title_words("v"), " Mid-Market") == "Mid-market"
    assert _one(spark, title_words("v"), "small business") == "Small Business"


def test_trailing_digits_key(spark):
    assert _one(spark, trailing_digits_key("v"), "SR007") == 7
    assert _one(spark, trailing_digits_key("v"), "C10007") == 10007
    assert _one(spark, trailing_digits_key("v"), "XYZ") is None


def test_half_up_and_pct(spark):
    assert _one(spark, half_up(F.col("v"), 2), decimal.Decimal("1.005"), "v decimal(18,3)") == decimal.Decimal("1.01")
    assert _one(spark, half_up(F.col("v"), 0), decimal.Decimal("-2.5"), "v decimal(18,1)") == decimal.Decimal("-3")
    df = spark.createDataFrame([(1, 3), (1, 0)], "a int, b int")
    got = [r["p"] for r in df.select(pct("a", "b").alias("p")).collect()]
    assert got == [33.33, None]


def test_numbers_end_where_the_text_ends(spark):
    row = spark.sql("SELECT '12\\n' AS n, 'C12\\n' AS k, '2024-01-01\\n' AS d").select(
        exact_decimal("n").alias("n"), exact_double("n").alias("x"),
        trailing_digits_key("k").alias("k"), exact_date("d").alias("d")).first()
    assert tuple(row) == (None, None, None, None)


def test_ratios_round_once(spark):
    row = spark.range(1).select(
        pct(F.lit(123449996), F.lit(1000000000)).alias("a"),
        ratio(F.lit(1), F.lit(8), 2).alias("half_up"), ratio(F.lit(-1), F.lit(8), 2).alias("negative"),
        pct(F.lit(1), F.lit(0)).alias("none"), pct(F.lit(2), F.lit(3)).alias("third"),
        money(F.lit("1e20").cast("decimal(38,2)")).alias("large")).first()
    assert tuple(row) == (12.34, 0.13, -0.13, None, 66.67, None)


def test_a_number_followed_by_a_line_break_is_no_number(spark):
    # Values as a damaged export may hold them.
    rates = spark.createDataFrame([("EUR", "Euro", "1.2\n", "2024-01-01", T0), ("EUR", "Euro", "1.1", "2024-02-01", T0)],
                                  "currency_code string, currency_name string, exchange_rate_to_usd string, effective_date string, _ingestion_timestamp timestamp")
    assert [str(r["exchange_rate_to_usd"]) for r in clean_exchange_rates(rates).collect()] == ["1.100000"]
    lines = landing(spark, "sales_transactions", [{"quantity": "-2\n"}, {"quantity": "-2"}])
    assert raw_health(lines).first()["negative_quantity"] == 1


def test_changed_rate_periods(spark):
    def rates(*rows):
        data = [(c, c, Decimal(r), _dt.date(2024, m, 1)) for c, m, r in rows]
        return spark.createDataFrame(data, "currency_code string, currency_name string, exchange_rate_to_usd decimal(18,6), effective_date date")

    old = rates(("EUR", 1, "1.1"), ("EUR", 6, "1.2"), ("GBP", 1, "1.3"), ("INR", 3, "1"))
    new = rates(("EUR", 1, "1.1"), ("EUR", 4, "1.15"), ("EUR", 6, "1.2"), ("GBP", 1, "1.3"), ("GBP", 2, "1.3"), ("MXN", 5, "0.05"))
    got = sorted((r["currency_code"], r["starts"].month, r["ends"] and r["ends"].month) for r in changed_rate_periods(old, new).collect())
    assert got == [("EUR", 4, 6), ("MXN", 5, None)]
