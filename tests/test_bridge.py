"""A month's revenue change is explained in full, also where products lack units or skip a month."""

from __future__ import annotations

from salesmart.operators.bridge import revenue_bridge

SCHEMA = "product_key long, currency string, transaction_date string, quantity double, net_amount decimal(18,2), net_sales decimal(18,2)"


def _bridge(spark, rows):
    from decimal import Decimal

    lines = spark.createDataFrame([(*r[:4], Decimal(r[4]), Decimal(r[5])) for r in rows], SCHEMA)
    return {r["year_month"]: r for r in revenue_bridge(lines.withColumn("transaction_date", lines["transaction_date"].cast("date"))).collect()}


def test_effects_of_one_product(spark):
    # Twice the units, at 12 in place of 10 euros, at 1.5 in place of 1 dollar.
    got = _bridge(spark, [(1, "EUR", "2024-01-31", 1.0, "10", "10"), (1, "EUR", "2024-02-01", 2.0, "24", "36")])["2024-02"]
    assert tuple(got) == ("2024-02", 10, 36, 10.0, 4.0, 12.0, 0, 0)


def test_change_is_explained_in_full(spark):
    rows = [
        (1, "USD", "2024-01-05", 3.0, "30", "30"), (1, "USD", "2024-02-05", 7.0, "75", "75"),
        (2, "USD", "2024-01-05", None, "8", "8"), (2, "USD", "2024-02-05", 1.0, "9", "9"),
        (None, "GBP", "2024-01-07", 2.0, "5", "7"), (None, "GBP", "2024-02-07", 2.0, "5", "6"),
        (3, "USD", "2024-02-09", 1.0, "4", "4"), (3, "EUR", "2024-01-09", 1.0, "4", "5"),
        (4, "USD", "2024-01-01", 0.0, "0", "0"), (4, "USD", "2024-02-01", 1.0, "1", "1"),
        (1, "USD", "2024-05-01", 1.0, "11", "11"),
    ]
    got = _bridge(spark, rows)
    assert sorted(got) == ["2024-01", "2024-02", "2024-05"]  # March had no sales, though February did
    for r in got.values():
        effects = [r[c] for c in ("volume_effect", "price_effect", "currency_effect", "gained_revenue", "lost_revenue")]
        assert abs(float(r["previous_revenue"]) + sum(map(float, effects)) - float(r["revenue"])) < 0.03
    assert (got["2024-02"]["gained_revenue"], got["2024-02"]["lost_revenue"]) == (14, -13)
    assert got["2024-05"]["previous_revenue"] == 0
    assert _bridge(spark, []) == {}
