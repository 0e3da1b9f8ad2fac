"""The state after every batch equals what taking one batch after the other leaves, and repeating a batch changes nothing."""

from __future__ import annotations

import datetime as _dt

from rows import landing
from salesmart.operators import cleanse, quality, replay, transactions
from salesmart.operators.dedup import keep_earliest
from salesmart.sources.bronze import bronze_table

DAYS = [_dt.datetime(2024, 4, d) for d in (1, 2, 3)]


def _line(day, file="a.csv", **values):
    return {"landed_at": DAYS[day], "source_file": file, **values}


LINES = [
    _line(0, transaction_id="T1"), _line(0, transaction_id="T1"), _line(0, "b.csv", transaction_id="T1"),
    _line(0, transaction_id="T2", net_amount=None), _line(0, transaction_id="T3", customer_id="C9"),
    _line(1, transaction_id="T1"), _line(1, transaction_id="T1", net_amount="22.00"),
    _line(1, transaction_id="T2", net_amount="5.00"), _line(1, "b.csv", transaction_id="T2", net_amount="6.00"),
    _line(2, transaction_id="T3", customer_id="C9"), _line(2, transaction_id=None), _line(2, transaction_id="T4"),
]


def _tables(spark, landed):
    customers, products = (spark.createDataFrame([(i,)], f"{c} string") for i, c in (("C10001", "customer_id"), ("P1001", "product_id")))
    rates = spark.createDataFrame([], "currency_code string, exchange_rate_to_usd decimal(18,6), effective_date date")
    bronze = bronze_table(landed, "sales_transactions")
    flagged = quality.flag_transactions(cleanse.type_transactions(bronze), customers, products)
    return bronze, transactions.silver_transactions(flagged, rates, keep_arrival=True), quality.quarantine_rows(flagged, "B1")


def _rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_every_batch(spark):
    landed = landing(spark, "sales_transactions", LINES)
    bronze, silver, quarantine = _tables(spark, landed)
    ledger = {r["landed_at"]: r for r in replay.batch_ledger(landed, bronze, silver, quarantine).collect()}
    assert sorted(ledger) == DAYS

    hashes, held, rejected = set(), None, []
    for day in [DAYS[0], DAYS[1], DAYS[1], DAYS[2]]:  # the second batch is taken twice
        batch_bronze, batch_silver, batch_rejected = _tables(spark, landed.where(landed["landed_at"] == day))
        known = list(hashes)
        new_silver = batch_silver.where(~batch_silver["_record_hash"].isin(known))
        held = new_silver if held is None else keep_earliest(held.unionByName(new_silver), "transaction_id", transactions.ARRIVAL_ORDER)
        rejected += _rows(batch_rejected.where(~batch_rejected["_record_hash"].isin(known)), "_record_hash", "error_reason", "source_file")
        hashes |= {r[0] for r in batch_bronze.select("_record_hash").collect()}

        assert _rows(replay.after_batch(silver, day), *silver.columns) == _rows(held, *silver.columns)
        after = replay.after_batch(quarantine, day, "ingestion_timestamp")
        assert _rows(after, "_record_hash", "error_reason", "source_file") == sorted(rejected)
        assert (ledger[day]["silver_rows"], ledger[day]["quarantine_rows"]) == (held.count(), len(rejected))

    counts = ("landed_rows", "repeated_rows", "rejected_rows", "added_rows", "superseded_rows")
    assert [tuple(ledger[d][c] for c in counts) for d in DAYS] == [(5, 2, 2, 1, 0), (4, 1, 0, 1, 2), (3, 1, 1, 1, 0)]
