"""Hand-made rows for the cases that change results: rules, dedup, FX, Type-2, fact, reports."""

from __future__ import annotations

import datetime as _dt
import decimal

from pyspark.sql import functions as F

from rows import T0, landing
from salesmart.operators import cleanse, dims, fact, marts, quality, revenue, upsert
from salesmart.operators.transactions import silver_transactions, superseded_rows
from salesmart.sources.bronze import append_updates, bronze_table

AS_OF = _dt.date(2026, 6, 15)
D = decimal.Decimal


def _rates(spark, rows):
    return spark.createDataFrame(
        [(c, c, D(r), d) for c, r, d in rows],
        "currency_code string, currency_name string, exchange_rate_to_usd decimal(18,6), effective_date date",
    )


def _flag(spark, lines, customers_ids=("C10001",), products=("P1001",)):
    bronze = bronze_table(landing(spark, "sales_transactions", lines), "sales_transactions")
    typed = cleanse.type_transactions(bronze)
    cust = spark.createDataFrame([(c,) for c in customers_ids], "customer_id string")
    prod = spark.createDataFrame([(p,) for p in products], "product_id string")
    return quality.flag_transactions(typed, cust, prod, AS_OF)


def test_malformed_dates_fail_completeness_and_keep_raw_text(spark):
    lines = [
        {"transaction_id": "T1", "transaction_date": "2024-09-01 08:15:00"},
        {"transaction_id": "T2", "transaction_date": "2024-9-1"},
        {"transaction_id": "T3", "transaction_date": "2024-02-30"},
    ]
    flagged = _flag(spark, lines)
    assert {tuple(r["_errors"]) for r in flagged.collect()} == {("DQ_004",)}
    q = quality.quarantine_rows(flagged, "B1")
    texts = sorted(r["d"] for r in q.select(F.get_json_object("record_data", "$.transaction_date").alias("d")).collect())
    assert texts == ["2024-02-30", "2024-09-01 08:15:00", "2024-9-1"]


def test_status_synonym_and_lower_case_currency_are_valid(spark):
    flagged = _flag(spark, [{"transaction_status": " shipped ", "currency": "usd"}])
    assert flagged.first()["_errors"] == []
    silver = silver_transactions(flagged, _rates(spark, [("USD", "1", _dt.date(2024, 1, 1))]))
    row = silver.first()
    assert (row["transaction_status"], row["currency"]) == ("Completed", "USD")


def test_zero_and_null_quantity_and_as_of_date_are_valid(spark):
    lines = [
        {"transaction_id": "T1", "quantity": "0"},
        {"transaction_id": "T2", "quantity": None},
        {"transaction_id": "T3", "transaction_date": AS_OF.isoformat()},
    ]
    assert all(r["_errors"] == [] for r in _flag(spark, lines).collect())


def test_null_customer_and_unknown_product_fail_in_rule_order(spark):
    flagged = _flag(spark, [{"customer_id": None, "product_id": "P9"}])
    assert flagged.first()["_errors"] == ["DQ_002", "DQ_012", "DQ_011"]


def test_quarantine_append_is_idempotent(spark):
    flagged = _flag(spark, [{"currency": "XYZ"}])
    first = quality.quarantine_rows(flagged, "B1")
    again = quality.append_quarantine(first, quality.quarantine_rows(flagged, "B1"))
    assert again.count() == first.count() == 1


def test_earliest_copy_wins_and_valid_beats_invalid_earlier(spark):
    lines = [
        {"transaction_id": "T1", "net_amount": "21.00", "landed_at": T0, "source_file": "a"},
        {"transaction_id": "T1", "net_amount": "22.00", "landed_at": T0 + _dt.timedelta(days=1), "source_file": "b"},
        {"transaction_id": "T2", "currency": "XYZ", "landed_at": T0, "source_file": "a"},
        {"transaction_id": "T2", "net_amount": "30.00", "landed_at": T0 + _dt.timedelta(days=2), "source_file": "c"},
    ]
    silver = silver_transactions(_flag(spark, lines), _rates(spark, [("USD", "1", _dt.date(2024, 1, 1))]))
    got = {r["transaction_id"]: r["net_amount"] for r in silver.collect()}
    assert got == {"T1": D("21.00"), "T2": D("30.00")}


def test_fx_rounding_and_missing_rate(spark):
    lines = [
        {"transaction_id": "T1", "currency": "EUR", "net_amount": "1.00", "transaction_date": "2024-03-01"},
        {"transaction_id": "T2", "currency": "CAD", "net_amount": "1.00"},
        {"transaction_id": "T3", "currency": "EUR", "net_amount": "1.00", "transaction_date": "2024-01-15"},
    ]
    rates = _rates(spark, [("EUR", "1.005", _dt.date(2024, 2, 1)), ("EUR", "2", _dt.date(2024, 4, 1))])
    silver = {r["transaction_id"]: r for r in silver_transactions(_flag(spark, lines), rates).collect()}
    assert silver["T1"]["net_sales_usd"] == D("1.01")
    assert silver["T2"]["fx_rate"] == D("1") and silver["T2"]["net_sales_usd"] == D("1.00")
    assert silver["T3"]["fx_rate"] == D("1")


def test_upsert_null_overwrites_and_target_only_column_kept(spark):
    target = spark.createDataFrame([("k1", "a", "keep"), ("k2", "b", "x")], "k string, v string, extra string")
    source = spark.createDataFrame([("k1", None, "new"), ("k3", "c", "n")], "k string, v string, only string")
    out = {r["k"]: r for r in upsert.upsert(target, source, "k").collect()}
    assert out["k1"]["v"] is None and out["k1"]["extra"] == "keep"
    assert out["k3"]["v"] == "c" and "only" not in out["k3"].asDict()
    assert out["k2"]["v"] == "b"


def _customer_dim(spark, master_rows):
    bronze = bronze_table(landing(spark, "customer_master", master_rows), "customer_master")
    return dims.dim_customer_initial(cleanse.clean_customers(bronze), AS_OF)


def _changes(spark, rows, landed=T0 + _dt.timedelta(days=400)):
    bronze = bronze_table(landing(spark, "customer_updates", rows, landed=landed), "customer_updates", "B2")
    return cleanse.clean_customers(bronze)


def test_scd2_untracked_change_and_absent_key(spark):
    dim = _customer_dim(spark, [{"customer_id": "C10001"}, {"customer_id": "C10002"}])
    out = dims.dim_customer_apply(dim, _changes(spark, [{"customer_id": "C10001", "updated_date": "2024-05-01"}]), AS_OF)
    rows = out.collect()
    assert len(rows) == 2 and all(r["is_current"] for r in rows)


def test_scd2_change_and_backdated_change_make_no_negative_interval(spark):
    dim = _customer_dim(spark, [{"customer_id": "C10001", "created_date": "2023-06-01"}])
    moved = _changes(spark, [{"customer_id": "C10001", "region": "R02", "updated_date": "2023-01-01"}])
    out = dims.dim_customer_apply(dim, moved, AS_OF).orderBy("effective_start_date", "is_current").collect()
    assert len(out) == 2
    closed, current = out
    assert closed["effective_end_date"] == _dt.date(2023, 6, 1) == current["effective_start_date"]
    assert current["region"] == "R02" and current["is_current"] and not closed["is_current"]
    again = dims.dim_customer_apply(dims.dim_customer_apply(dim, moved, AS_OF), moved, AS_OF)
    assert again.count() == 2


def test_history_replay_matches_applying_groups_one_by_one(spark):
    dim = _customer_dim(spark, [{"customer_id": "C10001"}, {"customer_id": "C10002"}])
    def day(n):
        return T0 + _dt.timedelta(days=n)

    changes = landing(spark, "customer_updates", [
        {"customer_id": "C10001", "region": "R02", "updated_date": "2024-02-01", "landed_at": day(40)},
        {"customer_id": "C10001", "customer_status": "Inactive", "region": "R02", "updated_date": "2024-03-01", "landed_at": day(70)},
        {"customer_id": "C10001", "customer_status": "Inactive", "region": "R02", "updated_date": "2024-03-05", "landed_at": day(75)},
        {"customer_id": "C10003", "created_date": "2024-01-20", "landed_at": day(70)},
        {"customer_id": "C10002", "region": "R05", "updated_date": None, "landed_at": day(80)},
    ])
    from salesmart.sources.lineage import with_lineage
    from salesmart.sources.landing import LANDING_SPECS

    stamped = with_lineage(changes, LANDING_SPECS["customer_updates"].payload, "B2")
    per_group = cleanse.clean_customers(stamped, per="_ingestion_timestamp")
    closed_form = dims.dim_customer_replay(dim, per_group, "_ingestion_timestamp", AS_OF)
    step = dim
    for ts in sorted(r[0] for r in per_group.select("_ingestion_timestamp").distinct().collect()):
        group = per_group.where(F.col("_ingestion_timestamp") == F.lit(ts)).drop("_ingestion_timestamp")
        step = dims.dim_customer_apply(step, group, AS_OF)
    key = ["customer_key", "effective_start_date", "is_current"]
    assert sorted(map(tuple, closed_form.orderBy(*key).collect())) == sorted(map(tuple, step.select(*closed_form.columns).orderBy(*key).collect()))
    current = closed_form.where("is_current").groupBy("customer_key").count().collect()
    assert all(r["count"] == 1 for r in current)


def _fact_world(spark, lines, product_start="2024-01-01"):
    flagged = _flag(spark, lines)
    silver = silver_transactions(flagged, _rates(spark, [("USD", "1", _dt.date(2024, 1, 1))]))
    dim_c = _customer_dim(spark, [{"customer_id": "C10001", "created_date": "2024-02-01"}])
    moved = _changes(spark, [{"customer_id": "C10001", "region": "R02", "updated_date": "2024-03-01"}])
    dim_c = dims.dim_customer_apply(dim_c, moved, AS_OF)
    prod = bronze_table(landing(spark, "product_master", [{"effective_date": product_start}]), "product_master")
    dim_p = dims.dim_product(cleanse.clean_products(prod), AS_OF)
    reg = bronze_table(landing(spark, "sales_regions", [
        {"region_id": "R01", "region_name": "One"}, {"region_id": "R02", "region_name": "Two"}]), "sales_regions")
    rep = bronze_table(landing(spark, "sales_reps", [{"sales_rep_id": "SR001", "hire_date": "2020-01-01"}]), "sales_reps")
    cand = fact.fact_candidates(silver, dims.dim_date(spark), dim_c, dim_p, dims.dim_region(reg),
                                dims.dim_sales_rep(rep), run_time=_dt.datetime(2026, 1, 1))
    return fact.fact_sales(cand), fact.fact_unmatched(cand), dim_c, dim_p


def test_sale_on_change_date_takes_new_version_and_early_sales_fall_back(spark):
    lines = [
        {"transaction_id": "T1", "transaction_date": "2024-03-01"},
        {"transaction_id": "T2", "transaction_date": "2024-02-15"},
        {"transaction_id": "T3", "transaction_date": "2024-01-15"},
    ]
    facts, unmatched, dim_c, _ = _fact_world(spark, lines, product_start="2024-02-20")
    f = {r["sales_key"]: r for r in facts.collect()}
    versions = {(r["effective_start_date"]): r["region"] for r in dim_c.collect()}
    assert versions[_dt.date(2024, 3, 1)] == "R02"
    assert set(f) == {"T1", "T2"}
    assert f["T2"]["cost_amount"] == D("12.00")  # sold before the product's first version
    assert [(r["transaction_id"], r["reason"]) for r in unmatched.collect()] == [("T3", "CUSTOMER")]
    assert facts.count() + unmatched.count() == 3


def test_calendar_fiscal_and_iso_week(spark):
    cal = {r["calendar_date"]: r for r in dims.dim_date(spark).collect()}
    assert (cal[_dt.date(2024, 3, 31)]["fiscal_year"], cal[_dt.date(2024, 3, 31)]["fiscal_month"]) == (2023, 12)
    assert (cal[_dt.date(2024, 4, 1)]["fiscal_year"], cal[_dt.date(2024, 4, 1)]["fiscal_month"]) == (2024, 1)
    assert (cal[_dt.date(2024, 12, 30)]["week"], cal[_dt.date(2024, 12, 30)]["year"]) == (1, 2024)


def test_segment_thresholds_are_exclusive(spark):
    df = spark.createDataFrame([(D("25000.00"),), (D("100000.00"),), (D("100000.01"),)], "r decimal(18,2)")
    got = [r["s"] for r in df.select(marts.segment_label(F.col("r"), 100000, 25000).alias("s")).collect()]
    assert got == ["Low Value", "Medium Value", "High Value"]


def test_product_with_two_versions_is_counted_once(spark):
    f = spark.createDataFrame([(1001, D("10.00"), 1.0)], "product_key long, net_sales decimal(18,2), quantity double")
    dim_p = spark.createDataFrame(
        [(1001, "Tools", "Old", False), (1001, "Tools", "New", True)],
        "product_key long, product_category string, product_name string, is_current boolean")
    assert revenue.revenue_by_category(f, dim_p).first()["revenue"] == D("10")
    assert revenue.top_products(f.withColumn("product_key", F.col("product_key")), dim_p).count() == 1


def _monthly(spark, rows):
    return spark.createDataFrame(
        [(k, m, D(str(v)), False) for k, m, v in rows],
        "customer_key long, year_month string, revenue_usd decimal(18,2), is_new_customer boolean")


def test_change_feed_append_skips_known_payloads(spark):
    master = bronze_table(landing(spark, "customer_master", [{"customer_id": "C10001"}]), "customer_master")
    feed = landing(spark, "customer_updates", [{"customer_id": "C10001"}, {"customer_id": "C10002"}],
                   landed=T0 + _dt.timedelta(days=3))
    once = append_updates(master, feed, "B2")
    twice = append_updates(once, feed, "B2")
    assert once.count() == twice.count() == 2
    assert {r["_batch_id"] for r in once.collect()} == {"B1", "B2"}


def test_generic_asof_join_and_fallback(spark):
    from salesmart.operators.joins import asof_join, asof_join_fallback

    facts = spark.createDataFrame(
        [("K", _dt.date(2024, 1, 10)), ("K", _dt.date(2024, 2, 1)), ("K", _dt.date(2023, 12, 1))],
        "k string, d date")
    versions = spark.createDataFrame(
        [("K", "old", None, _dt.date(2024, 1, 1), _dt.date(2024, 2, 1)),
         ("K", "new", D("2.00"), _dt.date(2024, 2, 1), None)],
        "k string, label string, cost decimal(18,2), effective_start_date date, effective_end_date date")
    inner = {r["d"]: r["label"] for r in asof_join(facts, versions, "k", "d").collect()}
    assert inner == {_dt.date(2024, 1, 10): "old", _dt.date(2024, 2, 1): "new"}
    filled = {r["d"]: (r["label"], r["cost"]) for r in asof_join_fallback(facts, versions, "k", "d", ["label", "cost"]).collect()}
    assert filled[_dt.date(2023, 12, 1)] == ("old", None)
    assert filled[_dt.date(2024, 1, 10)] == ("old", None)
    assert filled[_dt.date(2024, 2, 1)] == ("new", D("2.00"))


def test_resent_order_header_replaces_earlier_and_bad_totals_are_dropped(spark):
    from salesmart.sources.landing import LANDING_SPECS

    spec = LANDING_SPECS["sales_orders"]
    base = {"order_id": "SO1", "customer_id": "C10001", "order_date": "2024-03-01",
            "order_status": "Pending", "total_amount": "100.00", "currency": "eur", "region_id": "R01",
            "sales_rep_id": "SR001", "source_system": "ERP"}
    rows = [
        {**base},
        {**base, "order_status": " completed ", "source_file": "g", "landed_at": T0 + _dt.timedelta(days=3)},
        {**base, "order_id": "SO2", "total_amount": "-5.00"},
        {**base, "order_id": "SO3", "total_amount": None},
    ]
    data = [tuple(r.get(c) for c in spec.payload) + (r.get("source_file", "f"), r.get("landed_at", T0))
            for r in rows]
    bronze = bronze_table(spark.createDataFrame(data, spec.landing_schema), "sales_orders")
    kept, dropped = cleanse.clean_orders(bronze, _rates(spark, [("EUR", "1.5", _dt.date(2024, 1, 1))]))
    out = {r["order_id"]: r for r in kept.collect()}
    assert set(out) == {"SO1"} and out["SO1"]["order_status"] == "COMPLETED"
    assert out["SO1"]["total_amount_usd"] == D("150.00") and out["SO1"]["currency"] == "EUR"
    assert sorted(r["order_id"] for r in dropped.collect()) == ["SO2", "SO3"]
