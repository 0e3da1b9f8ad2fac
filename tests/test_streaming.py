"""Streams and file round trips: exactly-once restarts, horizon dedup, CSV export, batch load."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rows import T0, landing
from salesmart.sources.bronze import bronze_table, load_bronze, read_bronze
from salesmart.sources.export import export_daily_csv, export_summary
from salesmart.streaming.ingest import dedup_stream_within, ingest_streams, table_source


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write_lines(spark, folder, rows):
    """Land one more file of order lines in the dataset's folder."""
    landing(spark, "sales_transactions", rows).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "sales_transactions"))


def test_stream_restart_adds_only_new_payloads_exactly_once(spark, scratch):
    src, ckpt, target = (os.path.join(scratch, p) for p in ("landing", "ckpt", "bronze"))
    def day(n):
        return T0 + _dt.timedelta(days=n)

    _write_lines(spark, src, [{"transaction_id": "T1", "landed_at": day(0), "source_file": "dt=2024-01-01/a.csv"}])
    r1 = ingest_streams(spark, src, ckpt, target, "S1", names=["sales_transactions"], layout="folders")
    assert r1.first()["new_rows"] == 1
    # A second file with the old payload again (landed later) and one new payload.
    _write_lines(spark, src, [
        {"transaction_id": "T1", "landed_at": day(0), "source_file": "dt=2024-01-01/a.csv"},
        {"transaction_id": "T2", "landed_at": day(1), "source_file": "dt=2024-01-02/b.csv"},
    ])
    r2 = ingest_streams(spark, src, ckpt, target, "S2", names=["sales_transactions"], layout="folders")
    r3 = ingest_streams(spark, src, ckpt, target, "S3", names=["sales_transactions"], layout="folders")
    assert r2.first()["new_rows"] == 1 and r3.first()["new_rows"] == 0
    out = spark.read.parquet(os.path.join(target, "sales_transactions"))
    assert sorted((r["transaction_id"], r["_batch_id"]) for r in out.collect()) == [("T1", "S1"), ("T2", "S2")]


def test_stream_within_horizon_keeps_far_apart_copies(spark, scratch):
    src = os.path.join(scratch, "landing")
    rows = [
        {"transaction_id": "T1", "landed_at": T0},
        {"transaction_id": "T1", "landed_at": T0 + _dt.timedelta(days=2)},
        {"transaction_id": "T9", "landed_at": T0 + _dt.timedelta(days=30)},
    ]
    for r in rows:
        _write_lines(spark, src, [r])
    # A copy landing 40 days after the first, beyond a 7-day horizon, in a later run.
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    folder = os.path.join(src, "sales_transactions")
    dedup_stream_within(spark, folder, "sales_transactions", ckpt, target, _dt.timedelta(days=7))
    _write_lines(spark, src, [{"transaction_id": "T1", "landed_at": T0 + _dt.timedelta(days=40)}])
    dedup_stream_within(spark, folder, "sales_transactions", ckpt, target, _dt.timedelta(days=7))
    ids = sorted(r["transaction_id"] for r in spark.read.parquet(target).collect())
    assert ids == ["T1", "T1", "T9"]


def test_late_rows_and_split_tables_are_read_in_full(spark, scratch):
    root = os.path.join(scratch, "landing")
    table = os.path.join(root, "sales_transactions.parquet")
    for n in (60, 30, 0):  # each file older than the one before it
        rows = [{"transaction_id": f"T{n}-{i}", "landed_at": T0 + _dt.timedelta(days=n)} for i in range(3)]
        landing(spark, "sales_transactions", rows).coalesce(1).write.mode("append").parquet(table)
    report = ingest_streams(spark, root, os.path.join(scratch, "c1"), os.path.join(scratch, "all"), "S1", names=["sales_transactions"])
    assert report.first()["new_rows"] == 9
    source, glob = table_source(spark.read.parquet(table), root, "sales_transactions")
    for run in range(2):
        rows = [{"transaction_id": "T60-0", "landed_at": T0 + _dt.timedelta(days=61)}, {"transaction_id": f"late{run}", "landed_at": T0}]
        dedup_stream_within(spark, source, "sales_transactions", os.path.join(scratch, "c2"), os.path.join(scratch, "near"), glob=glob)
        landing(spark, "sales_transactions", rows).coalesce(1).write.mode("append").parquet(table)
    dedup_stream_within(spark, source, "sales_transactions", os.path.join(scratch, "c2"), os.path.join(scratch, "near"), glob=glob)
    ids = [r["transaction_id"] for r in spark.read.parquet(os.path.join(scratch, "near")).collect()]
    assert sorted(ids) == sorted([f"T{n}-{i}" for n in (60, 30, 0) for i in range(3)] + ["late0", "late1"])


def test_export_round_trip_keeps_every_row_and_spaces(spark, scratch):
    df = spark.createDataFrame(
        [("T1", _dt.date(2024, 1, 1), " padded ", 12.5), ("T2", _dt.date(2024, 1, 2), "x", None)],
        "transaction_id string, transaction_date date, note string, amount double")
    path = os.path.join(scratch, "export")
    export_daily_csv(df, path, "transaction_date", df.columns)
    summary = {r["dt"]: (r["files"], r["rows"]) for r in export_summary(spark, path).collect()}
    assert summary == {_dt.date(2024, 1, 1): (1, 1), _dt.date(2024, 1, 2): (1, 1)}
    back = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path).drop("dt"))
    assert sorted(r["note"] for r in back.collect()) == [" padded ", "x"]


def test_batch_load_round_trip(spark, scratch):
    root = os.path.join(scratch, "landing")
    rows = [{"transaction_id": "T1", "source_file": "transactions/dt=2024-01-01/x.csv"},
            {"transaction_id": "T1", "source_file": "transactions/dt=2024-01-01/x.csv"},
            {"transaction_id": "T2", "source_file": "no-day/x.csv"}]
    from salesmart.sources.landing import LANDING_SPECS

    for name in LANDING_SPECS:
        (landing(spark, name, rows if name == "sales_transactions" else [{}])
         .write.parquet(os.path.join(root, f"{name}.parquet")))
    written = load_bronze(spark, root, os.path.join(scratch, "bronze"))
    assert written["sales_transactions"] == 2
    back = read_bronze(spark, os.path.join(scratch, "bronze"), "sales_transactions")
    expect = bronze_table(landing(spark, "sales_transactions", rows), "sales_transactions")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expect.select(*back.columns).collect()))
    assert {r["dt"] for r in back.collect()} == {_dt.date(2024, 1, 1), None}
    assert back.where(F.col("dt").isNull()).count() == 1


def test_csv_and_json_landing_readers_keep_text_and_file_lineage(spark, scratch):
    from salesmart.sources.landing import read_csv, read_json

    folder = os.path.join(scratch, "csv", "dt=2024-01-05")
    os.makedirs(folder)
    # Made-up export rows for the test.
    with open(os.path.join(folder, "regions.csv"), "w") as f:
        f.write("region_id,region_name,country,state,territory\n")
        f.write("R01, North ,Landia,,Domestic\n")
    df = read_csv(spark, os.path.join(scratch, "csv"), "sales_regions")
    row = df.first()
    assert row["region_name"] == " North " and row["state"] is None
    assert row["source_file"].endswith("dt=2024-01-05/regions.csv") and row["landed_at"] is not None
    with open(os.path.join(folder, "bad.csv"), "w") as f:
        f.write("region_name,region_id,country,state,territory\nx,R02,L,S,T\n")
    with pytest.raises(Exception):
        read_csv(spark, os.path.join(scratch, "csv"), "sales_regions").collect()
    jfolder = os.path.join(scratch, "json")
    os.makedirs(jfolder)
    with open(os.path.join(jfolder, "r.json"), "w") as f:
        f.write('{"region_id": "R03", "region_name": "East", "state": null, "territory": 7}\n')
    j = read_json(spark, jfolder, "sales_regions").first()
    assert (j["region_id"], j["state"], j["territory"]) == ("R03", None, "7")
