"""Rows are reduced only where their key occurs again, with the rows that reducing all of them gives."""

from __future__ import annotations

import pytest

from salesmart.operators import dedup
from salesmart.sources.bronze import bronze_table, by_day
from salesmart.sources.landing import LANDING_SPECS, read_landing


@pytest.mark.parametrize("most", [0, dedup.REPEATED_MAX])
def test_only_repeated_keys_are_reduced(spark, monkeypatch, most):
    monkeypatch.setattr(dedup, "REPEATED_MAX", most)
    rows = [(None if i % 97 == 0 else i % 300, i) for i in range(400)]
    df, given = spark.createDataFrame(rows, "id int, n int"), []

    def reduce(some):
        given.append(some.count())
        return dedup.keep_earliest(some, "id", ["n"])

    got = sorted(map(str, dedup.reduce_repeated(df, "id", reduce).collect()))
    assert got == sorted(map(str, dedup.keep_earliest(df, "id", ["n"]).collect()))
    times = [k for k, _ in rows]
    assert given == [400 if most == 0 else sum(times.count(k) > 1 for k in times)]


def test_lines_that_landed_once_are_not_shuffled(spark, tmp_path):
    """Made-up lines, two of which landed twice: the plan moves only those with a copy."""
    spec = LANDING_SPECS["sales_transactions"]
    schema = ", ".join(f"{c} string" for c in spec.payload) + ", source_file string, landed_at timestamp"
    lines = spark.range(1000).selectExpr(*[f"cast(id as string) {c}" for c in spec.payload], "'a' source_file", "timestamp_seconds(id) landed_at")
    later = lines.where("transaction_id < 2").selectExpr(*spec.payload, "'b' source_file", "timestamp_seconds(5000) landed_at")
    lines.unionByName(later).write.parquet(str(tmp_path / "lines"))
    got = bronze_table(spark.read.schema(schema).parquet(str(tmp_path / "lines")), spec)
    assert got.count() == 1000 and got.where("_source_file = 'b'").isEmpty()
    once = got._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in once and "min(" not in once


def test_record_hashes_are_not_shuffled(spark, sf0001):
    spec = LANDING_SPECS["sales_transactions"]
    bronze = bronze_table(read_landing(spark, sf0001, spec), spec)
    stored = bronze.localCheckpoint()
    moved = by_day(stored, spec)
    assert moved.columns == bronze.columns and moved.exceptAll(stored).isEmpty() and moved.count() == stored.count()
    below = moved._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")[1]
    assert "Project" in below and "_record_hash" not in below.split("Project")[1].splitlines()[0]
