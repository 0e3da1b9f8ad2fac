"""Targets against repeated sharing; taken words near them; the same mix each time."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm import mixing


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_many_rows_with_one_id(spark):
    """A crowded id is rounded in many groups and still meets its target."""
    docs = spark.range(100_000).selectExpr("7L as doc_id", "repeat('w ', 5) as text", "if(id % 4 = 0, 'a', 'b') as source")
    totals = mixing.mix(docs).groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"))
    for r in totals.collect():
        assert r["n"] == {"a": 25_000, "b": 75_000}[r["source"]] and abs(r["taken"] - r["target"]) <= 5


def test_mix(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 40, 300])), rng.choice(["a", "a", "a", "a", "b", "é", "Z", None])) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, "", "empty"), (3002, "x " * 5, "tiny"), (None, "no id", "b"), (5, "again", "a"), (5, "again", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, copies int")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    want = plain_targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    for source, words in taken.items():
        assert abs(words - want[source]) <= 300  # less than the longest document
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(3)).collect()))
    unique = docs.dropDuplicates(["doc_id"])
    mixed = mixing.mix(unique)
    out = mixing.take(unique, mixed)
    assert out.columns == docs.columns and out.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0)).collect() == []
