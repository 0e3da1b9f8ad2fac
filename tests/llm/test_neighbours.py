"""The graph search finds nearly all of the nearest vectors; scores and ties are exact."""

from __future__ import annotations

import numpy as np

from salesmart.llm import neighbours


def test_recall_scores_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 700)  # several shards and query blocks
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 60)
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (2000, 24)) * rng.uniform(0.5, 2, (2000, 1))
    vectors[100:160] = vectors[100]  # a group of copies, larger than the number of neighbours
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5020, [0.0] * 24, 0), (5040, [float("nan")] * 24, 0), (5060, [None] + [1.0] * 23, 0), (None, [1.0] * 24, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    got: dict[int, list] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r)
    assert sorted(got) == list(range(0, 2000, 20))
    hits = 0
    for q, found in got.items():
        score = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(2000), -np.round(score, 9))) if i != q][:20]
        assert [r["rank"] for r in found] == list(range(1, 21)) and q not in {r["vec_id"] for r in found}
        assert all(abs(r["score"] - score[r["vec_id"]]) < 1e-9 for r in found)
        hits += len(set(order) & {r["vec_id"] for r in found})
    assert hits / (20 * len(got)) >= 0.95
    assert [r["vec_id"] for r in got[100]] == list(range(101, 121))


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = [(r["query_id"], r["vec_id"], r["score"]) for r in neighbours.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 2, 1.0), (0, 1, 0.5)]
    assert neighbours.nearest(table.limit(0), table.limit(0)).collect() == []
