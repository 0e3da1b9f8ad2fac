"""The stages keep clean documents, drop what they should, and end in ids that decode to the texts."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("kind", ["odd", "empty", "clashing"])
def test_any_documents(spark, data_dir, tmp_path, kind):
    """Odd, missing and clashing columns and rows go through all stages. The added texts are made up."""
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "odd", "labels.parquet"))
    if kind == "empty":
        docs = docs.limit(0)
    if kind == "clashing":
        long = spark.createDataFrame([(-1, "a long text " * 200_000), (-2, None), (-2, ""), (-3, "same id"), (-3, "other text")], "doc_id long, text string")
        docs = docs.unionByName(long, allowMissingColumns=True)
        docs = docs.withColumns({c: F.lit(c) for c in ("_digest", "_copies", "_id", "_copy", "_kept_id", "size", "fingerprint", "source_size")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens").collect()
    assert bool(rows) == (kind != "empty") and all(r["n_tokens"] >= 0 for r in rows)


def test_stages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = stage(spark, docs, root).persist()
        assert docs.columns == columns
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    clean = {i for i, r in labels.items() if r["toxic"] == 0}
    assert len(clean & set(kept["toxicity"])) >= 0.98 * len(clean)
    good = {i for i in kept["toxicity"] if i in labels and labels[i]["quality"] == 1}
    assert len(good & set(kept["quality"])) >= 0.98 * len(good)
    assert len(set(kept["near duplicates"])) == len(kept["near duplicates"]) < len(kept["quality"])
    texts = {r["doc_id"]: hashlib.sha256(r["text"].encode()).hexdigest() for r in docs.select("doc_id", "text").collect()}
    ids = corpus_pipeline.STAGES[4][1](spark, docs, root).collect()
    assert len(ids) == len(kept["source mix"])
    assert all(r["text_sha256"] == texts[r["doc_id"]] and len(r["ids"]) == 4 * r["n_tokens"] for r in ids)
