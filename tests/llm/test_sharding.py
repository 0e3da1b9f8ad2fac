"""Shards depend on key and count alone; a new shard only receives rows; slots have no gaps."""

from __future__ import annotations

import os
import tempfile
import zlib

from salesmart.llm import sharding


def test_growth_moves_rows_into_the_new_shard_only(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_RANGE", 700)  # several ranges per shard
    rows = [(i, "text %d" % (i % 50)) for i in range(5000)] + [(None, None), (7, "text 7"), (6, "é")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, shard int")
    got = sharding.number_slots(sharding.assign_shards(docs, 16)).collect()
    assert len(got) == len(rows)
    assert all(r["grown_shard"] in (r["shard"], 16) for r in got)
    assert 200 < sum(r["grown_shard"] == 16 for r in got) < 400
    by_shard = {}
    for r in got:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert set(by_shard) == set(range(16)) and all(200 < len(s) < 430 for s in by_shard.values())
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    odd = {(r["doc_id"], r["size"], r["text_crc32"]) for r in got}
    assert {(None, 1, 0), (6, 3, zlib.crc32("é".encode())), (7, 7, zlib.crc32(b"text 7"))} <= odd
    assert len({r["shard"] for r in got if r["doc_id"] == 7}) == 1
    assert sharding.number_slots(sharding.assign_shards(docs.limit(0), 16)).collect() == []


def test_written_shards_hold_every_row(spark):
    docs = spark.createDataFrame([(i, "t" * i) for i in range(200)], "doc_id long, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "shards")
    sharding.write_shards(docs, 4, path)
    want = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 4).collect()}
    assert {r["doc_id"]: r["shard"] for r in spark.read.parquet(path).collect()} == want
