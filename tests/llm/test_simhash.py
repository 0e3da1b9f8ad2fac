"""Fingerprints follow their definition; groups equal those of comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from salesmart.llm import simhash


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], most: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= most and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c d", "A b C d e", "x " * 500, "É b c d e f \x0b g", "z" * 5000])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("most", [0, 1, 4, 7])
def test_bit_sliced_distances(most):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 150, dtype=np.uint64) * np.uint64(2)
    near = base ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64))
    values = np.concatenate([base, near, base[:5]])
    hits = simhash.within(values, simhash.bit_planes(values), most)
    got = np.unpackbits(hits.astype("<u8").view(np.uint8).reshape(len(values), -1), axis=1, bitorder="little")[:, : len(values)]
    assert (got.astype(bool) == (np.bitwise_count(values[:, None] ^ values[None]) <= most)).all()


def test_groups_equal_all_pairs(spark, monkeypatch):
    """Chains of near fingerprints, crowded buckets and random ones."""
    monkeypatch.setattr(simhash, "CHUNK", 40)  # so that the crowded bucket is cut into chunks
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for start in (0, (1 << 64) - 1, rng.getrandbits(64)):
        for _ in range(50):
            start ^= sum({1 << rng.randrange(64) for _ in range(rng.choice([1, 3, 4, 5]))})
            prints.append(start)
    prints = {i: p for i, p in enumerate(dict.fromkeys(prints))}
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    edges = simhash.links(spark.createDataFrame(signed, "node long, fingerprint long"), 4).collect()
    group = {i: i for i in prints}
    for _ in prints:
        for e in edges:
            group[e["a"]] = group[e["b"]] = min(group[e["a"]], group[e["b"]])
    assert group == plain_groups(prints, 4)


def test_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    near = text.replace("word200", "other")
    rows = [(5, text), (9, near), (3, text), (7, None), (8, ""), (2, "alone here"), (None, "alone here"), (None, "no id"), (2, "alone here")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, node int")
    got = simhash.near_duplicates(docs)
    prints = {i: plain_fingerprint(t or "") for i, t in rows if i is not None}
    want = plain_groups(prints, 4)
    found = got.collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == want
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(want.values())) and ids.count(None) == 2
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_different_texts_that_share_an_id_stay(spark):
    a, b = ("".join(f"{word}{i} " for i in range(50)) for word in ("first", "second"))
    docs = spark.createDataFrame([(5, a), (5, b), (3, b)], "doc_id long, text string")
    assert sorted(tuple(r) for r in simhash.keep_one_per_group(docs).collect()) == [(3, b), (5, a)]
    assert sorted(r["component_id"] for r in simhash.near_duplicates(docs).collect()) == [3, 3, 5]
