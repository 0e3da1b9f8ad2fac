"""Base scores equal plain counting; the model beats them on unseen texts; slopes are right."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import attention, scoring
from salesmart.llm.attention import AttentionModel
from salesmart.llm.bpe import read_ranks


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 20)  # so that most words are joined
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(6)
    # Made-up texts whose words follow one another by a rule, so that context tells the next one.
    words = [a + b for a in ("ba", "ti", "The", "é") for b in ("", "lo", "on", "er", "lotion")]

    def text() -> str:
        at = rng.randrange(20)
        return " ".join(words[(at := at + rng.choice((1, 3))) % 20] for _ in range(rng.randint(20, 120)))

    texts = [text() for _ in range(300)]
    texts += [None, "", " \n", "new words only", "ba " * 3000]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r["doc_id"]: r for r in scoring.score_documents(docs, F.col("doc_id") % 3 != 0, ranks).collect()}
    split = [(t or "").encode().lower().split() + [b""] for t in texts]
    counts = Counter(w for i, ws in enumerate(split) if i % 3 for w in ws)
    n = sum(counts.values())
    assert len(got) == len(texts)
    for i, ws in enumerate(split):
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in ws)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(ws), sum(w in counts for w in ws), n)
        assert got[i]["score"] < 0
    unseen = [r for i, r in got.items() if i % 3 == 0 and i < 300]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert scoring.score_documents(docs.limit(0), F.lit(True), ranks).collect() == []


def test_score_is_the_attention_models_own(spark):
    """Frequent words in an order that never occurs score far below their counts. The texts are made up."""
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rng, words = random.Random(8), "the house on a green hill near old".split()

    def walk(*steps: int) -> str:
        at = [rng.choice(steps) for _ in range(80)]
        return " ".join(words[sum(at[:i]) % 8] for i in range(80))

    docs = spark.createDataFrame([(i, walk(1, 2) if i < 120 else walk(4, 5, 6)) for i in range(121)], "doc_id long, text string")
    last = scoring.score_documents(docs, F.col("doc_id") < 120, ranks).where("doc_id = 120").first()
    assert last["n_known"] == last["n_tokens"] and last["score"] < last["base_score"] - 0.5 * last["n_tokens"]


def test_learns_from_documents_outside_the_start(spark):
    """The start sees one text, in one of two made-up languages; texts in both score above their counts."""
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(9)
    languages = ["the house on a green hill near old".split(), "und das haus ist nicht mehr so alt".split()]

    def text(words: list[str]) -> str:
        at = 0
        return " ".join(words[(at := at + rng.choice((1, 2))) % 8] for _ in range(600))

    docs = spark.createDataFrame([(i, text(languages[i % 2])) for i in range(402)], "doc_id long, text string").coalesce(1)
    got = scoring.score_documents(docs, F.col("doc_id") < 400, ranks, sample=1).where("doc_id >= 400").collect()
    assert len(got) == 2 and all(r["score"] > r["base_score"] for r in got)


def test_each_id_is_scored_once_with_the_past_alone():
    model = AttentionModel.start(50, np.ones(51))
    model.parts["out"] = np.random.default_rng(1).normal(0, 1, model.parts["out"].shape).astype(np.float32)
    text = np.random.default_rng(2).integers(0, 50, 100)
    whole = model.log10_probabilities([text, text[:0], text[:40]], model.scoring_tables())
    assert len(whole) == 101 + 1 + 41
    assert np.allclose(whole[:40], whole[102:142], atol=1e-5)
    changed = text.copy()
    changed[60] = (changed[60] + 1) % 50
    again = model.log10_probabilities([changed], model.scoring_tables())
    assert np.allclose(whole[:60], again[:60], atol=1e-5) and not np.allclose(whole[61:80], again[61:80], atol=1e-5)


def test_training_learns_from_context():
    text = np.tile([3, 9, 4, 4, 7], 400)  # the id after 4 depends on what came before it
    model = AttentionModel.start(50, np.bincount(text, minlength=51))
    before = model.log10_probabilities([text], model.scoring_tables()).mean()
    model.train([text], steps=200)
    assert model.log10_probabilities([text], model.scoring_tables()).mean() > before / 4


def test_slopes_equal_numeric_ones():
    text = np.random.default_rng(3).integers(0, 60, 90)
    # Few frequent and many rare ids, so that classes of one and of several ids occur.
    counts = np.concatenate([[5000, 3000, 900], np.ones(58)]) + np.bincount(text, minlength=61)
    model = AttentionModel.start(60, counts, width=4, hidden=8)
    random = np.random.default_rng(4)
    model.parts = {name: part.astype(float) + random.normal(0, 0.3, part.shape) for name, part in model.parts.items()}
    inputs, goals, starts = attention.lay_out([text], model.end)
    x, y = model.numbers[attention.cut(inputs, starts)], attention.cut(goals, starts)[:, attention.HALF :]
    slopes = model.slopes(x, np.where(y >= 0, model.numbers[y], -1))

    def loss() -> float:
        return -model.log10_probabilities([text], model.scoring_tables()).astype(float).mean() * math.log(10)

    for name, part in model.parts.items():
        whole = np.zeros_like(part)
        for rows, slope in slopes[name]:
            whole[rows] = slope
        for at in np.argsort(-np.abs(whole).ravel())[[0, 1, 2, whole.size // 2]]:
            here, step = np.unravel_index(at, part.shape), 1e-2
            part[here] += step
            above = loss()
            part[here] -= 2 * step
            numeric = (above - loss()) / (2 * step)
            part[here] += step
            assert whole[here] == pytest.approx(numeric, rel=0.02, abs=3e-4), name


def test_scores_of_held_out_documents(spark, sf001):
    """On real documents the model knows more of unseen texts than word counts do."""
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    total = scoring.score_documents(docs, ~held_out, ranks).where(held_out).agg(F.sum("score").alias("model"), F.sum("base_score").alias("words")).first()
    assert total["model"] > total["words"]
