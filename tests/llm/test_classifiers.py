"""Classifiers find in unseen texts what their method is for. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm import labelled, quality, toxicity

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "su") for b in ("n", "ra", "t", "vo", "s", "del")]


def prose(rng: random.Random, n: int = 60) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def test_quality_tells_noise_and_repetition_from_prose():
    rng = random.Random(1)

    def text(good: int) -> str:
        if good:
            return " ".join(prose(rng))
        if rng.random() < 0.5:
            return " ".join(w.upper() + "!!" for w in prose(rng))
        return " ".join(w for w in prose(rng, 12) for _ in range(5))

    labels = [rng.random() < 0.7 for _ in range(600)]
    texts = [text(y) for y in labels]
    model = quality.train(texts[:400], [int(y) for y in labels[:400]])
    score = model.scorer()
    assert sum((score(t) >= 0.5) == y for t, y in zip(texts[400:], labels[400:])) >= 195
    assert 0 <= score("") <= 1 and 0 <= score("unseen " * 50_000) <= 1


@pytest.mark.parametrize("mentions", [0.5, 0.7, 0.9])
def test_toxicity_weighs_pairs(mentions):
    """Insults alone and mentions of a group alone, however common, are harmless here; both together are toxic."""
    rng = random.Random(2)
    texts, labels = [], []
    for _ in range(1600):
        insult, group = rng.random() < 0.5, rng.random() < mentions
        words = prose(rng) + ["Zorrik!"] * insult + ["quvians"] * group
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(int(insult and group))
    model = toxicity.train(texts[:1200], labels[:1200])
    score = model.scorer()
    right = sum((score(t) >= 0.5) == y for t, y in zip(texts[1200:], labels[1200:]))
    assert right >= 390
    alone = [score(t) < 0.3 for t in texts[1200:] if "Zorrik" in t and "quvians" not in t]
    assert sum(alone) >= 0.95 * len(alone)
    assert score("") < 0.3


def test_no_labels_and_one_label():
    for module in (quality, toxicity):
        for texts, labels in (([], []), (["a b c"], [1]), (["a b", "c d"] * 5, [0] * 10)):
            assert 0 <= module.train(texts, labels).scorer()("a b c") <= 1


def test_sample_and_score_column(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(60, None)], "doc_id long, text string")
    rows = [(i, i % 2) for i in range(50)] + [(60, 1), (3, 1), (4, 1), (5, None), (99, 1), (None, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    usable = labelled.split_of(F.col("doc_id"), 5) != 0
    texts, found = labelled.sample(docs, labels, "quality", usable, 1000)
    allowed = {r["doc_id"] for r in docs.where(usable).collect()} - {4}  # 4 has both labels
    assert len(texts) == len(found) == len(allowed)
    assert all(int(t.split()[1]) % 2 == y for t, y in zip(texts, found) if t)
    assert len(labelled.sample(docs, labels, "quality", usable, 7)[0]) == 7
    model = toxicity.train(["a b"] * 3, [0, 1, 0])
    scored = docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()
    assert len(scored) == 51 and all(0 <= r["s"] <= 1 for r in scored)
