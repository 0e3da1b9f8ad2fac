"""A quality classifier: word vectors from random indexing, pooled, then a small neural network.

Each token has a sparse random index vector; a token's vector is the sum of the index vectors of its
neighbours in the training texts. Rare words are represented by their shape (`Xx,`, `XX!`), so noise
made of unknown words is recognised too, and a word that repeats the one before it is a token of its
own kind. A document is the mean of its tokens' vectors. The network's
probabilities are calibrated by a temperature fitted on texts it wasn't trained on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import xxhash
from pyspark.sql import Column

from salesmart.llm.labelled import score_column

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
REMEMBERED = 400_000
SIGNS = ".,;:!?#$%&*'\"()-"
AGAIN = "\0again"
SHAPES = [(re.compile(p), s) for p, s in (
    (r"[^\W\d_]{2,}", lambda m: "XX" if m[0].isupper() else "Xx" if m[0][0].isupper() else "xx"),
    (r"\d+", "9"), (r"([^\w\s])\1+", r"\1\1"))]


def shape(word: str) -> str:
    """What a word looks like: letter runs by case, digit runs, repeated signs as two."""
    core = word.rstrip(SIGNS)
    if core.isalpha():
        case = "xx" if core.islower() else "XX" if core.isupper() else "Xx"
        return f"\0{case}{word[len(core):][:2]}"
    for pattern, to in SHAPES:
        word = pattern.sub(to, word)
    return f"\0{word[:12]}"


class Places(dict):
    """A word's row among the vectors: its own, that of its shape, or the last for unknown shapes."""

    def __init__(self, rows: dict[str, int]):
        super().__init__()
        self.rows = rows

    def __missing__(self, word: str) -> int:
        row = self.rows.get(word)
        if row is None:
            row = self.rows.get(shape(word), len(self.rows))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = row
        return row

    def of(self, words: list[str]) -> np.ndarray:
        """The rows of a text's words in order."""
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        again = np.fromiter(map(eq, words, islice(words, 1, None)), bool, max(0, len(words) - 1))
        at[1:][again] = self.rows[AGAIN]
        return at


@dataclass
class QualityModel:
    """Word vectors and the network on top of them; `score` gives the probability of label 1."""

    rows: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pool(self, text: str, places: Places) -> np.ndarray:
        """The mean vector of the text's words; zero for a text without words."""
        words = WORDS.findall(text)
        if not words:
            return np.zeros(self.vectors.shape[1], np.float32)
        at = places.of(words)
        total = np.zeros(self.vectors.shape[1])
        for start in range(0, len(at), 65536):
            total += self.vectors[at[start : start + 65536]].sum(0)
        return total / len(at)

    def logit(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.centre) / self.spread @ w1 + b1, 0) @ w2 + b2

    def scorer(self) -> Callable[[str], float]:
        places = Places(self.rows)

        def score(text: str) -> float:
            z = float(self.logit(self.pool(text, places))) / self.temperature
            return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))

        return score

    def score(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; null and empty texts are scored as no words."""
        return score_column(text, self.scorer)


def word_vectors(texts: list[list[str]], dimensions: int, window: int, least: int) -> tuple[dict[str, int], np.ndarray]:
    """Random-indexing vectors of the words found `least` times or more, and of the shapes."""
    counts = Counter(w for words in texts for w in words)
    names = sorted(w for w, c in counts.items() if c >= least) + sorted({AGAIN, *map(shape, counts)})
    rows = {w: i for i, w in enumerate(names)}
    index = np.zeros((len(names) + 1, dimensions), np.float32)
    for name, i in rows.items():
        for k in range(4):
            h = xxhash.xxh64_intdigest(name, k)
            index[i, h % dimensions] += 1 if h >> 40 & 1 else -1
    places, found = Places(rows), np.zeros_like(index)
    gap = np.full(window, len(names))  # keeps windows within one text
    at = np.concatenate([gap, *(part for words in texts for part in (places.of(words), gap))])
    for step in range(1, window + 1):
        pairs, times = np.unique(at[:-step] * len(index) + at[step:], return_counts=True)
        a, b = np.divmod(pairs, len(index))
        for d in range(dimensions):
            found[:, d] += np.bincount(a, times * index[b, d], len(index))
            found[:, d] += np.bincount(b, times * index[a, d], len(index))
    found[-1] = 0
    return rows, found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def train(texts: list[str], labels: list[int], dimensions: int = 48, window: int = 2, least: int = 20,
          hidden: int = 16, steps: int = 600, seed: int = 7) -> QualityModel:
    """Fit the classifier. Every fifth text sets the temperature and doesn't train the network."""
    rows, vectors = word_vectors([WORDS.findall(t) for t in texts], dimensions, window, least)
    zero = [np.zeros((dimensions, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(())]
    model = QualityModel(rows, vectors, np.zeros(dimensions), np.ones(dimensions), zero)
    if not texts:
        return model
    places, y = Places(rows), np.array(labels, float)
    pooled = np.stack([model.pool(t, places) for t in texts])
    model.centre, model.spread = pooled.mean(0), pooled.std(0) + 1e-6
    held = np.arange(len(y)) % 5 == 4
    x, target = (pooled[~held] - model.centre) / model.spread, y[~held]
    random = np.random.default_rng(seed)
    layers = [random.normal(0, (2 / dimensions) ** 0.5, (dimensions, hidden)), np.zeros(hidden),
              random.normal(0, hidden**-0.5, hidden), np.array(np.log((target.mean() + 0.01) / (1.01 - target.mean())))]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        before = x @ layers[0] + layers[1]
        active = np.maximum(before, 0)
        error = (1 / (1 + np.exp(-(active @ layers[2] + layers[3]))) - target) / len(target)
        back = np.outer(error, layers[2]) * (before > 0)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(0), active.T @ error + 1e-4 * layers[2], error.sum()]
        for i, slope in enumerate(slopes):  # Adam
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            layers[i] = layers[i] - 0.01 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    model.layers = layers
    if held.any():
        z, truth = model.logit(pooled[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -z, z) / t).mean()
        model.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return model
