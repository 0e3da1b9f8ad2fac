"""A toxicity classifier: a factorization machine over hashed terms.

A document's features are the terms it holds, hashed into a fixed number of places: its words without
case and signs, and their first letters, which cover inflected forms. Besides a weight per feature the
machine learns a short vector per feature, whose products weigh pairs: an insult beside the mention of a
group counts for more than the two alone.

Most features have no weights. A feature gets them when the loss would fall by more than noise explains if
it had a weight of its own or one together with the features that already count. So the mention of a group
that is common in harmless texts is found once insults have weights.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column

from salesmart.llm.labelled import score_column

SIGNS = re.compile(r"[\W_]+")
REMEMBERED = 400_000
PREFIXES = (4, 5, 6)
# Places that terms are hashed into.
FEATURES = 1 << 20
# Weight of a copy of a text with most of its terms left out.
THINNED = 0.2


def terms(word: str) -> list[int]:
    """Features of a word's terms: the word itself and its beginnings."""
    core = SIGNS.sub("", word.lower())
    if not core:
        return []
    found = [core] + [f"{core[:n]}*" for n in PREFIXES if len(core) > n]
    return [xxhash.xxh64_intdigest(t) % FEATURES for t in found]


class Features(dict):
    """The features, by number, that a word brings; most words bring none."""

    def __init__(self, chosen: dict[int, int]):
        super().__init__()
        self.chosen = chosen

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.chosen[t] for t in terms(word) if t in self.chosen)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str) -> list[int]:
        return sorted({f for word in set(text.split()) for f in self[word]})


@dataclass
class ToxicityModel:
    """The machine's terms and weights; `score` gives the probability of label 1.

    `none` is the probability for texts without any of the terms: the share of label 1 among such texts and a harmless one.
    """

    chosen: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    none: float

    def pairs(self, x: np.ndarray) -> np.ndarray:
        """What the pairs of features in each row of `x` add."""
        return ((x @ self.factors) ** 2 - x @ self.factors**2).sum(1) / 2

    def scorer(self) -> Callable[[str], float]:
        features = Features(self.chosen)

        def score(text: str) -> float:
            at = features.of(text)
            if not at:
                return self.none
            v = self.factors[at]
            pairs = ((v.sum(0) ** 2).sum() - (v**2).sum()) / 2
            z = self.bias + self.weights[at].sum() + pairs
            return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))

        return score

    def score(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; null and empty texts are scored as no terms."""
        return score_column(text, self.scorer)


@dataclass
class Terms:
    """The features of many texts: text `row[i]` has feature `feature[i]`, each once."""

    row: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Terms:
        known: dict[str, list[int]] = {}
        found = [np.array(sorted({t for w in set(text.split()) for t in (known.get(w) or known.setdefault(w, terms(w)))}), np.int32)
                 for text in texts]
        return cls(np.repeat(np.arange(len(texts), dtype=np.int32), [len(f) for f in found]), np.concatenate([*found, np.zeros(0, np.int32)]))

    def matrix(self, texts: int, chosen: dict[int, int]) -> np.ndarray:
        """Texts by chosen features, true where a text has the feature."""
        column = np.full(FEATURES, -1)
        column[list(chosen)] = list(chosen.values())
        held = column[self.feature] >= 0
        x = np.zeros((texts, len(chosen)), bool)
        x[self.row[held], column[self.feature[held]]] = True
        return x

    def surprise(self, error: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """For every feature the sum of its texts' errors, in units of what chance would give."""
        total = np.bincount(self.feature, error[self.row], FEATURES)
        return np.abs(total) / np.sqrt(np.maximum(np.bincount(self.feature, noise[self.row], FEATURES), 1))


def train(texts: list[str], labels: list[int], rank: int = 4, least_surprise: float = 4.5, rounds: int = 4,
          steps: int = 300, seed: int = 7) -> ToxicityModel:
    """Fit the machine on whole texts, giving weights to more features in each round that finds any."""
    y, found, chosen = np.array(labels, np.int64), Terms.of(texts), {}
    model = fit(np.zeros((len(texts), 0), bool), y, chosen, rank, 0, seed)
    for _ in range(rounds):
        x = found.matrix(len(texts), chosen).astype(np.float32)
        p = 1 / (1 + np.exp(-np.clip(model.bias + x @ model.weights + model.pairs(x), -500, 500)))
        error, noise, beside = y - p, p * (1 - p), x @ model.weights
        beside = beside / max(1e-9, np.abs(beside).max(initial=0))
        new = np.maximum(found.surprise(error, noise), found.surprise(error * beside, noise * beside**2)) >= least_surprise
        new[list(chosen)] = False
        if not new.any():
            break
        chosen = {int(f): i for i, f in enumerate([*chosen, *np.flatnonzero(new)])}
        model = fit(found.matrix(len(texts), chosen), y, chosen, rank, steps, seed)
    return model


def fit(x: np.ndarray, y: np.ndarray, chosen: dict[int, int], rank: int, steps: int, seed: int) -> ToxicityModel:
    """The machine's weights for the chosen features of texts `x` with labels `y`."""
    # A text without any term counts as harmless until such texts show otherwise.
    bare = y[~x.any(1)]
    none = float(bare.sum() / (len(bare) + 1))
    # Texts that hold several telling terms hide what one of them means alone: thinned copies, of
    # small weight, keep a few of a text's terms.
    random = np.random.default_rng(seed)
    thin = np.concatenate([x & (random.random(x.shape, np.float32) < keep) for keep in (0.1, 0.3)])
    full = thin.any(1)
    weight = np.concatenate([np.ones(len(x)), np.full(full.sum(), THINNED)])
    x, y = np.concatenate([x, thin[full]]), np.concatenate([y, y, y])[np.concatenate([np.full(len(y), True), full])]
    # Texts with the same features count as one with a weight.
    if len(x) and len(chosen):
        _, first, where = np.unique(np.packbits(x, axis=1), axis=0, return_index=True, return_inverse=True)
        x = x[first].astype(np.float32)
    else:
        x, where = x[:1].astype(np.float32), np.zeros(len(x), int)
    toxic, times = (np.bincount(where.ravel(), n, len(x)).astype(np.float32) for n in (y * weight, weight))
    share = toxic.sum() / max(1, times.sum())
    parts = [np.log((share + 1e-3) / (1 - share + 1e-3)), np.zeros(len(chosen)), random.normal(0, 0.05, (len(chosen), rank))]
    parts = [np.array(p, np.float32) for p in parts]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        bias, w, v = parts
        summed = x @ v
        z = bias + x @ w + ((summed**2).sum(1) - x @ (v**2).sum(1)) / 2
        error = (times / (1 + np.exp(-np.clip(z, -80, 80))) - toxic) / times.sum()
        slopes = [error.sum(), x.T @ error + 1e-5 * w, x.T @ (error[:, None] * summed) - v * (x.T @ error)[:, None] + 1e-4 * v]
        for i, slope in enumerate(slopes):  # Adam
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope**2
            change = mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
            parts[i] = (parts[i] - 0.05 * change).astype(np.float32)
    return ToxicityModel(chosen, float(parts[0]), parts[1], parts[2], none)
