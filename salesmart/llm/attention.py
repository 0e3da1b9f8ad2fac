"""A small causal self-attention language model over subword ids, in numpy.

The model reads windows that overlap by half: each window scores its second half and uses the first
as context, so every token is scored once with at least half a window before it. An id is predicted in
two steps, its class and its place in the class. Classes have about the same share of the corpus:
frequent ids have one of their own, and only rare ids need the second step. The corpus counts of the
ids are the steps' priors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

HALF = 16
WINDOW = 2 * HALF
# The ids just before a goal that the hidden layer sees one by one; attention covers the whole window.
LATEST = 3
# A class ends at this share of the corpus, or at this many ids.
CLASS_SHARE, CLASS_IDS = 1 / 128, 1024
MASKED = np.float32(-1e9)
# How strongly weights are drawn to zero, in ids of the corpus: small corpora need it, large ones outweigh it.
DRAWN = 16
# Exponents below this don't overflow, so that no maximum need be taken off first.
SAFE = 60


def lay_out(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of ids in one stream: inputs, the id to predict at each place, and where windows start.

    A text is preceded and followed by `end`. Places between texts hold `end + 1` as input, which
    stands for nothing before the text, and -1 as goal. A window's second half holds the goals it scores.
    """
    sizes = [(len(ids) // HALF + 2) * HALF for ids in texts]
    inputs, goals = np.full(sum(sizes), end + 1), np.full(sum(sizes), -1)
    starts, at = [], 0
    for ids, size in zip(texts, sizes):
        first = at + HALF
        inputs[first], inputs[first + 1 : first + 1 + len(ids)] = end, ids
        goals[first : first + len(ids)], goals[first + len(ids)] = ids, end
        starts.append(np.arange(at, at + size - HALF, HALF))
        at += size
    return inputs, goals, np.concatenate(starts)


def cut(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(stream, WINDOW)[starts]


def overlapping(rows: np.ndarray) -> np.ndarray:
    """Windows of rows, each starting half a window after the one before, as a view."""
    line, item = rows.strides
    shape = len(rows) // HALF - 1, WINDOW, rows.shape[1]
    return np.lib.stride_tricks.as_strided(rows, shape, (HALF * line, line, item), writeable=False)


def class_starts(counts: np.ndarray) -> np.ndarray:
    """Where each class of ids begins, for the ids' counts in falling order; then their number."""
    most, starts, held = counts.sum() * CLASS_SHARE, [], np.inf
    for i, n in enumerate(counts.tolist()):
        if held + n > most or i - starts[-1] >= CLASS_IDS:
            starts.append(i)
            held = 0
        held += n
    return np.array([*starts, len(counts)])


def _softmax(scores: np.ndarray) -> np.ndarray:
    if scores.max() > SAFE:
        scores -= scores.max(-1, keepdims=True)
    np.exp(scores, out=scores)
    # A product with ones adds up short rows faster than a sum along them.
    width = scores.shape[-1]
    scores /= (scores.reshape(-1, width) @ np.ones((width, 1), np.float32)).reshape(*scores.shape[:-1], 1)
    return scores


@dataclass
class AttentionModel:
    """`parts`: embeddings, query, key and value maps, distance weights, hidden layer, output maps.

    Ids are numbered by falling count (`numbers`). Those never counted share the number after the
    last; nothing can be learned about them, so each has a fixed log probability, `unseen`, and the
    others share the rest, whose log is `seen`.
    """

    end: int
    numbers: np.ndarray
    starts: np.ndarray
    prior: np.ndarray
    inner: np.ndarray
    unseen: float
    seen: float
    drawn: np.float32
    parts: dict[str, np.ndarray]

    @classmethod
    def start(cls, vocabulary: int, counts: np.ndarray, width: int = 16, hidden: int = 64, seed: int = 7) -> AttentionModel:
        """An untrained model, which predicts ids by their counts. Id `vocabulary` ends a text."""
        counts = np.array(counts, float)
        counts[vocabulary] = max(1, counts[vocabulary])
        order = np.argsort(-counts, kind="stable")
        known = int((counts > 0).sum())
        numbers = np.full(vocabulary + 2, known)
        numbers[order[:known]], numbers[vocabulary + 1] = np.arange(known), known + 1
        held = counts[order[:known]]
        starts = class_starts(held)
        mass = np.add.reduceat(held, starts[:-1])
        missing = len(counts) - known
        new = known / (held.sum() + known) if missing else 0.0
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.normal(0, shape[0] ** -0.5, shape)).astype(np.float32)
        parts = {"embed": random.normal(0, 0.5, (known + 2, width)).astype(np.float32), "q": normal(width, width), "k": normal(width, width),
                 "v": normal(width, width), "near": np.zeros(WINDOW, np.float32), "in": normal((LATEST + 1) * width, hidden),
                 "bias": np.zeros(hidden, np.float32), "out": np.zeros((hidden, len(mass)), np.float32),
                 "down": normal(hidden, width), "member": np.zeros((known, width), np.float32)}
        parts["embed"][known] = 0
        return cls(vocabulary, numbers, starts, np.log(mass / mass.sum()).astype(np.float32),
                   np.log(held / np.repeat(mass, np.diff(starts))).astype(np.float32),
                   float(np.log(new / missing)) if missing else 0.0, float(np.log1p(-new)), np.float32(DRAWN / max(held.sum(), 1000 * DRAWN)), parts)

    def copy(self) -> AttentionModel:
        return replace(self, parts={name: part.copy() for name, part in self.parts.items()})

    def count(self, texts: list[np.ndarray]) -> np.ndarray:
        """How often the texts bring each row of the embeddings."""
        found = np.bincount(self.numbers[np.concatenate(texts)], minlength=len(self.parts["embed"]))
        found[self.numbers[[self.end, self.end + 1]]] += len(texts)
        return found

    def changes(self, before: AttentionModel, seen: np.ndarray) -> np.ndarray:
        """What training changed since `before`, times the ids `seen`, and these: sums over models
        can be given to `change`."""
        weights = {name: seen[:, None] if name == "embed" else seen.sum() for name in self.parts}
        moved = [((part - before.parts[name]) * weights[name]).ravel() for name, part in self.parts.items()]
        return np.concatenate([*moved, seen]).astype(np.float32)

    def change(self, sums: np.ndarray) -> None:
        """Move each part by the weighted mean of the models' changes."""
        seen, at = sums[-len(self.parts["embed"]) :], 0
        for name, part in self.parts.items():
            weight = np.maximum(seen, 1)[:, None] if name == "embed" else seen.sum()
            part += (sums[at : at + part.size].reshape(part.shape) / weight).astype(np.float32)
            at += part.size

    def _mask(self) -> np.ndarray:
        distance = np.arange(HALF)[:, None] + HALF - np.arange(WINDOW)[None]
        return np.where(distance >= 0, self.parts["near"][np.maximum(distance, 0)], MASKED)

    def _shared(self, goals: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, slice]]]:
        """The goals' classes; and for each class of several ids, which goals it has and its ids."""
        classes = np.searchsorted(self.starts, goals, "right") - 1
        sizes = np.diff(self.starts)
        several = np.flatnonzero((goals >= 0) & (goals < self.starts[-1]) & (sizes[np.minimum(classes, len(sizes) - 1)] > 1))
        several = several[np.argsort(classes[several], kind="stable")]
        turns = np.flatnonzero(np.diff(classes[several])) + 1
        groups = np.split(several, turns) if len(several) else []
        return classes, ((rows, slice(*self.starts[classes[rows[0]] :][:2])) for rows in groups)

    def scoring_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What scoring looks up by number: query, key and embedding side by side; and values."""
        p = self.parts
        query = p["embed"] @ p["q"] / np.float32(p["embed"].shape[1] ** 0.5)
        return np.concatenate([query, p["embed"] @ p["k"], p["embed"]], 1), p["embed"] @ p["v"]

    def log10_probabilities(self, texts: list[np.ndarray], tables: tuple[np.ndarray, np.ndarray], batch: int = 512) -> np.ndarray:
        """The log10 probability of every id of the texts in order, each text's end included.

        `tables` are the model's `scoring_tables`. Every half window is looked up once; the windows are
        overlapping views of the rows found.
        """
        inputs, goals, _ = lay_out(texts, self.end)
        inputs, real = self.numbers[inputs], goals >= 0
        goals = np.where(real, self.numbers[goals], -1)
        rows, value = tables
        p, width, mask = self.parts, value.shape[1], self._mask()
        found = np.zeros(len(goals), np.float32)
        for at in range(HALF, len(goals), batch * HALF):
            some = slice(at, min(at + batch * HALF, len(goals)))
            ids, goal = inputs[at - HALF : some.stop], goals[some]
            seen = rows.take(ids, axis=0)
            windows, values = overlapping(seen), overlapping(value.take(ids, axis=0))
            scores = np.matmul(windows[:, HALF:, :width], windows[:, :, width : 2 * width].transpose(0, 2, 1))
            scores += mask
            mixed = np.matmul(_softmax(scores), values).reshape(-1, width)
            latest = [seen[HALF - i : len(seen) - i, 2 * width :] for i in range(LATEST)]
            hidden = np.concatenate([*latest, mixed], 1) @ p["in"]
            hidden += p["bias"]
            logits = np.maximum(hidden, 0, out=hidden) @ p["out"]
            logits += self.prior
            classes, groups = self._shared(goal)
            own = logits[np.arange(len(goal)), np.clip(classes, 0, logits.shape[1] - 1)]
            found[some] = own - _log_sum(logits) + self.seen
            low = hidden @ p["down"]
            for which, ids in groups:
                inner = low[which] @ p["member"][ids].T + self.inner[ids]
                own = inner[np.arange(len(which)), goal[which] - ids.start]
                found[at + which] += own - _log_sum(inner)
            found[some][goal == self.starts[-1]] = self.unseen
        return found[real] / np.float32(np.log(10))

    def train(self, texts: list[np.ndarray], steps: int | None = None, batch: int = 192, rate: float = 0.01, seed: int = 7,
              state: dict | None = None) -> None:
        """Fit the model to texts of ids by Adam: over `steps` batches of random windows, whose pace
        falls in the second half, or over every window once. `state` carries Adam's means on."""
        if not texts:
            return
        inputs, goals, starts = lay_out(texts, self.end)
        inputs, goals = self.numbers[inputs], np.where(goals >= 0, self.numbers[goals], -1)
        random, state = np.random.default_rng(seed), {} if state is None else state
        if steps is None:
            random.shuffle(starts)
            for at in range(0, len(starts), batch):
                some = starts[at : at + batch]
                self._step(inputs, goals, some, rate * len(some) / batch, state)
        else:
            for step in range(1, steps + 1):
                self._step(inputs, goals, random.choice(starts, batch), rate * min(1, 2 - 2 * step / steps), state)

    def _step(self, inputs: np.ndarray, goals: np.ndarray, starts: np.ndarray, rate: float, state: dict) -> None:
        """One step of Adam. Embeddings and members move only in the rows that the windows touch."""
        p = self.parts
        for name, found in self.slopes(cut(inputs, starts), cut(goals, starts)[:, HALF:]).items():
            if name not in state:
                state[name] = [0, np.zeros_like(p[name]), np.zeros_like(p[name])]
            state[name][0] += 1
            step, means, squares = state[name]
            pace, scale = np.float32(rate / (1 - 0.9**step)), np.float32(1 / (1 - 0.99**step))
            for rows, slope in found:
                slope += self.drawn * p[name][rows]
                mean = means[rows] + np.float32(0.1) * (slope - means[rows])
                square = squares[rows] + np.float32(0.01) * (slope * slope - squares[rows])
                means[rows], squares[rows] = mean, square
                p[name][rows] -= pace * mean / (np.sqrt(square * scale) + np.float32(1e-8))

    def slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, list[tuple]]:
        """How the mean loss over the goals `y` of the windows `x`, both as numbers, changes with each part.

        Each part has a list of rows and their slopes; the loss doesn't change with its other rows.
        """
        p, width = self.parts, self.parts["embed"].shape[1]
        scale, goal = np.float32(width**-0.5), y.ravel()
        seen = p["embed"].take(x, axis=0)
        now = seen[:, HALF:]
        flat, here = seen.reshape(-1, width), np.ascontiguousarray(now).reshape(-1, width)
        query = (here @ (p["q"] * scale)).reshape(now.shape)
        keys, values = (flat @ p["k"]).reshape(seen.shape), (flat @ p["v"]).reshape(seen.shape)
        scores = np.matmul(query, keys.transpose(0, 2, 1))
        scores += self._mask()
        weights = _softmax(scores)
        layers = np.concatenate([*(seen[:, HALF - i : WINDOW - i] for i in range(LATEST)), np.matmul(weights, values)], 2)
        layers = layers.reshape(-1, layers.shape[2])
        hidden = np.maximum(layers @ p["in"] + p["bias"], 0)
        error = _softmax(hidden @ p["out"] + self.prior)
        classes, groups = self._shared(goal)
        real = (goal >= 0) & (goal < self.starts[-1])
        share = np.float32(1 / max(1, real.sum()))
        error[np.flatnonzero(real), classes[real]] -= 1
        error *= (real * share)[:, None]
        g, members = {"out": hidden.T @ error}, []
        back, low, to_low = error @ p["out"].T, hidden @ p["down"], np.zeros((len(goal), width), np.float32)
        for which, ids in groups:
            lows, member = low[which], p["member"][ids]
            inner = _softmax(lows @ member.T + self.inner[ids])
            inner[np.arange(len(which)), goal[which] - ids.start] -= 1
            inner *= share
            members.append((ids, inner.T @ lows))
            to_low[which] = inner @ member
        g["down"] = hidden.T @ to_low
        back += to_low @ p["down"].T
        back *= hidden > 0
        g["in"], g["bias"] = layers.T @ back, back.sum(0)
        into = (back @ p["in"].T).reshape(len(x), HALF, -1)
        mixed = into[:, :, LATEST * width :]
        to_weights = np.matmul(mixed, values.transpose(0, 2, 1))
        to_weights -= (weights * to_weights).sum(-1, keepdims=True)
        to_scores = np.multiply(weights, to_weights, out=to_weights)
        to_values = np.matmul(weights.transpose(0, 2, 1), mixed).reshape(-1, width)
        to_query = np.matmul(to_scores, keys).reshape(-1, width) * scale
        to_keys = np.matmul(to_scores.transpose(0, 2, 1), query).reshape(-1, width)
        distance = np.maximum(np.arange(HALF)[:, None] + HALF - np.arange(WINDOW)[None], 0)
        g["near"] = np.bincount(distance.ravel(), to_scores.sum(0).ravel(), WINDOW).astype(np.float32)
        g["q"], g["k"], g["v"] = here.T @ to_query, flat.T @ to_keys, flat.T @ to_values
        to_seen = (to_keys @ p["k"].T + to_values @ p["v"].T).reshape(seen.shape)
        to_seen[:, HALF:] += (to_query @ p["q"].T).reshape(now.shape)
        for i in range(LATEST):
            to_seen[:, HALF - i : WINDOW - i] += into[:, :, i * width : (i + 1) * width]
        ids, at = np.unique(x, return_inverse=True)
        columns = to_seen.reshape(-1, width).T
        embed = np.stack([np.bincount(at.ravel(), column, len(ids)) for column in columns], 1).astype(np.float32)
        return {name: [(slice(None), slope)] for name, slope in g.items()} | {"member": members, "embed": [(ids, embed)]}


def _log_sum(scores: np.ndarray) -> np.ndarray:
    """The log of each row's sum of exponentials; changes `scores`."""
    top = scores.max(1, keepdims=True) if scores.max() > SAFE else np.zeros((1, 1), np.float32)
    sums = np.exp(np.subtract(scores, top, out=scores), out=scores) @ np.ones(scores.shape[1], np.float32)
    return np.log(np.maximum(sums, 1e-30)) + top[:, 0]
