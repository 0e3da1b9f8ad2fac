"""Language-model scores of documents.

A small causal attention model gives each word's probability, over the word's subword ids in their
context. Beside it stands the probability by the word's share of the corpus alone. Word and id counts
come from all training documents, and so do the attention weights: after a start on a few texts, tasks
fit copies of the model to all windows of their documents, and the copies are averaged.
"""

from __future__ import annotations

import secrets
from array import array
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.attention import AttentionModel
from salesmart.llm.bpe import SPLIT
from salesmart.llm.rows import map_batches, utf8
from salesmart.session import materialize, work_dir

# The end of a text, counted as a word; no word is empty.
END = b""
# Most frequent words whose counts every task holds; the others' are joined.
FREQUENT = 100_000
REMEMBERED = 300_000
LN10 = float(np.log(10))
# Documents scored together.
TOGETHER = 128
# Times the tasks' models are averaged while they read the training documents once.
ROUNDS = 4
# Numbers of a model summed in one row.
PIECE = 1 << 14


class Subwords(dict):
    """A lower-case word's packed subword ids, with the space before it; remembers frequent words."""

    def __init__(self, ranks: list[tuple[bytes, int]]):
        super().__init__()
        self.encode = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=dict(ranks), special_tokens={}).encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        ids = array("i", self.encode(" " + word.decode())).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text's words, and how many each word has."""
        parts = list(map(self.__getitem__, words))
        return np.frombuffer(b"".join(parts), np.int32), np.fromiter(map(len, parts), np.int64, len(parts)) // 4


def count_words(docs: DataFrame, ranks: list[tuple[bytes, int]]) -> DataFrame:
    """`word`, `id`, `n`: per batch of texts, the counts of its words, and of its subword ids
    (`word` null). Each text adds one end, the empty word and the id after the last."""

    def start():
        subwords, end = Subwords(ranks), len(ranks)

        def batch(texts):
            words: Counter = Counter()
            for text in utf8(texts):
                words.update(text.lower().split())
            ids = np.zeros(end + 1)
            ids[end] = len(texts)
            times = np.fromiter(words.values(), np.int64, len(words))
            names = list(words)
            for at in range(0, len(names), 65536):
                found, sizes = subwords.of(names[at : at + 65536])
                ids += np.bincount(found, np.repeat(times[at : at + 65536], sizes), end + 1)
            found = np.flatnonzero(ids)
            return (
                [*names, END, *[None] * len(found)],
                [*[None] * (len(names) + 1), *found.tolist()],
                np.concatenate([times, [len(texts)], ids[found]]).astype(np.int64),
            )

        return batch

    return map_batches(docs, [docs["text"]], start, "word binary, id int, n long")


def learn(model: AttentionModel, docs: DataFrame, ranks: list[tuple[bytes, int]], rate: float = 0.004) -> None:
    """Fit the model to every window of every text of `docs`, once.

    Each round reads its share of the documents where they lie. A task's changes count by the ids it
    read; those of an id's embedding by how often it read that id, so that what one task alone has
    seen isn't thinned out. Scores therefore depend a little on how Spark splits the documents into tasks.
    """
    for number in range(ROUNDS):
        share = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).select("text")
        pace = rate * (1 - number / ROUNDS)

        def fit(batches, pace=pace):
            subwords, own, state = Subwords(ranks), model.copy(), {}
            seen = np.zeros(len(own.parts["embed"]))
            for batch in batches:
                texts = list(utf8(batch.column(0)))
                for at in range(0, len(texts), TOGETHER):
                    ids = [subwords.of(text.lower().split())[0] for text in texts[at : at + TOGETHER]]
                    own.train(ids, rate=pace, state=state)
                    seen += own.count(ids)
            if seen.any():
                sums = own.changes(model, seen)
                pieces = [sums[at : at + PIECE].tobytes() for at in range(0, len(sums), PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "sums"])

        def add(batches):
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for piece, sums in zip(*(c.to_pylist() for c in batch.columns)):
                    totals[piece] = totals.get(piece, 0) + np.frombuffer(sums, np.float32).astype(float)
            found = [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())]
            yield pa.RecordBatch.from_arrays(found, ["piece", "sums"])

        schema = "piece int, sums binary"
        rows = share.mapInArrow(fit, schema).repartition("piece").mapInArrow(add, schema).collect()
        if rows:
            model.change(np.concatenate([np.frombuffer(r["sums"]) for r in sorted(rows, key=lambda r: r["piece"])]))


def score_documents(docs: DataFrame, training: Column, ranks: list[tuple[bytes, int]], sample: int = 1000) -> DataFrame:
    """Scores every row of `docs` (`doc_id`, `text`), learning from the rows where `training` holds.

    A-Z are lower-cased; tokens are the words between ASCII white space and one end. Returns
    `doc_id`, `n_tokens`, `n_known` (tokens found in training), `train_tokens`, `base_score` (log10
    probability by add-one word counts) and `score` (by the attention model alone). Null texts are
    empty. Rows are returned as often as they occur. The model starts on `sample` documents.
    """
    folder = work_dir(docs.sparkSession, "scores")
    chosen = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counted = materialize(count_words(chosen.where("training"), ranks), f"{folder}/batches")
    counts = counted.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts, f"{folder}/words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {bytes(r["word"]): r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toLocalIterator()}
    ids = np.zeros(len(ranks) + 1)
    for row in counted.where("id IS NOT NULL").groupBy("id").agg(F.sum("n").alias("n")).collect():
        ids[row["id"]] = row["n"]
    drawn = chosen.where("training").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    texts = chosen.where("training").join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").select("text").collect()
    model, subwords = AttentionModel.start(len(ranks), ids), Subwords(ranks)
    model.train([subwords.of((r["text"] or "").encode().lower().split())[0] for r in texts], steps=400)
    learn(model, chosen.where("training"), ranks)
    norm = float(np.log10(total + distinct + 1))

    def start():
        subwords, tables, key = Subwords(ranks), model.scoring_tables(), secrets.randbits(62)

        def batch(doc_ids, column):
            nonlocal key
            out, texts = [], list(utf8(column))
            for at in range(0, len(texts), TOGETHER):
                some = [text.lower().split() for text in texts[at : at + TOGETHER]]
                ids = [subwords.of(words)[0] for words in some]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) + 1
                scores = np.add.reduceat(model.log10_probabilities(ids, tables), np.cumsum(sizes) - sizes, dtype=np.float64)
                for words, score in zip(some, scores):
                    words.append(END)
                    n = np.fromiter(map(frequent.get, words, repeat(0)), np.int64, len(words))
                    times = n[n > 0] + 1.0
                    key = (key + 1) % (1 << 62)
                    out.append((key, len(words), len(times), np.log(times).sum() / LN10 - norm * len(times), score,
                                [words[i] for i in np.flatnonzero(n == 0).tolist()]))
            return doc_ids, *zip(*out)

        return batch

    schema = "doc_id long, key long, n_tokens long, known long, base double, score double, words array<binary>"
    first = materialize(map_batches(chosen, [chosen["doc_id"].cast("long"), chosen["text"]], start, schema), f"{folder}/first")
    rare = first.select("key", F.explode("words").alias("word")).join(counts, "word", "left")
    share = F.log10(F.coalesce("n", F.lit(0)) + 1) - F.lit(norm)
    rest = rare.groupBy("key").agg(F.count("n").alias("more"), F.sum(share).alias("base2"))
    return first.drop("words").join(rest, "key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base2", F.lit(0.0))).alias("base_score"),
        "score",
    )
