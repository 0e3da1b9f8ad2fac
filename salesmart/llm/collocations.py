"""Phrases whose words stand together more often than their parts lead one to expect.

Every run of words gets a fingerprint: tasks hash a text's words once and read the fingerprint of any run
off the prefix sums of a polynomial, as Rabin and Karp do for strings. Fingerprints are counted by a shuffle
that also carries a pointer to a text where each occurs. Only frequent phrases are ever written out, by reading
the texts pointed to. A second fingerprint travels along: where it differs between occurrences of one
fingerprint, different phrases share it, and these are counted again by their text.
"""

from __future__ import annotations

import string
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.rows import text_column
from salesmart.operators.joins import broadcast_if_small
from salesmart.session import materialize, work_dir

# Sizes of phrases counted in one reading of the texts. A phrase is counted only if the phrases of the
# reading before that lie in it are frequent, since no phrase is more frequent than its parts.
READINGS = ((1,), (2,), (3, 4))
# Words hashed together in a task, and distinct words whose hashes it remembers.
CHUNK = 1 << 19
REMEMBERED = 300_000
# Bits, as a power of 2, of the table that tells which fingerprints are frequent. It may say yes by
# mistake, which costs time but changes no result.
TABLE_BITS = 26
# Odd bases of the two polynomials, and their inverses modulo 2^64.
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in BASES], np.uint64)

BREAK = b"."
_BYTES = bytes(ord(BREAK) if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if chr(b) in string.ascii_uppercase else b for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words between spaces and tabs, A-Z lower-cased, with a `BREAK` where a piece ends."""
    return text.translate(_BYTES).replace(BREAK, b" . ").split()


class Vocabulary(dict):
    """Numbers of words, with two hashes of each; number 0 is the break."""

    def __init__(self):
        super().__init__({BREAK: 0})
        self._hashes = array("Q", (0, 0))

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        both = xxhash.xxh3_128_intdigest(word)
        self._hashes.extend((both & 0xFFFFFFFFFFFFFFFF, both >> 64))
        return number

    def hashes(self) -> np.ndarray:
        """A row of two hashes for each number."""
        return np.array(self._hashes, np.uint64).reshape(-1, 2)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """`base` to the 0th, 1st, ... power, modulo 2^64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Runs:
    """Fingerprints of all runs of words in one language's texts."""

    def __init__(self, lang: str, ids: np.ndarray, hashes: np.ndarray):
        self.lang, self.length = lang.encode(), len(ids)
        self.breaks = np.concatenate([[0], np.cumsum(ids == 0)])
        self.sums, self.back = [], []
        for k in range(2):
            terms = hashes[ids, k] * powers(BASES[k], len(ids))
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)]))
            self.back.append(powers(INVERSES[k], len(ids)))

    def starts(self, size: int) -> np.ndarray:
        """Where runs of `size` words start that no break cuts."""
        return np.flatnonzero(self.breaks[size:] == self.breaks[: max(0, self.length + 1 - size)])

    def fingerprints(self, at: np.ndarray, size: int, k: int = 0) -> np.ndarray:
        """Fingerprints by polynomial `k` of the runs that start `at`; languages have different ones."""
        return (self.sums[k][at + size] - self.sums[k][at]) * self.back[k][at] + np.uint64(xxhash.xxh64_intdigest(self.lang, k))


def in_table(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether fingerprints are in a table of bits."""
    at = prints >> np.uint64(64 - TABLE_BITS)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_table(prints: DataFrame) -> np.ndarray:
    """The table of bits of all `print` values; 8 MB, however many there are."""
    at = F.shiftrightunsigned("print", 64 - TABLE_BITS)
    cells = prints.groupBy(F.shiftright(at, 6).alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch], keep_words: bool = False) -> Iterator[tuple[Runs, np.ndarray, np.ndarray, list]]:
    """The runs of some texts of one language, with the texts' keys and first words, and their words if kept."""
    vocabulary, waiting, held = Vocabulary(), defaultdict(lambda: ([], [], [])), 0

    def ready() -> Iterator[tuple[Runs, np.ndarray, np.ndarray, list]]:
        hashes = vocabulary.hashes()
        while waiting:
            lang, (keys, ids, words) = waiting.popitem()
            starts = np.cumsum([0, *map(len, ids)])[:-1]
            yield Runs(lang, np.concatenate(ids), hashes), np.array(keys, np.int64), starts, words

    for batch in batches:
        for lang, key, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2].cast(pa.binary())):
            words = [*words_of(text.as_py()), BREAK]
            keys, ids, kept = waiting[lang]
            keys.append(key)
            ids.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
            held += len(words)
            if keep_words:
                kept += words
            if held > CHUNK:
                yield from ready()
                held = 0
                if len(vocabulary) > REMEMBERED:
                    vocabulary = Vocabulary()
    yield from ready()


def _masked(prints: np.ndarray, bits: int) -> np.ndarray:
    return prints >> np.uint64(64 - bits) << np.uint64(64 - bits)


def _candidates(runs: Runs, sizes: tuple[int, ...], inner: int, table: np.ndarray | None, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each size the starts of its runs whose parts of `inner` words are all in the table."""
    if table is not None:
        good = np.zeros(runs.length + 1, np.int64)
        at = runs.starts(inner)
        good[at + 1] = in_table(table, _masked(runs.fingerprints(at, inner), bits))
        good = np.cumsum(good)
    for size in sizes:
        at = runs.starts(size)
        if table is not None:
            parts = size - inner + 1
            at = at[good[at + parts] - good[at] == parts]
        yield size, at


def count_runs(texts: DataFrame, sizes: tuple[int, ...], inner: int, table, bits: int, least: int) -> DataFrame:
    """Fingerprints of runs of `sizes` words that occur `least` times: `size`, `print`, `n`, `doc` (the key of a
    text that holds it), and whether it is `mixed`, shared by different phrases. Size 0 counts a language's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, keys, starts, _ in _chunks(batches):
            for size, at in _candidates(runs, sizes, inner, table and table.value, bits):
                if size == 1 and len(at):
                    yield _rows(0, runs.fingerprints(at[:1], 0), [len(at)], keys[:1], [0], [0])
                if len(at):
                    prints = _masked(runs.fingerprints(at, size), bits)
                    order = np.argsort(prints)
                    prints, second = prints[order], runs.fingerprints(at[order], size, 1).view(np.int64)
                    first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
                    held_by = keys[np.searchsorted(starts, at[order[first]], "right") - 1]
                    yield _rows(size, prints[first], np.diff(np.append(first, len(at))), held_by,
                                np.minimum.reduceat(second, first), np.maximum.reduceat(second, first))

    def _rows(size: int, prints: np.ndarray, *numbers) -> pa.RecordBatch:
        columns = [np.full(len(prints), size, np.int32), prints.view(np.int64), *(np.asarray(c, np.int64) for c in numbers)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "print", "n", "doc", "low", "high"])

    counted = texts.mapInArrow(run, "size int, print long, n long, doc long, low long, high long").groupBy("size", "print").agg(
        F.sum("n").alias("n"), F.min("doc").alias("doc"), F.min("low").alias("low"), F.max("high").alias("high"))
    return counted.where((F.col("n") >= least) | (F.col("size") == 0)).select("size", "print", "n", "doc", (F.col("low") != F.col("high")).alias("mixed"))


def read_phrases(texts: DataFrame, found: DataFrame, bits: int) -> DataFrame:
    """`lang`, `phrase`, `size` and `n` of counted fingerprints, from the texts that they point to.

    The smallest key of a text is kept as pointer, so all pointers lead to few texts and only these are
    read out. They are hashed once more to find each phrase; a text that merely shares a key has none.
    """
    wanted = found.groupBy("doc").agg(F.collect_list(F.struct("size", "print", "n")).alias("found"))
    few = texts.join(broadcast_if_small(wanted.select("doc")), "doc", "left_semi").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                alone = pa.RecordBatch.from_arrays([[row["lang"]], [0], pa.array([row["text"]])], names=["lang", "doc", "text"])
                runs, _, _, words = next(_chunks(iter([alone]), keep_words=True))
                out = [("", 0, f["n"]) for f in row["found"] if f["size"] == 0]
                for size in {f["size"] for f in row["found"]} - {0}:
                    counts = {f["print"]: f["n"] for f in row["found"] if f["size"] == size}
                    at = runs.starts(size)
                    prints, first = np.unique(_masked(runs.fingerprints(at, size), bits).view(np.int64), return_index=True)
                    there = np.isin(prints, np.fromiter(counts, np.int64))
                    out += [(b" ".join(words[i : i + size]).decode(), size, counts[p])
                            for p, i in zip(prints[there].tolist(), at[first[there]].tolist())]
                phrases, sizes, counts = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(row["lang"]), len(out)), pa.array(phrases, pa.string()),
                                                  pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], names=["lang", "phrase", "size", "n"])

    return few.join(wanted, "doc").select("lang", "text", "found").mapInArrow(run, "lang string, phrase string, size int, n long")


def recount(texts: DataFrame, mixed: DataFrame, bits: int, least: int) -> DataFrame:
    """Exact counts of the phrases that share their fingerprint with others, by their text."""
    sizes = tuple(s for group in READINGS for s in group)
    table = texts.sparkSession.sparkContext.broadcast(frequent_table(mixed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, _, _, words in _chunks(batches, keep_words=True):
            for size in sizes:
                at = runs.starts(size)
                prints = _masked(runs.fingerprints(at, size), bits)
                hit = in_table(table.value, prints)
                counts = Counter((int(p), b" ".join(words[i : i + size])) for p, i in zip(prints[hit].view(np.int64), at[hit].tolist()))
                if counts:
                    columns = [pa.array([p for p, _ in counts], pa.int64()), pa.repeat(pa.scalar(runs.lang.decode()), len(counts)),
                               pa.array([w for _, w in counts], pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.repeat(pa.scalar(size, pa.int32()), len(counts))], names=["print", "lang", "phrase", "n", "size"])

    counted = texts.mapInArrow(run, "print long, lang string, phrase string, n long, size int")
    exact = counted.join(mixed.select("size", "print"), ["size", "print"], "left_semi").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return exact.where(F.col("n") >= least).select("lang", "phrase", "size", "n")


def frequent_phrases(docs: DataFrame, least: int = 30, bits: int = 64) -> DataFrame:
    """`lang`, `phrase`, `size` in words and `n`, its occurrences, of all phrases of up to 4 words that
    occur at least `least` times in their language. Size 0, an empty phrase, counts all words.

    `bits` is the fingerprints' length; fewer make more phrases share one, but change no result.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "collocations")
    lang = F.coalesce(text_column(docs, "lang").cast("string"), F.lit("und"))
    text = F.coalesce(text_column(docs, "text"), F.lit(""))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang, text).alias("doc"), text.alias("text"))
    found, table, inner = [], None, 0
    for number, sizes in enumerate(READINGS):
        found.append(materialize(count_runs(texts, sizes, inner, table, bits, least), f"{folder}/runs-{number}"))
        inner = sizes[-1]
        if number < len(READINGS) - 1:
            table = spark.sparkContext.broadcast(frequent_table(found[-1].where("size > 0")))
    runs = spark.read.parquet(*[f"{folder}/runs-{i}" for i in range(len(READINGS))])
    phrases = read_phrases(texts, runs.where("not mixed or size = 0"), bits)
    mixed = runs.where("mixed and size > 0")
    if not mixed.isEmpty():
        phrases = phrases.unionByName(recount(texts, mixed, bits, least))
    return materialize(phrases, f"{folder}/phrases")


def _parts(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80, bits: int = 64) -> DataFrame:
    """Each language's `top` phrases of 2 to 4 words by score, with `rank` from 1.

    `a` counts the phrase, `l` and `r` the two parts of the cut that separates it best, `n` all words of
    the language; the score is a over the mean of l and r, in millionths, rounded down. A phrase is left out
    if a longer one that holds it has `covered_percent` of its occurrences or more. `docs` has `text` and
    `lang`: null text counts as empty, null lang as `und`, repeated rows as further texts. Equal scores
    are ranked by count, then by the phrase's bytes. A table without frequent phrases gives no rows.
    """
    known = frequent_phrases(docs, least, bits)
    counts = known.where("size > 0").select("lang", "phrase", "n")
    long_enough = known.where("size > 1").select("lang", F.col("phrase").alias("whole"), "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = long_enough.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "whole", "size", "a", "k", _parts(F.col("words"), F.lit(1), F.col("k")).alias("first"),
                       _parts(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    scored = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(10,0)") * F.col("a").cast("decimal(20,0)"), (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    best = scored.groupBy("lang", "whole", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: _parts(F.col("words"), start, length))))
    longer = long_enough.where("size > 2").select("lang", "a", F.explode(inside).alias("whole")).groupBy("lang", "whole").agg(F.max("a").alias("most"))
    covered = longer.alias("o").join(best.select("lang", "whole", "a").alias("b"), ["lang", "whole"]).where(F.expr(f"100 * most >= {covered_percent} * a"))
    own = best.join(covered.select("lang", "whole"), ["lang", "whole"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "whole")
    ranked = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = broadcast_if_small(known.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n")))
    return ranked.join(words, "lang").select("lang", "rank", F.col("whole").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
