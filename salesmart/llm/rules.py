"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per failed
rule; policies, which choose the rules that reject a document, are applied to the bits afterwards, so
a changed policy or a report on what each rule costs needs no second pass over the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import map_batches, text_column, utf8

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_shouted",
)

# Rule name -> SQL condition over the measurements that a failing document meets. A rule's bit is
# its place in this list: append new rules, never reorder.
RULES = {
    "too_short": "n_words < 20",
    "repeats_itself": "100 * n_repeat_words > 30 * n_words",
    "symbol_noise": "10 * n_symbols > 3 * n_words",
    "shouting": "n_words >= 20 AND 2 * n_upper > word_chars",
    "exclamations": "10 * n_shouted > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of the rules that reject a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_short", "repeats_itself"))
STANDARD = Policy("standard", 1, tuple(RULES))


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words that lie in a window of `window` words found at least twice, first finds included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled, factor = np.zeros(n, np.uint64), 1
    for k in range(window):
        rolled += code[k : k + n] * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 % (1 << 64)
    order = np.argsort(rolled, kind="stable")
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edge[again] += 1
    edge[again + window] -= 1
    return int((np.cumsum(edge) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The `MEASURES` of one UTF-8 text. Words lie between ASCII white space."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined.translate(None, CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        text.count(b"!"),
    )


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, the measurements and `failed`, a bitmask of failed rules, for every row of `docs`.

    A null or empty text has no words: it measures 0 throughout and fails `too_short`. Rows are
    returned as often as they occur; other columns of `docs` are ignored.
    """

    def start():
        def batch(ids: pa.Array, texts: pa.Array):
            return ids, *np.array([measure(t) for t in utf8(texts)], np.int64).reshape(-1, len(MEASURES)).T

        return batch

    schema = "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)
    columns = [text_column(docs, id_col).cast("long"), text_column(docs, text_col)]
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return map_batches(docs, columns, start, schema).withColumn("failed", failed.cast("long"))


def rejected_by(policy: Policy) -> Column:
    """Whether a ledger row fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of a policy costs: `rule`, documents that `failed` it, that fail it `alone`
    (dropping the rule keeps them), and `rejected` by the policy as a whole.

    Documents are first counted per combination of failed rules, so the report reads the ledger once.
    """
    combinations = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    one = {rule: 1 << list(RULES).index(rule) for rule in policy.rules}
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(b).alias("bit")) for r, b in one.items()]))
    return (
        combinations.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("alone"),
            F.sum(F.when(F.col("bits") != 0, F.col("count")).otherwise(0)).alias("rejected"),
        )
    )
