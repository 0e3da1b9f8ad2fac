"""How far each source's words stand from those of other sources and of its whole language.

Every term has a share in each source, with one occurrence added, in billionths and rounded down, so that
all figures are whole numbers and exact. The divergence of source p from source q is the sum of
(p - q)^2 / q over all terms of the language.

Pairs of sources are compared in a cube: two axes are blocks of sources, the third is blocks of terms. One
task owns a cell and gets the slices of both source blocks there, so its memory is bounded, however many
sources and terms there are; the cells' partial sums are then added along the axis of terms.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.rows import text_column, utf8
from salesmart.operators.joins import broadcast_if_small
from salesmart.session import materialize, work_dir

# Sources and terms along one side of a cell.
BLOCK_SOURCES = 32
BLOCK_TERMS = 16384
# Distinct terms that a task counts before it passes the counts on.
HELD = 1_000_000
SHARES = 1_000_000_000

# A-Z lower-cased, other ASCII but letters to spaces; bytes of other characters stay.
_TERM_BYTES = bytes(b if b > 127 or chr(b) in string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32
                    for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII, A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """`lang`, `source`, `term`, with its occurrences `n` and `docs`, the documents that hold it.

    Null text, lang and source count as empty. Counts are summed in each task first, so one term,
    language or source in many rows sends few of them through the shuffle.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, held) in counts.items():
                for at, part in enumerate(pa.array(n.keys(), pa.binary()).cast(pa.string()).slice(i, 65536) for i in range(0, len(n), 65536)):
                    rows = slice(at * 65536, at * 65536 + len(part))
                    numbers = [pa.array(np.fromiter(c, np.int64, len(n))[rows]) for c in (n.values(), map(held.__getitem__, n))]
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang), len(part)), pa.repeat(pa.scalar(source), len(part)), part, *numbers], schema=schema)
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), utf8(batch[2])):
                words = terms_of(text)
                n, held = counts[lang, source]
                n.update(words)
                held.update(set(words))
                if len(n) > HELD:
                    yield from flush()
            if sum(len(n) for n, _ in counts.values()) > HELD:
                yield from flush()
        yield from flush()

    def named(name: str) -> Column:
        return F.coalesce(text_column(docs, name).cast("string"), F.lit(""))

    rows = docs.select(named("lang").alias("a"), named("source").alias("b"), text_column(docs, "text").alias("c"))
    # Dealt by term alone: what is summed next, by source and over all sources, needs no other shuffle.
    counted = rows.mapInArrow(run, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    return counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def keep_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Counts of the terms in at least `least_docs` documents of their language, with `in_lang`, the
    term's occurrences there, and `first`, true in one row of each term."""
    term = Window.partitionBy("lang", "term")
    known = counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("in_lang"), F.sum("docs").over(term).alias("_docs"),
                          (F.min("source").over(term) == F.col("source")).alias("first"))
    return known.where(F.col("_docs") >= least_docs).drop("_docs")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, above 0, with one occurrence of each term added; exact at any size."""
    wide = "decimal(20,0)"
    up, low = (F.lit(SHARES).cast("decimal(10,0)") * (count + 1).cast(wide)), F.greatest(total + terms, F.lit(1)).cast(wide)
    return F.call_function("div", up, low) + 1


def gap(p: Column, q: Column) -> Column:
    """What one term adds to the divergence of share p from share q."""
    return F.call_function("div", (p - q) * (p - q), q)


def describe_sources(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every `lang` and `source` with its `place` in the language, its words `n` and its share `p0` of a term
    that it lacks; `terms`, `in_lang` and `sources` count the language's terms, words and sources."""
    names = [F.coalesce(text_column(docs, c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("first").alias("terms"))
    sources = docs.select(*names).distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["n", "terms"])
    lang = Window.partitionBy("lang")
    known = sources.select("lang", "source", "n", (F.row_number().over(lang.orderBy("source")) - 1).alias("place"),
                           F.sum("terms").over(lang).alias("terms"), F.sum("n").over(lang).alias("in_lang"), F.count("*").over(lang).alias("sources"))
    return known.withColumn("p0", share(F.lit(0), F.col("n"), F.col("terms")))


def compare_cell(cell: pa.Table) -> pa.Table:
    """Partial divergences between the sources of one cell, both ways.

    Rows without a term give a source's share of terms that it lacks. `seen` counts the cell's terms.
    """
    place, p = cell["place"].to_numpy(), cell["p"].to_numpy()
    bare = cell["term"].is_null().to_numpy(zero_copy_only=False)
    places, first = np.unique(place[bare], return_index=True)
    coded = cell["term"].combine_chunks().dictionary_encode()
    terms = len(coded.dictionary)
    shares = np.repeat(p[bare][first][:, None], terms, 1)
    if terms:
        shares[np.searchsorted(places, place[~bare]), coded.indices.drop_null().to_numpy()] = p[~bare]
    low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
    block = places // BLOCK_SOURCES
    found = []
    for i in range(len(places)):
        others = np.flatnonzero((block == (high if block[i] == low else low)) & (places != places[i]))
        apart = shares[i] - shares[others]
        found.append((np.full(len(others), places[i]), places[others], (apart * apart // shares[others]).sum(1)))
    a, b, value = (np.concatenate([f[k] for f in found]).astype(np.int64) for k in range(3))
    return pa.table({"lang": pa.repeat(cell["lang"][0], len(a)), "a": a, "b": b, "value": value, "seen": np.full(len(a), terms, np.int64)})


def between_sources(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """`lang`, `source`, `other` and `value`, the divergence of a source from each other of its language."""
    blocks = F.floor((F.col("sources") - 1) / BLOCK_SOURCES)
    parts = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    known = sources.select("lang", "source", "place", "n", "terms", "p0", blocks.alias("_blocks"), parts.alias("_parts"))
    small = broadcast_if_small(known.withColumnRenamed("n", "_n"))
    held = kept.join(small, ["lang", "source"]).select(
        "lang", "place", "_blocks", F.pmod(F.xxhash64("term"), F.col("_parts")).alias("part"), "term", share(F.col("n"), F.col("_n"), F.col("terms")).alias("p"))
    lacking = known.select("lang", "place", "_blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("part"),
                           F.lit(None).cast("string").alias("term"), F.col("p0").alias("p"))
    own = F.floor(F.col("place") / BLOCK_SOURCES)
    slices = held.unionByName(lacking).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks"))))
    cells = slices.select("lang", F.least(own, "_other").alias("low"), F.greatest(own, "_other").alias("high"), "part", "place", "term", "p")
    partial = cells.groupBy("lang", "low", "high", "part").applyInArrow(compare_cell, "lang string, a long, b long, value long, seen long")
    summed = partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))

    def side(at: str) -> DataFrame:
        return broadcast_if_small(sources.select("lang", F.col("place").cast("long").alias(at), F.col("source").alias(f"{at}_source"),
                                                 F.col("p0").alias(f"{at}_p0"), F.col("terms").alias(f"{at}_terms")))

    named = summed.join(side("a"), ["lang", "a"]).join(side("b"), ["lang", "b"])
    # Terms that both lack stand in no cell; they all add the same.
    unseen = (F.col("a_terms") - F.col("seen")) * gap(F.col("a_p0"), F.col("b_p0"))
    return named.select("lang", F.col("a_source").alias("source"), F.col("b_source").alias("other"), (F.col("value") + unseen).alias("value"))


def from_language(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """`lang`, `source`, `term` and `value` of the terms that a source uses more than its language does."""
    known = broadcast_if_small(sources.select("lang", "source", F.col("n").alias("_n"), "terms", F.col("in_lang").alias("_all")))
    p, q = share(F.col("n"), F.col("_n"), F.col("terms")), share(F.col("in_lang"), F.col("_all"), F.col("terms"))
    shares = kept.join(known, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"))
    return shares.where("p > q").select("lang", "source", "term", gap(F.col("p"), F.col("q")).alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Per `lang` and `source`: its divergence from every other source (`part` 'pair') and its `top_terms`
    most telling terms (`part` 'term'), as `item`, `value` and `rank`.

    `docs` has `text`, `lang` and `source`; null counts as empty, repeated rows as further documents.
    Largest values come first, equal ones by the item's bytes. A source without terms is compared like
    any other; a language with one source has no pairs. An empty table gives no rows.
    """
    folder = work_dir(docs.sparkSession, "divergence")
    kept = materialize(keep_terms(count_terms(docs), least_docs), f"{folder}/terms")
    sources = materialize(describe_sources(docs, kept), f"{folder}/sources")
    pairs = between_sources(kept, sources).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    terms = from_language(kept, sources).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top_terms))
