"""Divergences between sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows: list[tuple], least_docs: int, top: int) -> set[tuple]:
    """All rows by counting in memory, over (text, lang, source)."""
    words, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        words[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in {k[0] for k in words}:
        kept = {t for t, n in docs[lang].items() if n >= least_docs}
        counts = {s: {t: c[t] for t in kept} for (other, s), c in words.items() if other == lang}
        counts[None] = {t: sum(c[t] for c in counts.values()) for t in kept}
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in counts.items()}
        gaps = {(a, b): {t: (p[a][t] - p[b][t]) ** 2 // p[b][t] for t in kept} for a in p for b in p if a is not None and a != b}
        for source in [s for s in p if s is not None]:
            pairs = [(sum(gaps[source, o].values()), o) for o in p if o not in (None, source)]
            terms = [(gaps[source, None][t], t) for t in kept if counts[source][t] and p[source][t] > p[None][t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(found[:most], 1)}
    return out


@pytest.mark.parametrize(("more_sources", "block_terms"), [(0, 16384), (70, 3)])
def test_audit_matches_plain_counting(spark, monkeypatch, more_sources, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "été", "x1y", "ü", "a\x00b", "𝒳", "zz-top", "rare"]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "S3", "s4", "", None]))
            for _ in range(120)]
    # Odd rows: no text, a source without terms, a language of one source, one without kept terms, a long text, repeats.
    rows += [(None, "en", "mute"), ("", None, None), ("uno dos", "es", "only"), ("once", "xx", "a"), ("never", "xx", "b"),
             ("the of " * 20000, "en", "s1")] + [("the the of", "en", "s2")] * 5
    rows += [("of the", "en", f"many{i}") for i in range(more_sources)]
    # A column whose name the audit uses itself does no harm.
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1))
    got = [tuple(r) for r in divergence.audit_sources(docs, 3, 4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 3, 4)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.audit_sources(docs).collect() == []


def test_large_counts_stay_exact(spark):
    n, total, terms = 7 * 10**15, 9 * 10**17, 12345
    got = spark.range(1).select(divergence.share(*(F.lit(x) for x in (n, total, terms)))).first()[0]
    assert got == 1 + 10**9 * (n + 1) // (total + terms)
