"""Phrases against counting them in memory, also when many share a fingerprint."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from salesmart.llm.collocations import collocations


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """The same result by counting in memory, over (lang, text)."""
    out, by_lang = set(), {}
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces = [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]
        f, total = by_lang.setdefault(lang or "und", (Counter(), Counter()))
        for words in pieces:
            total["n"] += len(words)
            f.update(tuple(words[i : i + size]) for size in (1, 2, 3, 4) for i in range(len(words) - size + 1))
    for lang, (f, total) in by_lang.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            score, _, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, (f[p[:k]], f[p[k:]])) for k in range(1, len(p)))
            inside = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * b >= 80 * a for b in inside):
                found.append((-score, -a, " ".join(p).encode(), *cut))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total["n"], -score))
    return out


@pytest.mark.parametrize("bits", [64, 4])
def test_matches_plain_counting(spark, bits):
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "été", "x\x00", "a-b", "ü", "zz", "in", "by", "#", "“q”"]
    rows = []
    for i in range(250):
        text = " ".join(rng.choices(words, k=rng.randint(0, 40)))
        for mark in ". , ; : ! ? \n \r \x0b \t".split(" "):
            text = text.replace(" ", f"{mark} ", rng.randint(0, 1))
        rows.append((rng.choice(["en", "en", "de", None]), text + rng.choice(["", " New York city hall", " new\tyork"])))
    # Odd rows: nothing, marks alone, one long word, one very long text, copies.
    rows += [("en", None), ("fr", ""), ("en", " .,\n"), ("en", "q" * 50_000), ("de", "in by " * 30_000)] + [("en", "to be or not to be")] * 40
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "'x' as phrase", "1 as doc").repartition(5)
    got = [tuple(r) for r in collocations(docs, least=12, top=60, bits=bits).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 12, 60)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "once only")], "lang string, text string")
    assert collocations(docs).collect() == []
    assert collocations(docs.limit(0)).collect() == []
