"""Measurements against plain counting; policies and ablations from the ledger."""

from __future__ import annotations

import re

import pytest

from salesmart.llm import rules

LONG = " ".join(f"word{i}" for i in range(30))
TEXTS = [None, "", " \n\t", "one two", LONG, f"{LONG}\n{LONG}", f"{LONG} x\n\n{LONG} x\n{LONG} x", "a b " * 40,
         "#é $ñ | <x> & *" * 5, "LOUD!! " * 30, "w w x\x0by", "q" * 10000, "a " * 10 + LONG + " a" * 10]


def plain(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


@pytest.mark.parametrize("text", TEXTS)
def test_measurements(text):
    got = dict(zip(rules.MEASURES, rules.measure((text or "").encode())))
    assert plain(text) == {k: got[k] for k in plain(text)}


def test_ledger_policies_and_ablation(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, failed int")
    ledger = rules.rule_ledger(docs)
    rows = {r["doc_id"]: r for r in ledger.withColumn("out", rules.rejected_by(rules.BASE)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        m = plain(text)
        assert rows[i]["out"] == (m["n_words"] < 20 or 100 * m["n_repeat_words"] > 30 * m["n_words"])
    report = {r["rule"]: r for r in rules.ablation(ledger).collect()}
    standard = [r["failed"] & rules.STANDARD.mask for r in rows.values()]
    for bit, rule in enumerate(rules.RULES):
        assert report[rule]["failed"] == sum(b >> bit & 1 for b in standard)
        assert report[rule]["alone"] == sum(b == 1 << bit for b in standard)
        assert report[rule]["rejected"] == sum(b != 0 for b in standard)
    assert rules.rule_ledger(docs.limit(0)).collect() == []
