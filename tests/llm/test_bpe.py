"""Token ids equal those of the reference tokenizer, and decode to the text."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import bpe
from salesmart.llm.rows import map_batches


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@pytest.fixture(scope="module")
def public(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=dict(ranks), special_tokens={})


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_every_vocabulary_entry_is_found_and_no_other(encoder, ranks):
    assert all(encoder.whole.find(token) == i for i, (token, _) in enumerate(ranks))
    assert encoder.whole.find(b"no such token at all") is None
    assert sorted(encoder.whole.place) == list(range(len(ranks)))


ODD = ["", " ", "  ", "a  b", "a \n b", " a", "a ", "\n\n x", "it's we'll", "a\x1cb \x1c c", "x  y  z", "\u0085 a  \t b",
       "aaaaaaaaaa" * 50, "日本語 テキスト", "é́ñ ½ ²", "<|endoftext|> ok", "🙂🙂 🙂", "a\r\nb \r\n c", "'s 's", " ' s", "᠎ a ᠎"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(encoder, public, text):
    assert ids(encoder.encode(text)) == public.encode_ordinary(text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t\x1c\u0085 'sé.,1aT"), st.characters(codec="utf-8")), max_size=40))
def test_any_text(encoder, public, text):
    assert ids(encoder.encode(text)) == public.encode_ordinary(text)


def test_documents_round_trip(spark, ranks, public):
    texts = ["The cat sat. " * 3, None, "", "naïve café " * 2000, "The cat sat. " * 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i]["decoded"].decode() == (text or "")
        assert ids(rows[i]["ids"]) == public.encode_ordinary(text or "")
    assert bpe.encode(docs.limit(0), ranks).collect() == []


def test_large_batches_are_worked_on_in_parts(spark, ranks, monkeypatch):
    """Each part's results are handed on before the next part starts."""
    numbers = spark.range(1000).coalesce(1)
    sizes = map_batches(numbers, [numbers["id"]], lambda: lambda ids: ([len(ids)],), "n long", 300)
    assert [r["n"] for r in sizes.collect()] == [300, 300, 300, 100]
    monkeypatch.setattr(bpe, "TOGETHER", 3)
    docs = numbers.selectExpr("id doc_id", "concat('text ', id) text")
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert {r["doc_id"]: r["decoded"].decode() for r in rows} == {i: f"text {i}" for i in range(1000)}
