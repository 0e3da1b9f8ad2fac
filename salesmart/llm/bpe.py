"""Byte-level BPE: texts to token ids and back, by a rank file of a public tokenizer.

Whole pre-tokens that are in the vocabulary are resolved by a minimal perfect hash: two array reads
and one comparison. The others are merged from their bytes: a heap hands out the next merge, and the
parts are linked, so that a merge touches its two neighbours alone.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.rows import map_batches, text_column

# The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Entries of a memo's newer half, and the longest key it keeps.
REMEMBERED, LONGEST = 200_000, 64
# Documents encoded or decoded before their results are handed on: those of a whole Arrow batch take hundreds of MB.
TOGETHER = 256


class PerfectHash:
    """A minimal perfect hash over the vocabulary: `find(key)` is the key's place, or None.

    Keys are dealt into buckets of about two. Each bucket stores the displacement that sends its
    keys to free places of a table exactly as large as the vocabulary.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), len(keys) // 2 + 1
        hashes = [xxhash.xxh64_intdigest(k) for k in keys]
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, h in enumerate(hashes):
            members[h % self.buckets].append(i)
        self.shift = [0] * self.buckets
        self.place = [-1] * self.size
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        free = iter(range(self.size))
        for b in order:
            own = [hashes[i] for i in members[b]]
            if len(own) == 1:  # the rest fills the gaps: such a bucket stores its place
                at = next(p for p in free if self.place[p] < 0)
                self.place[at], self.shift[b] = members[b][0], -at - 1
            elif own:
                shift = 0
                while True:
                    at = [self._slot(h, shift) for h in own]
                    if len(set(at)) == len(at) and all(self.place[p] < 0 for p in at):
                        break
                    shift += 1
                self.shift[b] = shift
                for p, i in zip(at, members[b]):
                    self.place[p] = i
        self.keys = keys

    def _slot(self, h: int, shift: int) -> int:
        return ((h >> 20) + shift * ((h >> 7 & 0xFFFFFFF) | 1) + shift * shift) % self.size

    def find(self, key: bytes) -> int | None:
        h = xxhash.xxh64_intdigest(key)
        shift = self.shift[h % self.buckets]
        i = self.place[-shift - 1 if shift < 0 else self._slot(h, shift)]
        return i if self.keys[i] == key else None


def read_ranks(spark: SparkSession, path: str) -> list[tuple[bytes, int]]:
    """Tokens and ids of a rank file: a base64 token and its rank on each line.

    The file has a fixed, small size; it may lie in any store that Spark reads.
    """
    lines = spark.read.text(path).where("trim(value) <> ''").collect()
    pairs = [line["value"].split() for line in lines]
    return sorted(((base64.b64decode(token), int(rank)) for token, rank in pairs), key=lambda p: p[1])


class Memo(dict):
    """Results of a function of one string. When its newer half is full, keys that weren't asked for
    since the last time are forgotten, so rare ones don't drive out frequent ones."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes texts by a rank file; remembers pieces of text, cut before a single space."""

    def __init__(self, ranks: list[tuple[bytes, int]], whole: PerfectHash | None = None):
        self.whole = whole or PerfectHash([token for token, _ in ranks])
        self.ids = [struct.pack("<I", rank) for _, rank in ranks]
        # Words outside the vocabulary recur with other punctuation around them.
        self.merged = Memo(self.merge)
        self.pieces = Memo(lambda piece: self.pack(" " + piece))
        self.ranks = dict(ranks)
        self.pattern = regex.compile(SPLIT)
        # A space that another white space or the end follows belongs to the run around it.
        self.run = re.compile(r" (?:\s|\Z)")
        self.cut = re.compile(r"(?= \S)")

    def merge(self, token: bytes) -> bytes:
        """Packed ids of a pre-token that isn't in the vocabulary as a whole."""
        rank, n = self.ranks, len(token)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The rank of each part joined with the next one. The heap holds rank and place in one
        # integer; an entry counts only while its place still has that rank.
        joined = [rank.get(token[i : i + 2], -1) for i in range(n - 1)] + [-1]
        bits = n.bit_length()
        place = (1 << bits) - 1
        heap = [r << bits | i for i, r in enumerate(joined) if r >= 0]
        heapify(heap)
        while heap:
            lowest = heappop(heap)
            i = lowest & place
            if joined[i] != lowest >> bits:
                continue
            j = after[i]
            after[i] = end = after[j]
            joined[i] = joined[j] = -1
            if end < n:
                before[end] = i
                if (r := rank.get(token[i : after[end]])) is not None:
                    joined[i] = r
                    heappush(heap, r << bits | i)
            if (h := before[i]) >= 0:
                joined[h] = r = rank.get(token[h:end], -1)
                if r >= 0:
                    heappush(heap, r << bits | h)
        out, i = [], 0
        while i < n:
            out.append(rank[token[i : after[i]]])
            i = after[i]
        return struct.pack(f"<{len(out)}I", *out)

    def pack(self, piece: str) -> bytes:
        out = []
        for token in self.pattern.findall(piece):
            raw = token.encode()
            at = self.whole.find(raw)
            out.append(self.merged[raw] if at is None else self.ids[at])
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers.

        No pre-token reaches across a space that precedes a visible character, so the text is cut
        there and each distinct piece is encoded once.
        """
        if self.run.search(text):
            first, *rest = self.cut.split(text)
            rest = [piece[1:] for piece in rest]
        else:
            first, *rest = text.split(" ")
        return self.pack(first) + b"".join(map(self.pieces.__getitem__, rest))


def encode(docs: DataFrame, ranks: list[tuple[bytes, int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `ids` (binary: little-endian unsigned 32-bit token ids) for every row of `docs`.

    Special tokens are ordinary text. A null or empty text has no ids. Rows are returned as often as
    they occur; other columns of `docs` are ignored.
    """

    whole = PerfectHash([token for token, _ in ranks])

    def start():
        encoder = Encoder(ranks, whole)

        def batch(doc_ids: pa.Array, texts: pa.Array):
            return doc_ids, [encoder.encode(t.as_py() or "") for t in texts]

        return batch

    columns = [text_column(docs, id_col).cast("long"), text_column(docs, text_col)]
    return map_batches(docs, columns, start, "doc_id long, ids binary", TOGETHER)


def decode(encoded: DataFrame, ranks: list[tuple[bytes, int]]) -> DataFrame:
    """`encoded` (`doc_id`, `ids`) with `decoded`, the UTF-8 bytes that the ids stand for."""

    def start():
        token = {rank: token for token, rank in ranks}

        def batch(doc_ids: pa.Array, ids: pa.Array):
            found = (np.frombuffer(i.as_py() or b"", "<u4").tolist() for i in ids)
            return doc_ids, ids, [b"".join(map(token.__getitem__, i)) for i in found]

        return batch

    return map_batches(encoded, [encoded["doc_id"], encoded["ids"]], start, "doc_id long, ids binary, decoded binary", TOGETHER)
