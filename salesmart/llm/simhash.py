"""Near-duplicate groups by SimHash: fingerprints within a few bits of each other are linked.

A document's fingerprint takes a majority vote, bit by bit, over the hashes of its word shingles.
Two fingerprints at most `max_bits` apart must agree on several of the blocks their 64 bits are cut
into, so only fingerprints that share such blocks are compared. Within a bucket the comparison is
bit-sliced: each of the 64 bit positions is a plane that holds that bit of 64 fingerprints in one
machine word, distances of all of them are counted at once with carry-save counters, and words whose
fingerprints are all beyond the radius are dropped early.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.rows import free_name, map_batches, text_column, utf8
from salesmart.session import materialize, work_dir

BITS = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
# Fingerprints of one bucket compared in one task; larger buckets are cut into chunks of this size.
CHUNK = 32768
# Expected fingerprints per bucket from which finer buckets are used.
FULL_BUCKET = 4096
# Small buckets are compared together in blocks of about this many fingerprints.
BLOCK = 512
# Words of 64 comparisons held at once.
TILE_WORDS = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text: A-Z lower-cased, words between ASCII white space,
    shingles of `shingle_words` words with repeats. A text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        starts, ends = [0], [len(joined)]
    else:
        stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *stops[:-shingle_words].tolist()]
        ends = (stops[shingle_words - 1 :] - 1).tolist()
    hashed, set_bits = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 65536):
        part = [hashed(joined[a:b], 42) for a, b in zip(starts[at : at + 65536], ends[at : at + 65536])]
        octets = np.array(part, dtype="<u8").view(np.uint8)
        set_bits += np.unpackbits(octets, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    majority = set_bits * 2 > len(starts)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """`doc_id`, `fingerprint` (as a signed long) and `digest` (a hash of the text) of every document.
    Null texts have no words."""

    def start():
        def batch(ids: pa.Array, texts: pa.Array, digests: pa.Array):
            found = np.fromiter((fingerprint(t, shingle_words) for t in utf8(texts)), np.uint64, len(texts))
            return ids, found.view(np.int64), digests

        return batch

    columns = [text_column(docs, id_col).cast("long"), text_column(docs, text_col), F.xxhash64(text_column(docs, text_col))]
    return map_batches(docs, columns, start, "doc_id long, fingerprint long, digest long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of the fingerprints: row b holds bit b of every value, 64 values to a word."""
    padded = np.zeros(-(-len(values) // BITS) * BITS, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.ascontiguousarray(np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8"))


def within(queries: np.ndarray, planes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each query and word of 64 candidates, the candidates at most `max_bits` away as set bits.

    The distances of all candidates grow in bit-sliced counters, plane by plane. Adding a plane is
    a carry-save step over the counter's digits; a carry out of the last digit marks a candidate as
    too far. Words without a candidate left are no longer compared.
    """
    digits = max_bits.bit_length()
    start = np.uint64((1 << digits) - 1 - max_bits)  # so that one more than max_bits overflows
    shape = (len(queries), planes.shape[1])
    out = np.zeros(shape[0] * shape[1], np.uint64)
    row, word = (x.ravel() for x in np.indices(shape))
    counters = [np.full(len(row), ALL if start >> np.uint64(d) & np.uint64(1) else 0, np.uint64) for d in range(digits)]
    far, live = np.zeros(len(row), np.uint64), np.arange(len(row))
    asked = queries[row]
    for b in range(BITS):
        carry = planes[b][word] ^ (np.uint64(0) - (asked >> np.uint64(b) & np.uint64(1)))
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        far |= carry
        if b % 8 == 7:
            keep = far != ALL
            if not keep.all():
                live, word, asked, far = live[keep], word[keep], asked[keep], far[keep]
                counters = [c[keep] for c in counters]
            if not len(live):
                break
    out[live] = ~far
    return out.reshape(shape)


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of each pair; a tree's root is its smallest member."""
    while True:
        x, y = parent[a], parent[b]
        low, high = np.minimum(x, y), np.maximum(x, y)
        apart = low != high
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        parent = _roots(parent)


def link_bucket(values: np.ndarray, side: np.ndarray, max_bits: int) -> np.ndarray:
    """Groups of linked fingerprints of one bucket: for each, the position of its group's first.

    `side` is 0 for fingerprints of a bucket's first chunk and 1 for those of a second chunk, which
    are compared with the first alone (each chunk meets itself in a bucket of its own).
    """
    parent = np.arange(len(values))
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    asked, others = (first, second) if len(second) else (first, first)
    planes = bit_planes(values[others])
    step = max(1, TILE_WORDS // planes.shape[1])
    for at in range(0, len(asked), step):
        # Links are symmetric: within one chunk a fingerprint is compared with its successors' words.
        skip = 0 if len(second) else at // BITS
        hits = within(values[asked[at : at + step]], planes[:, skip:], max_bits)
        q, w = np.nonzero(hits)
        if len(q):
            bits = np.unpackbits(hits[q, w].astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
            pair, lane = np.nonzero(bits)
            other = (w[pair] + skip) * BITS + lane
            real = other < len(others)
            parent = _join(parent, asked[at + q[pair[real]]], others[other[real]])
    return parent


def _keys(count: int, max_bits: int) -> list[int]:
    """Masks of the bits that two linked fingerprints may share, one of which they do share.

    The bits are cut into `max_bits + r` blocks: at most `max_bits` differ, so r blocks are equal.
    r grows with the number of fingerprints, which keeps buckets from filling up.
    """
    for equal in range(1, 5):
        blocks = np.array_split(np.arange(BITS), max_bits + equal)
        if count / 2 ** (equal * BITS // (max_bits + equal)) <= FULL_BUCKET:
            break
    masks = [sum(1 << int(b) for b in block) for block in blocks]
    return [sum(chosen) for chosen in combinations(masks, equal)]


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges `a`, `b` that connect every two fingerprints at most `max_bits` apart.

    `prints` holds `node` (long, unique) and `fingerprint`. The edges form trees, not all pairs: a
    group of n near copies gives at most n edges for each block it shares.
    """
    keys = _keys(prints.count(), max_bits)
    signed = [k - (1 << BITS) if k >> (BITS - 1) else k for k in keys]
    tagged = prints.select(
        "node",
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(k)) for k in signed])).alias("mask", "shared"),
    )
    # A bucket beyond one chunk is cut into chunks by hash, and every two of them are compared.
    crowded = tagged.groupBy("mask", "shared").count().where(F.col("count") > CHUNK)
    crowded = crowded.select("mask", "shared", F.ceil(F.col("count") / CHUNK + 1).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("fingerprint"), F.coalesce("chunks", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)
    spread = (
        tagged.join(crowded, ["mask", "shared"], "left")
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(others))
        .select(
            "mask",
            "shared",
            F.least("chunk", "other").alias("low"),
            F.greatest("chunk", "other").alias("high"),
            (F.col("chunk") > F.col("other")).cast("int").alias("side"),
            "fingerprint",
            "node",
        )
    )
    bucket = ["mask", "shared", "low", "high"]
    sorted_buckets = spread.repartition(*bucket).sortWithinPartitions(*bucket)

    def run(batches):
        rest = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            cuts = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(0)) + 1
            last = cuts[-1] if len(cuts) else 0
            if last:
                yield edges(rows[:, :last], cuts[:-1])
            rest = rows[:, last:]
        if rest is not None and rest.shape[1]:
            yield edges(rest, np.array([], np.int64))

    def edges(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [rows.shape[1]]])
        sizes = ends - starts
        # Buckets of one are done. Small buckets share a block: a link found between two buckets is
        # a link all the same. Two chunks of a large bucket are a block of their own.
        block = np.where(rows[2, starts] == rows[3, starts], np.cumsum(sizes) // BLOCK, -1 - np.arange(len(sizes)))
        rows, block = rows[:, np.repeat(sizes > 1, sizes)], np.repeat(block, sizes)[np.repeat(sizes > 1, sizes)]
        turns = np.flatnonzero(np.diff(block)) + 1
        a, b = [], []
        for part in np.split(rows, turns, axis=1) if rows.shape[1] else []:
            node, side = part[6], part[4]
            if part[2, 0] != part[3, 0] and (side[0] == side).all():
                continue
            group = link_bucket(part[5].view(np.uint64), side, max_bits)
            tied = np.flatnonzero(group != np.arange(len(node)))
            a.append(node[tied])
            b.append(node[group[tied]])
        columns = [np.concatenate(x) if x else np.array([], np.int64) for x in (a, b)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    return sorted_buckets.mapInArrow(run, "a long, b long")


def _groups(prints: DataFrame, folder: str, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """`fingerprint`, `group` of the fingerprints that have an id; and each group's `first` document, the
    `doc_id` and `digest` of its smallest id. Fingerprints are linked, not ids, which may repeat."""
    first = F.min(F.struct("doc_id", "digest")).alias("first")
    distinct = materialize(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(first), f"{folder}/distinct")
    edges = links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), max_bits)
    tied = connected_components(edges, folder).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(tied, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    return grouped.select("fingerprint", "group"), grouped.groupBy("group").agg(F.min("first").alias("first"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """`doc_id`, `fingerprint`, `component_id` for every row of `docs`.

    Documents whose fingerprints differ in at most `max_bits` bits are linked; `component_id` is the
    smallest id that links reach, the document's own if it has none. Texts without words share the
    fingerprint 0 and are linked like others. Repeated rows are returned as often as they occur.
    A row without an id takes the component of the rows with its fingerprint, null if none has an
    id. Other columns of `docs` are ignored. An empty table gives no rows.
    """
    folder = work_dir(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), f"{folder}/fingerprints")
    grouped, firsts = _groups(prints, folder, max_bits)
    component = grouped.join(firsts, "group").select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return prints.join(component, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """`docs` without near-duplicates: of each group the row with the smallest id stays, whole.

    Different texts that share an id are told apart. Rows without an id stay, exact copies among them once.
    """
    folder = work_dir(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), f"{folder}/fingerprints")
    first = _groups(prints, folder, max_bits)[1].select(F.col("first.doc_id").alias("_kept_id"), F.col("first.digest").alias("_kept_text"))
    own, text = text_column(docs, id_col), text_column(docs, text_col)
    same, digest = (own == first["_kept_id"]) & (F.xxhash64(text) == first["_kept_text"]), free_name(docs, "_digest")
    kept = docs.join(first, same, "left_semi").withColumn(digest, F.xxhash64(f"`{text_col}`"))
    kept = kept.dropDuplicates([id_col, digest]).drop(digest)
    return kept.unionByName(docs.where(own.isNull()).dropDuplicates([text_col]))
