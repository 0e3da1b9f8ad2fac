"""Approximate nearest neighbours by inner product, with a pruned graph over each shard of vectors.

Vectors are dealt into shards of bounded size. Each shard's graph is built in batches: a greedy search
over the graph so far proposes neighbours, and pruning keeps a proposal only if no kept neighbour is
much closer to it than the vector itself, so that edges point in diverse directions. Queries search
every shard with a beam, many queries at a time, and the shards' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import materialize, work_dir

SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
DEGREE, BUILD_BEAM, SLACK = 32, 64, 1.2
# Queries searched at a time, and nodes a query expands at once.
TILE, WIDTH = 256, 4


def search(queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, beam: int) -> np.ndarray:
    """The `beam` nearest nodes (squared distance) that a greedy search from node 0 finds per query,
    nearest first, -1 where there are fewer."""
    out = np.full((len(queries), beam), -1)
    norms = (vectors**2).sum(1)
    for at in range(0, len(queries), TILE):
        asked = queries[at : at + TILE]
        live = np.arange(len(asked))
        nodes = np.full((len(asked), beam), -1)
        nodes[:, 0] = 0
        far = np.full((len(asked), beam), np.inf, np.float32)
        far[:, 0] = norms[0] - 2 * asked @ vectors[0]
        open_ = nodes >= 0
        seen = np.zeros((len(asked), len(vectors) + 1), np.int32)
        seen[:, 0] = -1
        while len(live):
            pick = np.argsort(~open_, axis=1, kind="stable")[:, :WIDTH]
            rows = np.arange(len(live))[:, None]
            chosen = np.where(open_[rows, pick], nodes[rows, pick], -1)
            open_[rows, pick] = False
            new = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(len(live), -1)
            # A node counts once: not if seen before, nor twice among these.
            own, place = live[:, None], np.arange(1, new.shape[1] + 1)[None]
            fresh = (new >= 0) & (seen[own, new] == 0)
            target = np.where(fresh, new, len(vectors))
            seen[own, target] = place
            fresh &= seen[own, target] == place
            distance = norms[new] - 2 * np.matmul(vectors[new], asked[live][:, :, None])[:, :, 0]
            distance[~fresh] = np.inf
            nodes, far = np.concatenate([nodes, np.where(fresh, new, -1)], 1), np.concatenate([far, distance], 1)
            best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            best = best[rows, np.argsort(far[rows, best], axis=1)]
            open_ = np.concatenate([open_, fresh], 1)[rows, best]
            nodes, far = nodes[rows, best], far[rows, best]
            on = open_.any(1)
            if not on.all():
                out[at + live[~on]] = nodes[~on]
                live, nodes, far, open_ = live[on], nodes[on], far[on], open_[on]
    return out


def prune(points: np.ndarray, proposed: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Up to `DEGREE` diverse neighbours for each point among its proposed nodes (-1: none)."""
    among = vectors[proposed]
    away = ((among - vectors[points][:, None]) ** 2).sum(2)
    away[(proposed < 0) | (proposed == points[:, None])] = np.inf
    kept, rows = np.full((len(points), DEGREE), -1), np.arange(len(points))
    for d in range(DEGREE):
        nearest = away.argmin(1)
        some = np.isfinite(away[rows, nearest])
        if not some.any():
            break
        kept[some, d] = proposed[rows, nearest][some]
        between = ((among - among[rows, nearest][:, None]) ** 2).sum(2)
        away[SLACK * SLACK * between <= away] = np.inf
        away[rows, nearest] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each vector (rows of `DEGREE` nodes, -1 where fewer); searches start at node 0."""
    graph, done = np.full((len(vectors), DEGREE), -1), 1
    while done < len(vectors):
        points = np.arange(done, min(len(vectors), done + max(8, min(done, 1024))))
        proposed = search(vectors[points], vectors[:done], graph[:done], BUILD_BEAM)
        # Points of one batch can't find each other in the graph yet; compare them directly.
        mates = ((vectors[points] ** 2).sum(1)[None] - 2 * vectors[points] @ vectors[points].T).argsort(1)[:, :9]
        graph[points] = prune(points, np.concatenate([proposed, points[mates]], 1), vectors)
        # Each new edge leads back as well; a node with too many neighbours is pruned again.
        source, target = np.repeat(points, DEGREE), graph[points].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, first, count = np.unique(target, return_index=True, return_counts=True)
        for some in np.array_split(np.arange(len(owners)), len(owners) // 1024 + 1):
            back = np.full((len(some), count[some].max(initial=0)), -1)
            for row, i in enumerate(some):
                back[row, : count[i]] = source[first[i] : first[i] + count[i]]
            graph[owners[some]] = prune(owners[some], np.concatenate([graph[owners[some]], back], 1), vectors)
        done = points[-1] + 1
    return graph


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1)


def build_index(vectors: DataFrame, id_col: str, vector_col: str, copies: int, folder: str) -> DataFrame:
    """The stored graphs of all shards: `shard`, `node`, `vec_id`, `vector`, `edges`.

    Of equal vectors the `copies` smallest ids are indexed: with `copies` above the number of
    neighbours asked for, the others can't be among any query's nearest. Vectors that are null, zero
    or hold a null or non-finite component are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    sound = sound.where(usable & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull())
    alike = Window.partitionBy("vector").orderBy("vec_id")
    sound = materialize(sound.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= copies).drop("copy"), f"{folder}/vectors")
    shards = sound.count() // SHARD_VECTORS + 1

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        exact = _matrix(table["vector"], np.float64)
        _, first, same = np.unique(exact, axis=0, return_index=True, return_inverse=True)
        points = exact[first]
        # One more coordinate gives all vectors one length: then the largest inner product is the
        # smallest distance, for queries that have 0 there.
        square = (points**2).sum(1)
        points = np.column_stack([points, np.sqrt(np.maximum(square.max() - square, 0))]) / np.sqrt(square.max())
        order = np.random.default_rng(len(points)).permutation(len(points))
        place = np.argsort(order)
        edges = build_graph(points[order].astype(np.float32))
        node = place[same.ravel()]
        return pa.table({
            "shard": table["shard"], "node": pa.array(node, pa.int32()), "vec_id": table["vec_id"], "vector": table["vector"],
            "edges": pa.array(list(edges[node].astype(np.int32)), pa.list_(pa.int32())),
        })

    dealt = sound.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).repartition(2 * shards, "shard")
    schema = "shard int, node int, vec_id long, vector array<double>, edges array<int>"
    return materialize(dealt.groupBy("shard").applyInArrow(build, schema), f"{folder}/graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id`, `score`: each query's `k` nearest vectors found.

    `queries` holds rows of the same form; a vector isn't its own neighbour. `score` is the inner
    product of the original vectors in double precision; ties go to the smaller id. All vectors have
    one length. Rows that repeat an id and its vector count once each.
    """
    folder = work_dir(vectors.sparkSession, "neighbours")
    index = build_index(vectors, id_col, vector_col, k + 1, folder)
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    asked = queries.select(F.col(id_col).cast("long").alias("query_id"), vector.alias("query"))
    asked = asked.where(usable & F.exists(vector, lambda x: x != 0) & F.col("query_id").isNotNull())
    asked = materialize(asked, f"{folder}/queries")
    blocks, shards = asked.count() // QUERY_BLOCK + 1, (index.agg(F.max("shard")).first()[0] or 0) + 1

    def answer(nodes: pa.Table, block: pa.Table) -> pa.Table:
        parts = [[], [], []]
        if len(nodes) and len(block):
            exact, own = _matrix(nodes["vector"], np.float64), _matrix(block["query"], np.float64)
            ids, node = nodes["vec_id"].to_numpy(), nodes["node"].to_numpy()
            order = np.lexsort((ids, node))
            ids, exact, node = ids[order], exact[order], node[order]
            first = np.flatnonzero(np.diff(node, prepend=-1))
            count = np.diff(first, append=len(node))
            points, graph = exact[first], _matrix(nodes["edges"], np.int64)[order][first]
            square = (points**2).sum(1)
            level = np.column_stack([points, np.sqrt(np.maximum(square.max() - square, 0))]) / np.sqrt(square.max())
            unit = np.column_stack([own / np.linalg.norm(own, axis=1, keepdims=True), np.zeros(len(own))])
            found = search(unit.astype(np.float32), level.astype(np.float32), graph, max(beam, k + 1))
            for query, vector, near in zip(block["query_id"].to_pylist(), own, found):
                near = near[near >= 0]
                score = np.repeat(points[near] @ vector, count[near])
                close = np.concatenate([ids[first[n] : first[n] + count[n]] for n in near])
                score, close = score[close != query], close[close != query]
                best = np.lexsort((close, -score))[:k]
                for part, values in zip(parts, (np.full(len(best), query), close[best], score[best])):
                    part.append(values)
        types = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({n: np.concatenate(p).astype(t) if p else np.array([], t) for (n, t), p in zip(types.items(), parts)})

    units = 2 * shards * blocks
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(units, "shard", "block")
    right = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    right = right.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).repartition(units, "shard", "block")
    key = ["shard", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
