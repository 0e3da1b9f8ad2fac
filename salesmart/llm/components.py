"""Connected components of a graph given as edges, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """`node`, `component` (its smallest reachable node) for every node of `edges` (`a`, `b` long).

    Edges are rewired towards the smallest neighbour of each node until every component is a star
    around its smallest node. Each round is written under `folder` in shared storage, so a lost
    executor costs one round at most. A node with many neighbours is never gathered: its smallest
    neighbour is an aggregate, and its edges are spread by the join.
    """
    stars = materialize(_tidy(edges), f"{folder}/edges-0")
    before, number = None, 0
    while True:
        state = stars.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
        if (state["n"], state["h"]) == before or not state["n"]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, number = (state["n"], state["h"]), number + 1
        stars = materialize(_small_star(_large_star(stars)), f"{folder}/edges-{number}")


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of the node and its neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("centre"), "low")
    # From b's side, a is a larger neighbour; b's smallest neighbour is its low, or b itself.
    return _tidy(
        edges.join(low, edges["b"] == low["centre"], "left").select("a", F.coalesce("low", "b").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("centre"), "low")
    moved = edges.join(low, edges["a"] == low["centre"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _tidy(moved.unionByName(low.select(F.col("centre").alias("a"), F.col("low").alias("b"))))
