"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizkit.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b): the smallest id it can reach.

    Randomised contraction: in each pass every vertex joins the neighbour, or
    itself, that comes first in that pass's random order, and the edges are
    renamed to the chosen vertices.  A constant share of the vertices goes in
    each pass, whatever the shape of the graph, so the passes grow with the
    logarithm of its size.  No pass gathers a component anywhere: a vertex's
    neighbours meet only in a minimum that is combined before the shuffle.
    Loops and repeated edges are allowed; an edge with a null end is ignored.
    """
    edges = cut(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("v"))
        chosen = (both.groupBy("a").agg(F.min(rank("b")).alias("near"))
                  .select(F.col("a").alias("id"), F.least("near", rank("a"))["v"].alias("to")))
        chosen = cut(chosen, "contraction")
        if labels is None:
            labels = chosen
        else:
            step = chosen.select(F.col("id").alias("to"), F.col("to").alias("next"))
            labels = cut(labels.join(step, "to", "left")
                         .select("id", F.coalesce("next", "to").alias("to")), "labels")
        a = chosen.select(F.col("id").alias("a"), F.col("to").alias("a2"))
        b = chosen.select(F.col("id").alias("b"), F.col("to").alias("b2"))
        edges = cut(edges.join(a, "a").join(b, "b").where("a2 <> b2")
                    .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                    .distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = labels.groupBy("to").agg(F.min("id").alias("component"))
    return labels.join(smallest, "to").select("id", "component")


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row that it reaches by the pairs (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
