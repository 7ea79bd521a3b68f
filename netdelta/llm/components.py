"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of the undirected ``edges(a long, b long)``.

    Nodes of one component share a root, which is one of them.  In each pass a node moves
    to the member of its neighbourhood with the smallest hash under that pass's
    seed; edges then join the places moved to.  Random order makes the graph
    shrink by a constant factor per pass whatever its shape, so long chains take
    few passes too.  Edges and moves are checkpointed, never collected.
    """
    moves = []
    edges = edges.filter("a != b").select("a", "b").checkpoint()
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(moves))).alias("h"), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        move = (both.groupBy("a").agg(F.min(order("b")).alias("best"))
                .select(F.col("a").alias("node"), F.least("best", order("a"))["id"].alias("root"))).checkpoint()
        moves.append(move)
        at = lambda c: move.select(F.col("node").alias(c), F.col("root").alias("to_" + c))
        edges = (edges.join(at("a"), "a").join(at("b"), "b")
                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                 .filter("a != b").distinct().checkpoint())
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(later: DataFrame, move: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("root"), F.col("root").alias("end"))
        return move.join(onward, "root", "left").select("node", F.coalesce("end", "root").alias("root"))

    return reduce(follow, reversed(moves))
