"""Connected components of a graph given as an edge table.

Every round does two steps on the edges. In the large star, each node points
its larger neighbours to its smallest one; in the small star, each node points
its smaller neighbours and itself there. Both keep components connected and
shorten paths, so even a long chain settles in a few rounds, when every node
points straight to the smallest node of its component.

A round's edges are checkpointed in the session's shared folder, which keeps
the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) of every node of ``edges`` but the smallest of each component.

    ``edges`` has two columns of one orderable type; direction, loops, repeated
    edges and edges with a null end don't matter. ``component`` is the smallest
    node reachable. A node that isn't returned is its own component.
    """
    shared_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    edges = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    before = None
    for _ in range(max_rounds):
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")
