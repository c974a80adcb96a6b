"""Connected components of an undirected graph given as an edge table.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each step
is one grouped shuffle over the edge table; together they converge in
O(log^2 n) rounds, and the result is a star per component: every node
points at the least node of its component.  The edge table is written to
the shared checkpoint folder each round, so the plan stays short and a
lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import materialise

MAX_ROUNDS = 64


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the least node of its neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(least, on="u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(least, on="u").select(F.col("v").alias("u"), "m")
    own = least.select("u", "m")
    return linked.unionByName(own).where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.join(b, on=["u", "v"], how="left_anti").isEmpty() and b.join(a, on=["u", "v"], how="left_anti").isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the least node id of its component.

    Node ids must be integers (or any totally ordered type).  Self loops
    and repeated edges are allowed.
    """
    current = materialise(
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v")).distinct()
    )
    for _ in range(MAX_ROUNDS):
        after = materialise(_small_star(materialise(_large_star(current))))
        if _same(after, current):
            current = after
            break
        current = after
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    # a star per component: u points at the component's least node, which points nowhere
    roots = current.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
