"""Connected components of a graph given as a table of edges, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.storage import saved


def connected_components(edges: DataFrame, *, most_rounds: int = 50) -> DataFrame:
    """``node, component`` for every node of ``a, b`` edges; the component is its smallest node.

    Each round links every node to the smallest node among its neighbours and itself,
    first for the larger ones and then for all, until only stars are left. Paths shorten
    geometrically. A node with very many edges costs one partial minimum per task, and
    the join back to its edges may be split.
    """
    edges = saved(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    for _ in range(most_rounds):
        before = edges
        # Larger neighbours of each node move to the smallest node around it.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("_low")).select(
            "a", F.least("a", "_low").alias("_low"))
        edges = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(
            F.col("b").alias("a"), F.col("_low").alias("b"))
        # Then each node and its smaller neighbours meet at the smallest of these.
        lowest = edges.groupBy("a").agg(F.min("b").alias("_low"))
        met = edges.join(lowest, "a")
        edges = saved(met.select("a", F.col("_low").alias("b")).union(
            met.select(F.col("b").alias("a"), F.col("_low").alias("b"))).where("a <> b").distinct(), "components")
        if _same(before, edges):
            break
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _same(left: DataFrame, right: DataFrame) -> bool:
    digest = [F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))]
    return left.agg(*digest).first() == right.agg(*digest).first()
