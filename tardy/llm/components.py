"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.storage import saved


def _star(pairs: DataFrame, moved: str) -> DataFrame:
    """For each u with its neighbours v: point u and the neighbours that `moved` selects at the smallest of them all."""
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    others = pairs.join(least, "u").where(moved).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected edge table with the smallest node it can reach.

    `edges` has two columns of one orderable type. Returns one row (node, component) per node that has an edge to
    another node; self-loops and edges with a null end are ignored. Each pass makes two stars: every node first hands
    its larger neighbours to its smallest one, then its smaller neighbours. Both are an aggregation with partial
    results and a join, spread over all nodes, and the number of passes grows with the logarithm of the longest path.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    now = saved(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((a != b)).distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            root = F.col("v")
            return now.select(F.col("u").alias("node"), root.alias("component")).union(now.select(root, root).distinct())
        before = state
        larger = _star(now.union(now.select("v", "u")), "v > u")
        now = saved(_star(larger, "v < u"))
