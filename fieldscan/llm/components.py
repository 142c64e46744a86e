"""Connected components of a graph given as a DataFrame of edges, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscan.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    side = both.where("b > a" if larger else "b < a").join(low, "a")
    tied = side.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        tied = tied.union(low.select("a", F.col("low").alias("b")))
    return tied.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has two columns of longs; nodes without an edge do not appear.  Rounds
    alternate between tying larger and smaller neighbours to the local minimum until every
    component is a star around its smallest node.  Each round is written to the shared
    checkpoint folder, so a lost executor costs no earlier round.
    """
    edges = materialize(edges.toDF("a", "b").where("a <> b").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = state
        edges = materialize(_star(_star(edges, larger=True), larger=False), "edges")
