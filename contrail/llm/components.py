"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then its smaller neighbours.  Both keep
    components whole and turn them into stars in a number of rounds that
    grows with the logarithm of the graph.  Only minima are gathered per node, so a
    node with any number of edges is fine.  Loops and repeated edges don't matter.
    """
    edges = _tidy(edges.select("a", "b")).checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = _tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Every edge now leads from a larger node a to a smaller node b.
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(low, "a")
        small = joined.select("a", F.col("least").alias("b")).unionByName(
            joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        edges = _tidy(small).checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.where("a <> b").distinct()
