"""Connected components of a large graph, as repeated joins on its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or to itself, if smaller)."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (
        both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _flatten(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; expects a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    inner = edges.join(least, "a").filter(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return inner.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root for every node of the edge table (a, b): root is the component's smallest node.

    Each step links nodes to smaller ones until every component is a star
    around its smallest node; the number of steps grows with the logarithm of
    the longest path. Edges never leave the executors. NULL ends and edges
    from a node to itself are ignored; an empty table gives an empty result.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "links")
    # Two sums tell whether a step changed the edge table.
    mark = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = edges.agg(*mark).first()
    while before[0]:
        edges = materialize(_flatten(_towards_smallest(edges)), "links")
        after = edges.agg(*mark).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
