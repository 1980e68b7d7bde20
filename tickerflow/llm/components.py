"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.tables import stored


def _pairs(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, its larger end first."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the least node it can reach.

    Nodes are linked to the least node among their neighbours, first for
    larger neighbours, then for smaller ones, until the graph is a set of
    stars. The number of passes grows with the logarithm of the graph; every
    pass keeps only sums and minima per node and is stored as a table in the
    shared scratch folder.
    """
    current = stored(_pairs(edges), "edges")
    before = _state(current)
    while before[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        low = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stored(_pairs(inward.union(low.select("a", F.col("least").alias("b")))), "edges")
        after = _state(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
