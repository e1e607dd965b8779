"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` (longs); the root is the component's smallest node.

    Alternates two star operations: first every node passes its smallest
    neighbour to its larger ones, then to its smaller ones.  The edges end up as
    one star a component, after a number of rounds that grows with the logarithm
    of the table.  Each round is cut off by a checkpoint.
    """
    links = _tidy(edges)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = _tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = _tidy(
            links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from larger to smaller nodes, without loops."""
    return (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
