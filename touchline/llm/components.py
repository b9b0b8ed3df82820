"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").select("b", "m").where("b != m").union(least.select("a", "m")).toDF("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node but the smallest of each component.

    ``edges`` has two columns of one type. Both steps only shrink distances, so the loop ends when the set of
    edges stays the same. A hub with very many neighbours is one group of a partial aggregation and one side
    of a join whose large partitions Spark can split; no task holds a node's neighbours.
    """
    edges = staged(edges.toDF("a", "b").where("a != b").distinct(), "edges")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return edges.toDF("node", "component")
        before = seen
        edges = staged(_small_star(_large_star(edges).distinct()).distinct(), "edges")


__all__ = ["components"]
