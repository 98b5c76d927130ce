"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busaudit.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and
    ``component`` for each node of a link to another. Each step hangs all larger
    neighbours of a node on its smallest neighbour, then all smaller ones, until
    every component is a star; the number of steps grows with the logarithm of
    the longest chain. A node with very many neighbours is never gathered: its
    smallest neighbour is an aggregate that is joined back.
    """
    ends = [F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")]
    edges = written(links.where("a != b").select(*ends).distinct())
    state = None
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        hung = both.where("other > node").join(smallest, "node").select(F.col("root").alias("low"), F.col("other").alias("high"))
        hung = hung.where("low != high").distinct()
        roots = hung.groupBy("high").agg(F.min("low").alias("root"))
        lower = hung.join(roots, "high").where("low != root").select(F.col("root").alias("low"), F.col("low").alias("high"))
        edges = written(lower.union(roots.select("root", "high")).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
