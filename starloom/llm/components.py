"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked node the smallest node it can reach: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``. Each round points every node's
    larger neighbours, then its smaller ones, at the smallest, until nothing
    changes; the number of rounds grows with the logarithm of the longest
    chain. Every round is stored in the shared folder.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "components")
    seen, now = None, state(edges)
    while now != seen:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.where("b > a").join(smallest(both), "a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        # A node without smaller neighbours keeps its links through the larger ones.
        large = large.where("a > b").distinct()
        least = smallest(large)
        small = (large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
        edges = stored(small.where("a > b").distinct(), "components")
        seen, now = now, state(edges)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
