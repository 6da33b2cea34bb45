"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.textio import checkpoint


def connected_components(edges: DataFrame, max_steps: int = 50) -> DataFrame:
    """``node, root`` for every node of ``edges`` (two ``bigint`` columns); the root is the smallest node reachable.

    Each step links the larger neighbours of a node to its smallest neighbour, then the smaller ones likewise,
    until every component is a star around its root. Edges stay distributed and never outnumber the first ones.
    """
    one, two = edges.columns
    links = checkpoint(edges.where(F.col(one) != F.col(two)).select(
        F.greatest(one, two).alias("node"), F.least(one, two).alias("root")).distinct())
    for _ in range(max_steps):
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        outer = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = outer.groupBy("node").agg(F.min("root").alias("least"))
        inner = outer.join(least, "node").where("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        after = checkpoint(inner.unionByName(least.withColumnRenamed("least", "root")).distinct())
        done = after.join(links, ["node", "root"], "left_anti").isEmpty() and after.count() == links.count()
        links = after
        if done:
            return links
    raise RuntimeError(f"components are not complete after {max_steps} steps")
