"""Connected components of links between documents, by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Maps each linked node to the smallest node that it can reach.

    ``links`` has the long columns ``a`` and ``b``, in either order.  Returns
    ``(node, component)`` for every node that some link joins to another
    one; an empty table of links gives an empty result.

    Rounds of two steps turn every component into a star around its smallest
    node: first each node passes its smallest neighbour to its larger ones,
    then to its smaller ones.  A node with very many links only costs rows in
    an aggregate and in a join, which Spark can split.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(down.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
