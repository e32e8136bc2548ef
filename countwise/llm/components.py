"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.session import shared_dir


def _lowest(edges: DataFrame) -> DataFrame:
    """For each ``a`` the smallest of its ``b`` and itself, as ``low``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b``) but the roots themselves.

    A component's root is its smallest node.  Each round first links every node's larger
    neighbours to its smallest one, then does the same with the smaller neighbours, until
    every component is a star around its root.  Rounds grow with the logarithm of a
    component's size.  Edges with a NULL end and loops are ignored.  Each round is cut off
    from the last one by a checkpoint in the session's shared folder.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where(edges["a"].isNotNull() & edges["b"].isNotNull() & (F.col("a") != F.col("b"))).distinct()
    links, before = links.checkpoint(), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.unionByName(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
