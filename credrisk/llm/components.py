"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from credrisk.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is
    named after its smallest node.

    Alternating star operations hang every node's neighbours on the smallest
    node near it until each component is one star.  Each step is written to
    the shared folder.  Links with a null end and links of a node to itself
    are ignored.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = stored(wide.where("a <> b").distinct(), "links")

        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = (wide.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(least.select("a", "least")))
        links = stored(near.distinct(), "links")
        was, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == was:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
