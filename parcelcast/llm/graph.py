"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parcelcast.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); a component is its smallest node.

    Each pass hangs every node's larger neighbours under its smallest one, then does the same
    among the smaller neighbours, until every component is a star around its smallest node.
    The number of passes grows with the logarithm of the longest path. Minima are aggregated
    before the shuffle. The joins are plain ones: adaptive execution splits a hot node's rows only
    once they are many megabytes, below that one task reads them all.
    """
    links = links.where("a <> b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m"))
        nearest = nearest.select("a", F.least("a", "m").alias("m"))
        links = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("m"))
        hung = links.join(nearest, "a")
        links = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(nearest)
        links = stored(links.distinct(), "links")
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
