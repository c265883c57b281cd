"""Connected components of a graph given as links, on Spark throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from farebox.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every linked node that is not a root.

    ``links`` has two columns ``a`` and ``b`` of one ordered type. Rounds of star
    contraction: all greater neighbours of a node are hung under its smallest
    neighbour, then all smaller ones, until nothing changes. The number of links
    never grows; each round is kept under the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)
    edges = _down(links).checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = _down(both.join(least, "a").filter("b > a").select("b", "m"))
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a")
        edges = _down(near.select("b", "m").union(least.select("a", "m"))).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the greater node ``a`` to the smaller ``b``."""
    a, b = links.columns
    return links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
