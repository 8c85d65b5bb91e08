"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.llm.tables import keep


def _toward_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger or the smaller ones) to the least node around it."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``root``, the least node of its component.

    ``links`` has the comparable columns ``a`` and ``b``; order, repeats and
    loops do not matter.  Neighbours are linked to ever smaller nodes in turns
    until nothing changes, about log(n) times.  No node's neighbours are
    gathered: each step is an aggregate and a join, whose hot keys can be split.
    Only linked nodes are returned; without links the result is empty.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct())
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        links = keep(_toward_minimum(_toward_minimum(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
