"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of its component, which names it.

    In each round the larger neighbours of a node, then the smaller ones, are attached to its
    smallest neighbour, which shortens long chains quickly. The rounds end when every node has
    one link, to a node without a smaller neighbour. All steps are joins and minimums, so a node
    with very many links is reduced before a shuffle and its join can be split.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(small, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.select("a", F.col("m").alias("b")).unionByName(rest).distinct().checkpoint()
        ends = edges.select(F.inline(F.array(
            F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
            F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
        open_ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0")
        if open_ends.isEmpty():
            return edges.toDF("node", "component")
