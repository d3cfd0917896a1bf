"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.workspace import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(src, dst)``; the component is its smallest node.

    Every node points to a smaller node of its component.  A round replaces
    each pointer by the pointer's own pointer and by the smallest pointer
    among the neighbours, so the rounds needed grow with the logarithm of the
    longest chain, and it ends when no pointer moves.  Edges with a NULL end
    or from a node to itself are ignored.
    """
    # both directions come from one pass, since edges computed twice might differ
    links = cut_lineage(edges.where(F.col("src") != F.col("dst")).select(F.inline(F.array(
        F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))).distinct())
    points = cut_lineage(links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("low"))
                         .select("node", F.least("node", "low").alias("parent")))
    while True:
        grand = points.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        points = points.join(grand, "parent").select("node", "parent", "grand")
        seen = (links.join(points, F.col("dst") == F.col("node"))
                .groupBy("src").agg(F.min("grand").alias("near")))
        moves = points.join(seen, F.col("node") == F.col("src")).select(F.inline(F.array(
            F.struct("node", F.least("grand", "near").alias("to"), F.col("parent").alias("was")),
            F.struct(F.col("parent").alias("node"), F.col("near").alias("to"),
                     F.when(F.lit(False), F.col("parent")).alias("was")))))
        moved = cut_lineage(moves.groupBy("node").agg(F.min("to").alias("parent"), F.max("was").alias("was")))
        points = moved.select("node", "parent")
        if moved.where(F.col("parent") < F.col("was")).isEmpty():
            return points.withColumnRenamed("parent", "component")
