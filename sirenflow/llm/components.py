"""Connected components of an edge table by alternating stars.

A large star ties every node's larger neighbours to the least node around it, a
small star its smaller ones. Repeated, each component becomes one star around
its least node, after a number of steps that grows with the logarithm of its
size. Nodes with many neighbours are never gathered: least neighbours are
aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, each with the least node around it; edges may repeat."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, each with the least of these; ``v`` is less than ``u`` before and after."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    node = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return edges.join(least, "u").select(node.alias("u"), F.col("m").alias("v")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one edge to a smaller node or only edges to larger ones."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("below")), F.struct(F.col("v").alias("node"), F.lit(0).alias("below")))))
    tied = ends.groupBy("node").agg(F.sum("below").alias("below"), F.count("*").alias("n"))
    return not tied.where("below > 0 and n > 1").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node of its component.

    ``edges`` has two columns of node ids, in either order and possibly with
    repeats, loops and nulls (which tie nothing). A node without an edge to
    another one has no row.
    """
    a, b = edges.columns
    down = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a) != F.col(b))
    star = stored(down.distinct(), "edges")
    while not _are_stars(star):
        star = stored(_small_star(_large_star(star)), "edges")
    return star.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        star.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
