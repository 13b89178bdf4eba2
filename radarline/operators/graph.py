"""Connected components of an undirected graph given as an edge DataFrame.

The edges are rewired by alternating two star operations until nothing changes.
The large star links every larger neighbour of a node to the smallest node next
to it, the small star does so for the smaller neighbours. Both keep the
components as they are, and after a number of rounds that grows with the
logarithm of the longest chain every node hangs on its component's smallest
node. Each round is an aggregation and a join whose skewed keys Spark can split,
and its edges are written to the shared folder and read back, so plans and
size estimates stay small and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radarline.sources.scratch import written


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    lower = edges.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return lower.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node of its component).

    ``edges`` has columns ``src`` and ``dst``; edges with a null end are passed
    over. ``nodes`` (column ``node``) adds isolated nodes.
    """
    given = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    ends = given.select(F.col("src").alias("node")).unionByName(given.select(F.col("dst").alias("node")))
    if nodes is not None:
        ends = ends.unionByName(nodes.select("node"))
    stars = written(given.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "edges")
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        stars = written(_small_star(_large_star(stars)), "edges")
    return ends.distinct().join(stars.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component"))
