"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.session import shared_root


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node it has an edge to."""
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    near = _nearest(both).withColumn("least", F.least("least", "node"))
    return (both.join(near, "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    moved = (edges.join(_nearest(edges), "node").where("other > least")
             .select(F.col("other").alias("node"), F.col("least").alias("other")))
    return moved.union(_nearest(edges).select("node", F.col("least").alias("other"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` links the values of columns ``a`` and ``b`` in no direction;
    rows with a null end and loops are ignored.  Returns ``node`` and
    ``component``; an empty edge table gives an empty result.

    Large-star and small-star steps alternate until the edges stay the same,
    which takes a number of rounds that grows with the logarithm of the longest
    path, not with its length.  Each round is checkpointed, so a lost executor
    costs one round.  Minima are pre-aggregated before the shuffle and a node
    with very many edges is joined by a plain shuffle join that adaptive
    execution can split.
    """
    shared_root(edges.sparkSession)
    now = (edges.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
           .distinct().checkpoint())
    state = (0, None)  # of an empty table
    while True:
        size, digest = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if (size, digest) == state:
            return now.select("node", F.col("other").alias("component")).union(
                now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state = (size, digest)
        now = _small_star(_large_star(now)).checkpoint()
