"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def _with_minimum(edges: DataFrame) -> DataFrame:
    """Add to each (node, other) the smallest id among the node and its others."""
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return edges.join(least, "node")


def components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """One row (node, component) for each node of an edge; component is its smallest reachable node.

    Alternates two steps, each a minimum per node and a join: every node hands its smallest neighbour
    to its larger neighbours, then to its smaller ones, until all edges point at their component's
    smallest node.  Trees flatten in a number of steps that grows with the logarithm of their depth.
    No neighbour list is ever collected, so a node with any number of edges is fine.  Null ends and
    loops are ignored; an empty edge table gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = (edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
           .where("node <> other").distinct().checkpoint())
    mark = None
    while True:
        both = now.union(now.select("other", "node"))
        larger = (_with_minimum(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other"))
                  .where("node <> other").distinct())
        smaller = _with_minimum(larger)
        now = (smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
               .union(smaller.select("node", "least")).where("node <> other").distinct().checkpoint())
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return (now.select("node", F.col("other").alias("component"))
            .union(now.select("other", "other").distinct()))
