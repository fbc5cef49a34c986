"""Following chains of key renames to their final key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

# Rounds between lineage cuts of the iterative walk.
_CHECKPOINT_EVERY = 8


def follow_chains(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """From every source, follow the (single) outgoing edge until none is left or a key would repeat.

    ``edges`` has at most one row per ``src``.  Output: ``start``, ``final``
    (the last new key reached) and ``hops`` (edges followed, at least 1).
    Each round advances every unfinished walk by one edge with a join; the
    loop runs as many rounds as the longest chain, checking only a count
    per round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    step = edges.select(F.col(src).alias("_at"), F.col(dst).alias("_next"))
    walks = edges.select(F.col(src).alias("start"), F.col(dst).alias("final"), F.lit(1).alias("hops"),
                         F.array(F.col(src), F.col(dst)).alias("_seen"), F.lit(False).alias("_done"))
    rounds = 0
    while True:
        moved = walks.join(step, walks["final"] == step["_at"], "left")
        can_move = (~F.col("_done")) & F.col("_next").isNotNull() & ~F.array_contains("_seen", F.col("_next"))
        walks = moved.select(
            "start",
            F.when(can_move, F.col("_next")).otherwise(F.col("final")).alias("final"),
            F.when(can_move, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            F.when(can_move, F.array_append("_seen", F.col("_next"))).otherwise(F.col("_seen")).alias("_seen"),
            (~can_move).alias("_done"))
        rounds += 1
        if rounds % _CHECKPOINT_EVERY == 0:
            walks = walks.checkpoint()
        if walks.where(~F.col("_done")).isEmpty():
            break
    return walks.select("start", "final", "hops")
