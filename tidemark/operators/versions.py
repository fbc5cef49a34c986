"""Version chains: the next change of the same key, for valid-from/valid-to history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.skew import HotKey, assign_pieces, hot_table


def next_change_seq(changes: DataFrame, key: str, seq: str = "seq", hot: list[HotKey] | None = None) -> DataFrame:
    """Add ``_next_seq``: the ``seq`` of the key's next change, null for its last.

    Repeated deliveries (same key and ``seq``) count once; they are removed
    inside the key partitioning the window needs, so there is one shuffle.
    Keys in ``hot`` are cut into ``seq`` ranges; the last change of a range
    looks up the first change of the key's next non-empty range in a table
    of one row per range.
    """
    if not hot:
        w = Window.partitionBy(key).orderBy(seq)
        once = changes.repartition(key).dropDuplicates([key, seq])
        return once.withColumn("_next_seq", F.lead(seq).over(w))
    table = hot_table(changes.sparkSession, hot)
    pieced = assign_pieces(changes, table, key, seq).repartition(key, "_piece").dropDuplicates([key, "_piece", seq])
    within = pieced.withColumn("_next_seq", F.lead(seq).over(Window.partitionBy(key, "_piece").orderBy(seq)))
    firsts = pieced.where(F.col("_hot")).groupBy(key, "_piece").agg(F.min(seq).alias("_first"))
    after = Window.partitionBy(key).orderBy("_piece").rowsBetween(1, Window.unboundedFollowing)
    following = firsts.select(key, "_piece", F.first("_first", ignorenulls=True).over(after).alias("_following"))
    joined = within.join(F.broadcast(following), [key, "_piece"], "left")
    return joined.withColumn("_next_seq", F.coalesce("_next_seq", "_following")) \
        .drop("_piece", "_hot", "_following")


def versions(changes: DataFrame, key: str, fields: list[str], deleted: str, seq: str = "seq",
             hot: list[HotKey] | None = None) -> DataFrame:
    """One row per version: each non-deleting change starts one, ending at the key's next change.

    Output: ``key``, ``fields``, ``valid_from_seq``, ``valid_to_seq`` (null
    while open) and ``is_current``.
    """
    chained = next_change_seq(changes, key, seq, hot)
    return chained.where(~F.col(deleted)).select(
        key, *fields, F.col(seq).alias("valid_from_seq"), F.col("_next_seq").alias("valid_to_seq"),
        F.col("_next_seq").isNull().alias("is_current"))
