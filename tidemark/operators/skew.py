"""Splitting hot keys into log-position ranges.

Ordered per-key work (as-of lookups, version chains) runs as a window
partitioned by key, and a window sends each key to one task.  One key may
hold a large share of all rows (a service account that changes constantly).
Such keys are cut into equal ``seq`` ranges ("pieces"), each its own window
partition; callers carry state across a key's pieces with a small table of
one row per piece.

Hot keys are found on a sample of the input: a key is hot when its
estimated rows reach ``min_rows``, more than one task should handle.  There
are at most (rows / ``min_rows``) of them, so the list stays far smaller than
the input.  Each gets enough pieces for about ``rows_per_piece`` rows each.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SkewPolicy:
    sample_fraction: float = 0.01
    min_rows: int = 2_000_000
    rows_per_piece: int = 1_000_000


DEFAULT_POLICY = SkewPolicy()

HOT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
    T.StructField("pieces", T.IntegerType()),
])


@dataclass(frozen=True)
class HotKey:
    key: str
    lo: int
    hi: int
    pieces: int


def find_hot_keys(sample: DataFrame, key: str, seq: str = "seq",
                  policy: SkewPolicy = DEFAULT_POLICY) -> list[HotKey]:
    """Hot keys of the full input, estimated from ``sample`` (``policy.sample_fraction`` of its rows).

    Returns every such key (at most one for each ``policy.min_rows`` rows of the input), with the ``seq`` range seen
    in the sample (the first and last pieces absorb anything outside it).
    """
    scale = 1.0 / policy.sample_fraction
    stats = sample.where(F.col(key).isNotNull()).groupBy(key).agg(
        (F.count(F.lit(1)) * F.lit(scale)).alias("_est"), F.min(seq).alias("_lo"), F.max(seq).alias("_hi"))
    hot = stats.where(F.col("_est") >= F.lit(policy.min_rows))
    rows = hot.collect()
    out = []
    for r in rows:
        pieces = max(2, math.ceil(r["_est"] / policy.rows_per_piece))
        out.append(HotKey(str(r[key]), int(r["_lo"]), int(r["_hi"]), pieces))
    return out


def hot_table(spark: SparkSession, hot: list[HotKey]) -> DataFrame:
    """The hot-key list as a DataFrame; the planner broadcasts it when it is small."""
    return spark.createDataFrame([(h.key, h.lo, h.hi, h.pieces) for h in hot], HOT_SCHEMA)


def assign_pieces(events: DataFrame, hot: DataFrame, key: str, seq: str = "seq") -> DataFrame:
    """Add ``_piece``: a hot key's ``seq`` range cut into its number of pieces, else 0."""
    width = (F.col("_hi") - F.col("_lo")).cast("double") + F.lit(1.0)
    raw = F.floor((F.col(seq) - F.col("_lo")).cast("double") / width * F.col("_pieces")).cast("int")
    piece = F.greatest(F.lit(0), F.least(raw, F.col("_pieces") - 1))
    hot = hot.select(F.col("key").alias(key), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                     F.col("pieces").alias("_pieces"))
    joined = events.join(hot, on=key, how="left")
    return joined.withColumn("_piece", F.coalesce(piece, F.lit(0))) \
        .withColumn("_hot", F.col("_lo").isNotNull()).drop("_lo", "_hi", "_pieces")


def piece_grid(hot: DataFrame, key: str) -> DataFrame:
    """Every (hot key, piece) pair: about one for each ``rows_per_piece`` rows of the hot keys."""
    return hot.select(F.col("key").alias(key),
                                   F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("_piece"))
