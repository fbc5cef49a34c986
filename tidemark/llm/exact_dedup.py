"""Exact duplicates by sorting the normalised texts themselves.

Spark samples splitters and range-partitions the texts, sorts each range externally, and a window
over the sorted rows compares neighbours in full.  A text with very many copies would fill one range,
so its rows are first dealt into pieces of bounded size, whose few first rows are then compared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

#: Copies of one text that are sorted together.
PIECE_ROWS = 10_000
#: Leading characters that splitters are made of: a sample of whole texts would be too much for the driver.
SPLITTER_CHARACTERS = 64
#: Rows of (hash, count) that are small enough to send to every task; more of them are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def normalised(text: str):
    """White-space runs as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), "[ \\x09-\\x0D]+", " ")


def text_digest(text: str):
    """SHA-256 of the normalised text in UTF-8, as lowercase hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


def exact_dedup(docs: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after white-space runs are read as one space.  Of equal texts the row
    with the smallest doc_id stays (``keep_id``).

    ``docs`` needs doc_id and text; other columns are ignored.  Null, empty and absent texts are equal.
    Of rows that repeat the smallest doc_id of a group only one is kept; rows without a doc_id come
    after all others of their group, and one is kept only where the group has nothing else.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = (docs.select(F.col("doc_id").cast("long"), normalised("text").alias("content"))
             .select("doc_id", "content", F.xxhash64("content").alias("mark")))
    # Texts whose copies exceed a piece: at most one for each ``piece_rows`` rows of the corpus.
    heavy = (texts.groupBy("mark").count().where(F.col("count") > piece_rows)
             .select("mark", F.ceil(F.col("count") / piece_rows).alias("pieces")).checkpoint())
    if heavy.count() <= BROADCAST_ROWS:
        heavy = F.broadcast(heavy)
    dealt = (texts.join(heavy, "mark", "left")
             .select("doc_id", "content", "mark", F.substring("content", 1, SPLITTER_CHARACTERS).alias("opening"),
                     F.when(F.col("pieces").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), "pieces")).alias("piece")))
    equal = Window.partitionBy("opening", "mark", "piece", "content")
    in_order = equal.orderBy(F.col("doc_id").asc_nulls_last())
    sorted_texts = (dealt.repartitionByRange("opening", "mark", "piece")
                    .select("doc_id", "piece", "content", F.row_number().over(in_order).alias("place"),
                            F.first("doc_id").over(in_order).alias("first_id"), F.count("*").over(equal).alias("copies")))
    hashed = sorted_texts.withColumn("text_sha256", F.sha2(F.col("content").cast("binary"), 256))
    # The first rows of a heavy text's pieces decide which one stays for all of them.
    leaders = hashed.where("piece >= 0 AND place = 1")
    whole = (leaders.groupBy("content").agg(F.min("first_id").alias("all_first"), F.sum("copies").alias("all_copies"),
                                            F.min("text_sha256").alias("text_sha256")).drop("content"))
    return (hashed.drop("content").join(whole, "text_sha256", "left")
            .select("doc_id", F.coalesce("all_first", "first_id").alias("keep_id"),
                    F.coalesce("all_copies", "copies").alias("group_size"),
                    ((F.col("place") == 1) & F.coalesce("all_first", "first_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
                    "text_sha256"))
