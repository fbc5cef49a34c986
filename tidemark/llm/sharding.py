"""Shards that all hold the corpus's mixture of sources.

Rows are shuffled within their source by a keyed hash and ranked there.  Sorted by fractional rank
(place in the source over its size), every stretch of the order has the sources in proportion, and
cutting the order into equal stretches gives the shards.

Places are counted in two steps, counts of many small cells and then the place within a cell, so no
source and no shard is ever ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

CELL_ROWS = 4_096


def _fraction(*columns) -> Column:
    """A number in [0, 1) that depends on the columns like a random draw."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _places(rows: DataFrame, group: list[str], by: str, size: str, cell_rows: int) -> DataFrame:
    """Add ``place``: how many rows of the same group come before in the order of ``by`` (0 to 1), doc_id and text_crc32."""
    cells = rows.withColumn("cell", F.floor(F.col(by) * F.ceil(F.col(size) / cell_rows))).repartition(*group, "cell")
    counts = cells.groupBy(*group, "cell").agg(F.count("*").alias("held"))
    before = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*group, "cell", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(*group, "cell").orderBy(by, *[c for c in ("source", "doc_id", "text_crc32", "size") if c not in group])
    cells = cells.withColumn("place", F.row_number().over(within) - 1)
    return (cells.join(counts, [*group, "cell"])
            .withColumn("place", F.col("place") + F.col("before")).drop("cell", "before"))


def interleave_shards(docs: DataFrame, shards: int, seed: int = 0, cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, source, shard (0 to shards - 1), slot (its place there).

    Shards differ by at most one row.  ``size`` is the text's bytes in UTF-8 plus 16.

    ``docs`` needs doc_id, text and source; other columns are ignored.  A null text has no bytes; rows
    without a source form a source of their own; repeated rows are placed each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"))
    rows = rows.withColumn("draw", _fraction(F.lit(seed), F.col("doc_id"), F.col("text_crc32"))).checkpoint()
    sources = rows.groupBy("source").agg(F.count("*").alias("of_source"))
    ranked = _places(rows.join(sources, "source"), ["source"], "draw", "of_source", cell_rows)
    mixed = (ranked.withColumn("rank", (F.col("place") + _fraction(F.lit(seed), F.col("source"))) / F.col("of_source"))
             .drop("place").withColumns({"everything": F.lit(0), "all_rows": F.lit(rows.count())}))
    placed = _places(mixed, ["everything"], "rank", "all_rows", cell_rows)
    first = F.expr(f"(shard * all_rows + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", F.expr(f"cast(place * {shards} div all_rows as int)"))
            .select("doc_id", "size", "text_crc32", F.expr("nullif(substr(source, 2), '')").alias("source"), "shard",
                    (F.col("place") - first).cast("long").alias("slot")))
