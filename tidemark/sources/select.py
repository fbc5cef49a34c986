"""Selecting and de-duplicating landed change records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import SourceTable


def _full_match(column: Column, patterns: Sequence[str]) -> Column:
    """True when ``column`` fully matches one of the regular expressions."""
    cond = F.lit(False)
    for pattern in patterns:
        cond = cond | column.rlike(f"^(?:{pattern})$")
    return cond


_REGEX_META = set(".^$*+?{}[]|()\\")


def _literal(pattern: str) -> str | None:
    """The name a pattern stands for when it has no regex syntax besides ``\\.``."""
    plain = pattern.replace("\\.", "\0")
    if any(ch in _REGEX_META for ch in plain):
        return None
    return plain.replace("\0", ".")


def table_select(changes: DataFrame, databases: Sequence[str], tables: Sequence[str]) -> DataFrame:
    """Keep changes whose database and ``database.table`` fully match a pattern.

    Patterns are case-sensitive regular expressions anchored at both ends.
    Patterns made only of a literal name become equality tests, which reach
    the parquet scan as pushed filters.
    """
    db_lits = [_literal(p) for p in databases]
    if all(db_lits):
        db_cond = F.col("source_db").isin(db_lits)
    else:
        db_cond = _full_match(F.col("source_db"), databases)
    tbl_lits = [_literal(p) for p in tables]
    if all(t and t.count(".") == 1 for t in tbl_lits):
        tbl_cond = F.lit(False)
        for t in tbl_lits:
            db, name = t.split(".")
            tbl_cond = tbl_cond | ((F.col("source_db") == db) & (F.col("source_table") == name))
    else:
        tbl_cond = _full_match(F.concat_ws(".", "source_db", "source_table"), tables)
    return changes.where(db_cond & tbl_cond)


def only_table(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Changes of exactly one source table (pushed down to the scan)."""
    return changes.where((F.col("source_db") == table.database) & (F.col("source_table") == table.table))


def change_dedup(changes: DataFrame) -> DataFrame:
    """One row per log position: repeated deliveries are identical copies."""
    return changes.dropDuplicates(["seq"])


# Inputs with more splits than this are never reshuffled for decoding: past a
# few dozen splits (a few GB) the shuffle would cost more than idle cores.
SPREAD_MAX_SPLITS = 64


def spread(changes: DataFrame) -> DataFrame:
    """Spread a small input over every core before per-record decoding.

    A scan yields one task per file split; a folder with a handful of splits
    would leave most cores idle during JSON decoding.  Only inputs with
    fewer splits than cores and at most :data:`SPREAD_MAX_SPLITS` splits are
    dealt round-robin; larger inputs keep their scan partitioning.
    """
    cores = changes.sparkSession.sparkContext.defaultParallelism
    splits = changes.rdd.getNumPartitions()
    if splits >= cores or splits > SPREAD_MAX_SPLITS:
        return changes
    return changes.repartition(cores)
