"""Snapshots as changes: scan, initial start-up and earliest replay."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.coerce import ntz_as_utc
from tidemark.operators.records import envelope, row_struct
from tidemark.schemas import T_PROVIDER, SourceTable
from tidemark.sources.select import change_dedup, only_table

def snapshot_positions(points: DataFrame) -> dict[tuple[str, str], int]:
    """Log position of every snapshotted table, keyed by ``(database, table)``.

    ``snapshot_points`` has one row per snapshotted table (copies aside), so
    this reads a handful of rows in one small job.
    """
    rows = points.groupBy("source_db", "source_table").agg(F.max("position").alias("p")).collect()
    return {(r["source_db"], r["source_table"]): int(r["p"]) for r in rows}


def typed_snapshot_rows(base: DataFrame, table: SourceTable) -> DataFrame:
    """Snapshot rows with zone-less datetimes read as UTC instants and small ints widened."""
    cols = []
    for f in base.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp_ntz":
            c = ntz_as_utc(c)
        elif f.dataType.typeName() == "byte":
            c = c.cast("int")
        cols.append(c.alias(f.name))
    return base.select(*cols)


def snapshot_scan(base: DataFrame, table: SourceTable, position: int) -> DataFrame:
    """Each snapshot row as an ``r`` change envelope at the snapshot's position.

    ``value`` is ``{"before":null,"after":ROW,"op":"r"}`` with the table's
    columns by name, nulls written, datetimes as epoch milliseconds.
    """
    typed = typed_snapshot_rows(base, table)
    millis = [f.name for f in typed.schema.fields if f.dataType.typeName() == "timestamp"]
    row = row_struct(list(table.columns), millis)
    row_type = typed.select(row).schema[0].dataType
    return typed.select(
        F.lit(table.database).alias("source_db"), F.lit(table.table).alias("source_table"),
        F.lit(position).cast("bigint").alias("seq"), F.col(table.key).cast("bigint").alias("row_key"),
        envelope(F.lit(None).cast(row_type), row, F.lit("r"))
        .alias("value"))


def key_bounds(base: DataFrame, key: str, ranges: int) -> list[int]:
    """Keys that cut a table into at most ``ranges`` ranges of about equally many rows, however uneven the keys lie."""
    cuts = [k / ranges for k in range(1, ranges)]
    found = base.select(F.percentile_approx(F.col(key).cast("bigint"), cuts, 10_000)).first()[0]
    return sorted(set(found or []))


def range_predicates(key: str, bounds: Sequence[int]) -> list[str]:
    """A condition for each range between the bounds, to pass to a parallel JDBC read; every key meets exactly one."""
    if not bounds:
        return ["1 = 1"]
    inner = [f"{key} >= {low} AND {key} < {high}" for low, high in itertools.pairwise(bounds)]
    return [f"{key} < {bounds[0]}", *inner, f"{key} >= {bounds[-1]}"]


def key_ranges(base: DataFrame, key: str, ranges: int) -> DataFrame:
    """The ranges with their rows: range_no (from 1), lower_key (inclusive), upper_key (exclusive) and row_count."""
    bounds = key_bounds(base, key, ranges)
    cut = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    counts = base.groupBy((F.size(F.filter(cut, lambda b: b <= F.col(key))) + 1).alias("range_no")).count()
    listed = [(k + 1, low, high) for k, (low, high) in enumerate(itertools.pairwise([None, *bounds, None]))]
    return (base.sparkSession.createDataFrame(listed, "range_no int, lower_key long, upper_key long").join(counts, "range_no", "left")
            .select("range_no", "lower_key", "upper_key", F.coalesce("count", F.lit(0)).cast("long").alias("row_count")))


def log_after(binlog: DataFrame, table: SourceTable, position: int) -> DataFrame:
    """Distinct log changes of one table after its snapshot position."""
    return change_dedup(only_table(binlog, table).where(F.col("seq") > F.lit(position)))


def initial_startup(binlog: DataFrame, snapshots: dict[SourceTable, tuple[DataFrame, int]]) -> DataFrame:
    """Snapshot rows, then only the log changes after each snapshot: no gap, no repeat.

    ``snapshots`` maps each table to its snapshot rows and position.
    Log rows have a null ``row_key`` and pass their value as landed.
    """
    parts = []
    for table, (base, position) in snapshots.items():
        parts.append(snapshot_scan(base, table, position))
        parts.append(log_after(binlog, table, position).select(
            "source_db", "source_table", "seq", F.lit(None).cast("bigint").alias("row_key"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def earliest_replay(binlog: DataFrame, table: SourceTable = T_PROVIDER) -> DataFrame:
    """Every retained change of a table from the start of the log, no snapshot, nothing filtered by value."""
    return change_dedup(only_table(binlog, table)).select("seq", "msg_key", "value", "committed_at")


__all__ = ["key_bounds", "key_ranges", "range_predicates", "snapshot_positions", "typed_snapshot_rows", "snapshot_scan", "log_after", "initial_startup",
           "earliest_replay"]
