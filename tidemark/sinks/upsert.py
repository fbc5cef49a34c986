"""Keyed upsert records: per-key order on write, tombstones, and a topic form."""

from __future__ import annotations

from pyspark.sql import DataFrame


def in_key_order(records: DataFrame) -> DataFrame:
    """Records hashed by key and sorted by ``seq`` within each partition.

    A consumer reading one partition sees each key's records in log order,
    as a keyed topic would deliver them.
    """
    return records.repartition("key").sortWithinPartitions("seq")


def write_keyed(records: DataFrame, path: str) -> None:
    """Append keyed records (``seq, key, value``; null value = tombstone) to a folder in per-key order."""
    in_key_order(records).write.mode("append").parquet(path)
