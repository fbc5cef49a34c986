"""Keyed state from change rows: last write wins, deletes remove.

All reductions are ``max_by`` over a struct, so each key keeps one whole row
(never a per-column last value) and partial aggregation collapses a hot key
to one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.parse import apply_delete_marker
from tidemark.schemas import DELETE_MARKER

def last_write_wins(changes: DataFrame, keys: Sequence[str], fields: Sequence[str],
                    deleted: str = "is_deleted", seq: str = "seq") -> DataFrame:
    """The latest change per key; keys whose latest change deletes are dropped.

    Output: ``keys``, ``fields`` and ``last_seq``.  Order of arrival does not
    matter, only ``seq``; repeated deliveries of a change are harmless.
    """
    row = F.struct(F.col(seq).alias("last_seq"), F.col(deleted).alias("_deleted"), *fields)
    latest = changes.groupBy(*keys).agg(F.max_by(row, F.col(seq)).alias("_last"))
    return latest.where(~F.col("_last._deleted")).select(
        *keys, *[F.col(f"_last.{f}").alias(f) for f in fields], F.col("_last.last_seq").alias("last_seq"))


def dim_state(dims: DataFrame, delete_marker: str | None = DELETE_MARKER) -> DataFrame:
    """Current user row per key text from parsed user changes.

    A change deletes when it is a delete or, following the legacy delete
    convention, when its username is exactly ``delete_marker``.  Deleting an absent key
    does nothing and a deleted key can return.
    """
    marked = apply_delete_marker(dims, delete_marker)
    return last_write_wins(marked, ["key_text"],
                           ["user_id", "username", "phone_num", "login_time", "status"])
