"""Replacing a running enrichment stream by one that reads more of the user row, without replaying the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.enrich import USER_DETAILS, enriching_parsed, kept_users, parsed_changes, start_with
from tidemark.streaming.jobs import Sink, Source, run_stream
from tidemark.streaming.runner import read_change_stream, to_batch_folders


def saved_users(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The users that a stopped enrichment stream had saved, deleted ones included: ``key_text, last_seq, live`` and their details."""
    return kept_users(spark, checkpoint).rows().select("key_text", "last_seq", (~F.col("removed")).alias("live"), *USER_DETAILS)


def run_enrich_upgraded(spark: SparkSession, source: Source, saved: DataFrame, sink: Sink, checkpoint: str, numbers: Sequence[str],
                        partitions: int | None = None, max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Go on with the enrichment from ``saved`` users, with further int fields ``numbers`` of the user row.

    ``source`` must start where the earlier stream stopped.  ``saved`` is read for the first start on
    ``checkpoint`` only.  ``partitions`` is the number of partitions in which users and recharges meet, which a
    checkpoint keeps for good; a new one, as here, is the occasion to change it.
    """
    changes = read_change_stream(spark, source, max_files_per_trigger)
    start_with(kept_users(spark, checkpoint, numbers), saved.select(
        "key_text", F.col("last_seq").alias("seq"), (~F.col("live")).alias("is_deleted"), *USER_DETAILS,
        *[F.lit(None).cast("int").alias(name) for name in numbers]))
    write = sink if callable(sink) else to_batch_folders(sink)
    return run_stream(parsed_changes(changes, numbers), enriching_parsed(write, checkpoint, numbers), checkpoint, "enrich_upgraded",
                      every=every, partitions=partitions)
