"""Streaming jobs: each runs a checkpointed query over a change-log source into a folder sink.

Every ``run_*`` function processes what the source holds now and stops
(``availableNow``); run it again on the same checkpoint to resume after the
last committed micro-batch.  With ``every`` (such as ``"50 seconds"``) it
returns a query that runs on, with a checkpoint at that interval, until it is
stopped.  A source is a folder of landed log files or a stream of log rows
(:func:`~tidemark.streaming.runner.read_topic_changes`); a sink is a folder or
a ``foreachBatch`` function.  ``read_*`` functions give a sink's contents as
the table it stands for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.envelope import decode, rejects
from tidemark.functions.time import utc_hour
from tidemark.operators import parse as P
from tidemark.operators import records as R
from tidemark.plans.enrichment import enriched_snapshot
from tidemark.plans.inputs import snapshot_dims
from tidemark.plans.mirror import PROVIDER_VALUE_SCHEMA, mirror_records
from tidemark.schemas import RECHARGE_INFO, T_PROVIDER, USER_INFO
from tidemark.sinks.files import QUARANTINE_COLUMNS, write_topic
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sinks.upsert import in_key_order
from tidemark.sources.select import only_table
from tidemark.sources.snapshot import snapshot_positions
from tidemark.sources.tables import Tables
from tidemark.streaming import enrich as SE
from tidemark.streaming.runner import (
    first_copies, read_batches, read_change_stream, run_available, run_every, settings, stream_partitions, to_batch_folders,
)


#: The folder number of what a stream publishes before its first micro-batch.
SNAPSHOT_BATCH = -1

Source = str | DataFrame
Sink = str | Callable[[DataFrame, int], None]


def run_stream(stream: DataFrame, sink: Sink, checkpoint: str, name: str, mode: str = "append", prepare=None,
               every: str | None = None, partition_by=(), partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` into ``sink``: to the end of its input, or looking for more ``every`` so often until it is stopped.

    ``partitions`` is the number of shuffle partitions, by default :func:`~tidemark.streaming.runner.stream_partitions`;
    a checkpoint keeps that of its first start.
    """
    write = sink if callable(sink) else to_batch_folders(sink, prepare, partition_by)
    writer = (stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    spark = stream.sparkSession
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions or stream_partitions(spark))}):
        return run_every(writer, every) if every else run_available(writer)


def _enriched(stream: DataFrame, sink: Sink, checkpoint: str, name: str, form=None, every: str | None = None,
              users_first: bool = False) -> StreamingQuery:
    """Run a change stream through :func:`~tidemark.streaming.enrich.enriching_parsed` into ``sink``, as ``form`` makes of its rows."""
    write = sink if callable(sink) else to_batch_folders(sink)
    formed = write if form is None else lambda rows, batch_id: write(form(rows), batch_id)
    return run_stream(SE.parsed_changes(stream), SE.enriching_parsed(formed, checkpoint, users_first=users_first), checkpoint, name, every=every)


def run_enrich_stream(spark: SparkSession, source: Source, sink: Sink, checkpoint: str,
                      max_files_per_trigger: int | None = None, spread_to: int | None = None, every: str | None = None):
    """Enrich recharges from the change stream with keyed user state; typed rows to ``sink``."""
    changes = read_change_stream(spark, source, max_files_per_trigger, spread_to)
    return _enriched(changes, sink, checkpoint, "enrich_stream", every=every)


def read_enriched(spark: SparkSession, sink: str) -> DataFrame:
    return first_copies(read_batches(spark, sink))


def run_quarantine_stream(spark: SparkSession, source: Source, sink: Sink, checkpoint: str,
                          max_files_per_trigger: int | None = None, every: str | None = None):
    """Divert unusable change records, with their reason, to ``sink``; each rejected position once."""
    unusable = rejects(read_change_stream(spark, source, max_files_per_trigger)).select(*QUARANTINE_COLUMNS).dropDuplicates(["seq"])
    return run_stream(unusable, sink, checkpoint, "quarantine", every=every)


def run_recharge_enrichment_stream(spark: SparkSession, source: Source, sink: Sink, quarantine: str, checkpoint: str,
                                   max_files_per_trigger: int | None = None, spread_to: int | None = None):
    """Publish enriched recharge records (``seq, id, op, dim_hit, value``) and quarantine unusable records.

    Two queries share the source, each with its own checkpoint under ``checkpoint``.
    """
    changes = read_change_stream(spark, source, max_files_per_trigger, spread_to)
    _enriched(changes, sink, f"{checkpoint}/records", "recharge_records", SE.enriched_records)
    only_two = changes.where(F.col("source_db") == USER_INFO.database) \
        .where(F.col("source_table").isin("user_info", "recharge_info"))
    run_stream(rejects(only_two).select(*QUARANTINE_COLUMNS).dropDuplicates(["seq"]), quarantine, f"{checkpoint}/quarantine", "recharge_quarantine")


def run_recharge_enrichment_live(tb: Tables, source: Source, sink: str, quarantine: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None, every: str | None = None):
    """Publish enriched recharges from both snapshots on: the snapshot's recharges first, then those of the log.

    The users of the snapshot are the stream's first state, so a recharge finds them without any change of
    theirs in the log.  Log changes up to a table's snapshot position are left out.  A restart on the same
    checkpoint goes on in the log and doesn't read the snapshots again.  Unusable records go to ``quarantine``.
    """
    spark = tb.spark
    positions = snapshot_positions(tb.snapshot_points)
    after = [(F.col("source_db") == t.database) & (F.col("source_table") == t.table) & (F.col("seq") > positions[(t.database, t.table)])
             for t in (USER_INFO, RECHARGE_INFO)]
    changes = read_change_stream(spark, source, max_files_per_trigger).where(after[0] | after[1])
    SE.start_with(SE.kept_users(spark, f"{checkpoint}/records"),
                  P.apply_delete_marker(snapshot_dims(tb, positions[(USER_INFO.database, USER_INFO.table)])))
    started = KeyedTable(spark, f"{sink}/started", ["table"], ["rows"])
    if not started.has_run("snapshot"):
        to_batch_folders(sink)(SE.enriched_records(enriched_snapshot(tb)), SNAPSHOT_BATCH)
        started.merge(spark.createDataFrame([(RECHARGE_INFO.table, None, 0, False)], "table string, rows long, seq long, removed boolean"), "snapshot")
    query = _enriched(changes, sink, f"{checkpoint}/records", "recharge_live", SE.enriched_records, every)
    return query, run_stream(rejects(changes).select(*QUARANTINE_COLUMNS), quarantine, f"{checkpoint}/quarantine", "recharge_live_quarantine", every=every)


def read_live_records(spark: SparkSession, sink: str) -> DataFrame:
    """Published records, each once: those of the snapshot share a position and differ by id."""
    return read_batches(spark, sink).drop("batch").dropDuplicates(["seq", "id"])


def run_provider_mirror_stream(spark: SparkSession, source: Source, sink: Sink, checkpoint: str,
                               max_files_per_trigger: int | None = None, every: str | None = None):
    """Provider changes as keyed upsert records, written in per-key ``seq`` order within each batch."""
    changes = only_table(read_change_stream(spark, source, max_files_per_trigger), T_PROVIDER)
    records = mirror_records(P.changelog_table(changes).dropDuplicates(["seq"]))
    return run_stream(records, sink, checkpoint, "provider_mirror", prepare=in_key_order, every=every)


def run_dim_state_stream(spark: SparkSession, source: Source, sink: Sink, checkpoint: str,
                         max_files_per_trigger: int | None = None, every: str | None = None):
    """Current user row per key, emitted as an update or a removal for each key a batch changes.

    ``max_by`` over ``seq`` makes late or repeated changes harmless: a change
    not newer than the key's last applied one changes nothing.
    """
    dims = P.apply_delete_marker(P.parse_dim(only_table(read_change_stream(spark, source, max_files_per_trigger),
                                                        USER_INFO)))
    row = F.struct(F.col("seq").alias("last_seq"), F.col("is_deleted").alias("removed"), "user_id", "username",
                   "phone_num", "login_time", "status")
    latest = dims.groupBy("key_text").agg(F.max_by(row, "seq").alias("_r")).select("key_text", "_r.*")
    return run_stream(latest, sink, checkpoint, "dim_state", mode="update", every=every)


def read_dim_state(spark: SparkSession, sink: str) -> DataFrame:
    """The user table a dim-state sink stands for: latest update per key, removals dropped."""
    updates = read_batches(spark, sink)
    row = F.struct(*[c for c in updates.columns if c not in ("key_text", "batch")])
    latest = updates.groupBy("key_text").agg(F.max_by(row, "last_seq").alias("_r"))
    return latest.where(~F.col("_r.removed")).select(
        "key_text", "_r.user_id", "_r.username", "_r.phone_num", "_r.login_time", "_r.status", "_r.last_seq")


def compacted_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["key"], ["value"])


def run_upsert_compact_stream(spark: SparkSession, source: Source, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, every: str | None = None):
    """Merge each batch of provider upsert records into the keyed table under ``table``, each batch once."""
    changes = only_table(read_change_stream(spark, source, max_files_per_trigger), T_PROVIDER)
    records = mirror_records(P.changelog_table(changes)).withColumn("removed", F.col("value").isNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = compacted_table(batch.sparkSession, table)
        if not stored.has_run(str(batch_id)):
            stored.merge(batch, str(batch_id))

    return run_stream(records, merge, checkpoint, "upsert_compact", every=every)


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The provider table that the merged upsert records stand for."""
    return R.upsert_compact(compacted_table(spark, table).live().withColumnRenamed("last_seq", "seq"), PROVIDER_VALUE_SCHEMA)


def topic_records(changes: DataFrame) -> DataFrame:
    """Every change as a record of its table's topic: ``seq, topic, key, value``, text unchanged.

    Unusable records go to the table's ``.rejected`` topic.  A null value with a key is a tombstone, which
    belongs to the table like any change.
    """
    usable = F.col("reason").isNull() | (F.col("value").isNull() & F.col("msg_key").isNotNull())
    table = F.concat_ws(".", "source_db", "source_table")
    return decode(changes).select("seq", F.when(usable, table).otherwise(F.concat(table, F.lit(".rejected"))).alias("topic"),
                                  F.col("msg_key").alias("key"), "value")


def in_topic_order(records: DataFrame) -> DataFrame:
    """Records of one topic and key in one partition and in ``seq`` order; those without a key are spread."""
    return records.repartition("topic", F.coalesce("key", F.col("seq").cast("string"))).sortWithinPartitions("topic", "seq")


def run_change_topics_stream(spark: SparkSession, source: Source, sink: Sink, checkpoint: str,
                             max_files_per_trigger: int | None = None, every: str | None = "50 seconds"):
    """Publish the change log to one topic per source table: folders under ``sink``, or topics through :func:`to_topics`."""
    records = topic_records(read_change_stream(spark, source, max_files_per_trigger))
    return run_stream(records, sink, checkpoint, "change_topics", prepare=in_topic_order, every=every, partition_by=("topic",))


def to_topics(servers: str, options: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A sink for records with a ``topic`` column: each goes to the topic it names, acknowledged by every replica."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_topic(in_topic_order(batch), None, servers, options)
    return write


def run_change_counts_stream(spark: SparkSession, source: Source, sink: Sink, checkpoint: str,
                             max_files_per_trigger: int | None = None, every: str | None = None):
    """Hourly distinct changes per source table, updated as rows land, however late; repeats ignored."""
    changes = read_change_stream(spark, source, max_files_per_trigger)
    counts = changes.dropDuplicates(["seq"]).groupBy(
        "source_db", "source_table", utc_hour(F.col("committed_at")).alias("commit_hour")) \
        .agg(F.count(F.lit(1)).alias("changes"))
    return run_stream(counts, sink, checkpoint, "change_counts", mode="update", every=every)


def read_change_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of each group in a change-count sink."""
    updates = read_batches(spark, sink)
    latest = updates.groupBy("source_db", "source_table", "commit_hour").agg(
        F.max_by("changes", "batch").alias("changes"))
    return latest


def run_enrich_unordered(spark: SparkSession, user_source: Source, recharge_source: Source, sink: Sink,
                         checkpoint: str, max_files_per_trigger: int | None = None, every: str | None = None):
    """Enrichment fed by two independent readers, user changes and recharges, with no common order."""
    users = only_table(read_change_stream(spark, user_source, max_files_per_trigger), USER_INFO)
    recharges = read_change_stream(spark, recharge_source, max_files_per_trigger)
    return _enriched(users.unionByName(recharges), sink, checkpoint, "enrich_unordered", every=every, users_first=True)
