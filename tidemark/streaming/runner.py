"""Reading change streams, folder sinks per micro-batch, and running queries to the end of their input."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.schemas import BINLOG
from tidemark.session import prepare


def read_change_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None,
                       spread_to: int | None = None) -> DataFrame:
    """The change log as a stream with the declared log schema: landed under a folder, or a stream of such rows.

    With ``spread_to``, each micro-batch is dealt round-robin over that many
    tasks before decoding: useful when a batch is a few large files, and
    unnecessary when batches span many files.
    """
    prepare(spark)
    if isinstance(source, DataFrame):
        stream = source
    else:
        reader = spark.readStream.schema(BINLOG)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.parquet(source)
    return stream.repartition(spread_to) if spread_to else stream


def read_topic_changes(spark: SparkSession, servers: str, topics: str, position: Column,
                       starting: str = "earliest") -> DataFrame:
    """A change topic as a stream of log rows, to pass to a job as its source (needs the Spark Kafka connector).

    ``position`` gives each record's log position from the topic's columns and ``parsed``, the envelope as a
    variant.  It must order all changes of all topics; offsets don't, since each partition counts its own.
    A record without a position fails the stream.  Database and table come from the envelope.
    """
    prepare(spark)
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting).load())
    value = F.col("value").cast("string")
    parsed = F.col("parsed")
    found = position.cast("bigint")
    return raw.withColumn("parsed", F.try_parse_json(value)).select(
        F.when(found.isNull(), F.raise_error(F.lit("change record without a log position"))).otherwise(found).alias("seq"),
        F.try_variant_get(parsed, "$.source.db", "string").alias("source_db"),
        F.try_variant_get(parsed, "$.source.table", "string").alias("source_table"),
        F.col("key").cast("string").alias("msg_key"), value.alias("value"), F.col("timestamp").alias("committed_at"))


def to_batch_folders(path: str, prepare_batch: Callable[[DataFrame], DataFrame] | None = None,
                     partition_by: Sequence[str] = ()):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>/attempt=<unique>``.

    A micro-batch replayed after a failure or restart writes a second copy
    beside the first instead of replacing it (at-least-once, append-only);
    readers keep one copy per record.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare_batch(batch) if prepare_batch else batch
        out.write.partitionBy(*partition_by).parquet(f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")
    return write


def stream_partitions(spark: SparkSession) -> int:
    """Shuffle partitions of a stream: at most two for each core.

    A micro-batch doesn't grow with the log, while each partition costs it a task, files and metrics for the driver.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """SQL settings for the queries started inside, which keep them; the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def run_every(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Start a query that looks for new input every ``interval`` and runs until it is stopped."""
    return writer.trigger(processingTime=interval).start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything a folder sink holds, with the micro-batch id as ``batch`` (every attempt's copy)."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch=*/attempt=*").drop("attempt")


def first_copies(records: DataFrame, key: str = "seq") -> DataFrame:
    """At-least-once output read back: the earliest batch's copy of each record."""
    cols = [c for c in records.columns if c != "batch"]
    first = records.groupBy(key).agg(F.min_by(F.struct(*cols), "batch").alias("_r"))
    return first.select(*[F.col(f"_r.{c}").alias(c) for c in cols])
