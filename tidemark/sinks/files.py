"""Writing published records, quarantined rejects and keyed tables to folders.

Folders are parquet; a Kafka topic takes the same ``key``/``value`` columns
through :func:`write_topic` when the Kafka connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUARANTINE_COLUMNS = ("seq", "source_db", "source_table", "reason", "value")


def append_records(records: DataFrame, path: str) -> None:
    """Append records to a folder; existing files are never rewritten."""
    records.write.mode("append").parquet(path)


def quarantine(rejects: DataFrame, path: str) -> None:
    """Append unusable change records with their reason, in place of a log line per record."""
    rejects.select(*QUARANTINE_COLUMNS).write.mode("append").parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_topic(records: DataFrame, topic: str | None, servers: str, options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` records to a Kafka topic with every replica acknowledging.

    Without ``topic``, each record goes to the topic that its column ``topic`` names.
    Needs the Spark Kafka connector; retries follow the producer settings.
    """
    opts = {"kafka.bootstrap.servers": servers, "kafka.acks": "all", "kafka.retries": "5"}
    if topic:
        opts["topic"] = topic
    opts.update(options or {})
    cols = [c for c in ("topic", "key", "value") if c in records.columns and (c != "topic" or not topic)]
    records.selectExpr(*[f"CAST({c} AS STRING) AS {c}" for c in cols]).write.format("kafka") \
        .options(**opts).save()
