"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.session import prepare


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name``.parquet under ``data_dir`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The change log and snapshots of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir

    def landed(self, files: Sequence[str]) -> Tables:
        """The same tables with only these files of the change log."""
        return self.with_log(self.spark.read.schema(schemas.BINLOG).parquet(*files))

    def with_log(self, changes: DataFrame) -> Tables:
        """The same snapshots with ``changes`` as the change log, read in the session of ``changes``."""
        other = Tables(changes.sparkSession, self.data_dir)
        other.binlog = changes
        return other

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    @cached_property
    def binlog(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "binlog")

    @cached_property
    def user_base(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "user_base")

    @cached_property
    def recharge_base(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "recharge_base")

    @cached_property
    def provider_base(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "provider_base")

    @cached_property
    def snapshot_points(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "snapshot_points")


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, key: str, lower: int = 0, upper: int = 0, partitions: int = 1,
                       properties: dict[str, str] | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Snapshot a source table over JDBC in ``partitions`` parallel key ranges.

    Each task reads one range of the integer primary key ``key`` between
    ``lower`` and ``upper``, so a large table is copied in parallel without
    one connection reading it all.  Needs the database's JDBC driver on the
    classpath; the result feeds :func:`tidemark.sources.snapshot.snapshot_scan`.
    Where keys lie unevenly, give ``predicates`` instead, one for each task, such as
    :func:`tidemark.sources.snapshot.range_predicates` makes from a sample of the keys.
    """
    prepare(spark)
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
