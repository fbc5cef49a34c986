"""Shrinking the landed change log without changing what a replay of it builds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date
from tidemark.operators import parse as P
from tidemark.plans import inputs as I
from tidemark.plans.capture import LANDED, land, landed_changes
from tidemark.schemas import RECHARGE_INFO, SOURCE_TABLES, T_PROVIDER, USER_INFO, SourceTable
from tidemark.session import run_dir
from tidemark.sources.select import only_table
from tidemark.sources.tables import Tables

#: Changes committed from this instant on are all kept.
KEEP_FROM = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
COLUMNS = ("seq", "source_db", "source_table", "value", "committed_at")


def landed_log(spark: SparkSession, table_dir: str, table: SourceTable | None = None, dates: Column | None = None) -> DataFrame:
    """The landed change table, of which only the folders of ``table`` and of the wanted ``dates`` are read."""
    log = spark.read.schema(LANDED).parquet(table_dir)
    log = log if table is None else only_table(log, table)
    return log if dates is None else log.where(dates)


def _last_of_keys(log: DataFrame) -> DataFrame:
    """Positions of the last change of every key of the three source tables."""
    keyed = (P.dim_keys(only_table(log, USER_INFO)).select(F.lit(USER_INFO.table).alias("of"), F.col("key_text").alias("key"), "seq"),
             P.parse_fact(only_table(log, RECHARGE_INFO)).select(F.lit(RECHARGE_INFO.table).alias("of"), F.col("id").cast("string").alias("key"), "seq"),
             P.changelog_table(only_table(log, T_PROVIDER)).select(F.lit(T_PROVIDER.table).alias("of"), F.col("id").cast("string").alias("key"), "seq"))
    every = keyed[0].unionByName(keyed[1]).unionByName(keyed[2]).where("key IS NOT NULL")
    return every.groupBy("of", "key").agg(F.max("seq").alias("seq")).select("seq")


def shrink_log(spark: SparkSession, table_dir: str, kept_dir: str, keep_from: dt.datetime = KEEP_FROM) -> DataFrame:
    """The landed log without old changes that later old ones replaced.

    Older changes that stay are written to ``kept_dir``; later dates are read where they lie.  Nothing of
    the landed table is touched, so a failed run loses nothing; old folders may go once this one is complete.
    """
    first_whole_day = (keep_from + dt.timedelta(days=1, microseconds=-1)).date()
    old = landed_log(spark, table_dir, dates=F.col("commit_date") < F.lit(first_whole_day)).withColumn("old", F.col("committed_at") < F.lit(keep_from))
    ours = F.lit(False)
    for table in SOURCE_TABLES:
        ours = ours | ((F.col("source_db") == table.database) & (F.col("source_table") == table.table))
    replaceable = F.col("old") & ours
    last = _last_of_keys(old.where("old").select("seq", "source_db", "source_table", "value"))
    kept = old.where(~replaceable).select(*COLUMNS).unionByName(old.where(replaceable).join(last, "seq", "left_semi").select(*COLUMNS))
    parts = ["source_db", "source_table", "commit_date"]
    kept.withColumn("commit_date", utc_date(F.col("committed_at"))).hint("rebalance", *parts).write.partitionBy(*parts).parquet(kept_dir)
    later = landed_log(spark, table_dir, dates=F.col("commit_date") >= F.lit(first_whole_day))
    return spark.read.schema(LANDED).parquet(kept_dir).select(*COLUMNS).unionByName(later.select(*COLUMNS))


def change_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the change log and shrink it: the last old change of each key, and everything since the instant."""
    out = run_dir(spark, "retention")
    land(landed_changes(I.all_changes(Tables(spark, data_dir))), f"{out}/changes", f"{out}/quarantine")
    return shrink_log(spark, f"{out}/changes", f"{out}/kept")


# Reference SQL (DuckDB).
CHANGE_LOG_RETENTION_SQL = I.change_views_sql("""
SELECT c.seq, c.source_db, c.source_table, c.value, c.committed_at FROM changes c
WHERE c.committed_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' OR c.seq IN (SELECT seq FROM last_of_keys)
   OR (c.source_db, c.source_table) NOT IN (('game_billing', 'user_info'), ('game_billing', 'recharge_info'), ('supply_hub', 't_provider'))
""", extra_views="""
keys AS (SELECT 'u' AS kind, key_text AS key, seq FROM dims
  UNION ALL SELECT 'r', CAST(id AS VARCHAR), seq FROM facts_all WHERE id IS NOT NULL
  UNION ALL SELECT 'p', CAST(id AS VARCHAR), seq FROM changelog WHERE id IS NOT NULL),
last_of_keys AS (SELECT max(k.seq) AS seq FROM keys k JOIN changes c USING (seq)
  WHERE c.committed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY k.kind, k.key)
""")
