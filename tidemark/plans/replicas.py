"""Scheduled refreshes of the stored user, recharge and provider tables, with a log of what each run did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date
from tidemark.operators.in_force import in_force
from tidemark.plans import inputs as I
from tidemark.plans.tables import PROVIDERS, RECHARGES, USERS, Replica
from tidemark.session import ensure_checkpoint_dir, run_dir
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.select import change_dedup
from tidemark.sources.tables import Tables


def effects(changes: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """What distinct changes do to a stored table, as one row: changes, upserts, deletes, live_rows, last_seq.

    A change that is older than what is stored for its key does nothing, nor does the delete of an absent key.
    """
    told = (stored.select(key, F.col("last_seq").alias("seq"), (~F.col("removed")).alias("live"), F.lit(-1).cast("long").alias("at"))
            .unionByName(changes.select(key, "seq", (~F.col("removed")).alias("live"), F.col("seq").alias("at"))))
    met = in_force(changes.select(key, "seq", "removed", F.col("seq").alias("at")), told, [key], order="at")
    was_live = F.coalesce("state.live", F.lit(False))
    applies = F.coalesce(F.col("state.seq") < F.col("seq"), F.lit(True))
    live_before = stored.where(~F.col("removed")).count()
    return met.agg(
        F.count("*").alias("changes"), F.count_if(applies & ~F.col("removed")).alias("upserts"),
        F.count_if(applies & F.col("removed") & was_live).alias("deletes"),
        (F.lit(live_before) + F.count_if(applies & ~F.col("removed") & ~was_live)
         - F.count_if(applies & F.col("removed") & was_live)).alias("live_rows"),
        F.max("seq").alias("last_seq"))


def refresh_month(tb: Tables, replica: Replica, stored: KeyedTable, month: dt.date, report: str) -> None:
    """Apply the changes committed in one UTC month to the stored table and append what they did to ``report``.

    The report is written before the table, so a run that fails in between reports the same again when it
    is repeated; a run that is done isn't done again.
    """
    if stored.has_run(month.isoformat()):
        return
    following = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    begin, end = (F.lit(dt.datetime(d.year, d.month, 1, tzinfo=dt.timezone.utc)) for d in (month, following))
    committed = (F.col("committed_at") >= begin) & (F.col("committed_at") < end)
    changes = change_dedup(replica.later(tb, committed)).checkpoint()
    (effects(changes, stored.rows(), replica.key).where("changes > 0")
     .select(F.lit(replica.source.table).alias("source_table"), F.lit(month).alias("run_month"), "*")
     .write.mode("append").parquet(report))
    stored.merge(changes, month.isoformat())


def replica_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep stored copies of the three source tables through monthly runs; one row per table and run with changes."""
    ensure_checkpoint_dir(spark)
    tb, work = Tables(spark, data_dir), run_dir(spark, "replicas")
    after = min(I.positions(tb).values())
    months = [r[0] for r in tb.binlog.where(F.col("seq") > F.lit(after))
              .select(F.trunc(utc_date(F.col("committed_at")), "month").alias("month")).distinct()
              .where("month IS NOT NULL").orderBy("month").collect()]
    for replica in (USERS, RECHARGES, PROVIDERS):
        stored = KeyedTable(spark, f"{work}/{replica.source.table}", [replica.key], replica.fields)
        stored.merge(replica.base(tb), "snapshot")
        for month in months:
            refresh_month(tb, replica, stored, month, f"{work}/report")
    return spark.read.parquet(f"{work}/report").dropDuplicates(["source_table", "run_month"])


# Reference SQL (DuckDB): what each month's changes did, from all changes of a key in order of position.
REPLICA_REFRESH_RUNS_SQL = I.change_views_sql("""
SELECT source_table, run_month, count(*) AS changes, count(*) FILTER (upsert) AS upserts,
  count(*) FILTER (gone) AS deletes,
  CAST((SELECT count(*) FROM snapshot_keys s WHERE s.source_table = e.source_table)
    + sum(sum(CASE WHEN upsert AND NOT was_live THEN 1 WHEN gone THEN -1 ELSE 0 END))
      OVER (PARTITION BY source_table ORDER BY run_month) AS BIGINT) AS live_rows,
  max(seq) AS last_seq
FROM (SELECT *, NOT stale AND NOT removes AS upsert, NOT stale AND removes AND was_live AS gone
      FROM (SELECT *, coalesce(max(seq) OVER before > seq, false) AS stale,
                   coalesce(NOT arg_max(removes, seq) OVER before, false) AS was_live
            FROM moves WINDOW before AS (PARTITION BY source_table, key ORDER BY run_month NULLS FIRST, seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
      WHERE run_month IS NOT NULL) e
GROUP BY source_table, run_month
""", """
snapshot_keys AS (
  SELECT DISTINCT 'user_info' AS source_table, CAST(user_id AS VARCHAR) AS key FROM user_base
  UNION ALL SELECT DISTINCT 'recharge_info', CAST(id AS VARCHAR) FROM recharge_base
  UNION ALL SELECT DISTINCT 't_provider', CAST(id AS VARCHAR) FROM provider_base),
keyed AS (
  SELECT 'user_info' AS source_table, key_text AS key, seq, removes FROM dims_marked
  UNION ALL SELECT 'recharge_info', CAST(id AS VARCHAR), seq, op = 'd' FROM facts_all WHERE id IS NOT NULL
  UNION ALL SELECT 't_provider', CAST(id AS VARCHAR), seq, op = 'd' FROM changelog WHERE id IS NOT NULL),
moves AS (
  SELECT k.source_table, k.key, k.seq, k.removes,
    CAST(date_trunc('month', c.committed_at AT TIME ZONE 'UTC') AS DATE) AS run_month
  FROM keyed k JOIN positions p USING (source_table) JOIN changes c USING (seq) WHERE k.seq > p.position
  UNION ALL SELECT source_table, key, position, false, NULL FROM snapshot_keys JOIN positions USING (source_table))
""")
