"""Daily exports of what changed in the user, recharge and provider tables, for copies kept elsewhere."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date
from tidemark.operators.records import row_struct, to_json_keep_nulls
from tidemark.plans import inputs as I
from tidemark.plans.tables import PROVIDERS, RECHARGES, USERS, Replica
from tidemark.session import ensure_checkpoint_dir, run_dir
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.tables import Tables


def net_changes(before: DataFrame, changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Per key and ``delta_date``, how its row at the end of that date differs from the date before.

    ``before`` holds the rows at the start (``key``, ``fields``, ``seq``, ``removed``), ``changes`` the same and
    ``delta_date``.  The largest ``seq`` so far gives a key's row, so a change committed late undoes nothing.
    Gives ``key``, ``fields``, ``delta_date`` and ``change``: ``insert``, ``update`` or ``delete``.  A key's
    changes are first reduced to one row a date, so none is too large to be walked in one task.
    """
    state = F.struct("seq", (~F.col("removed")).alias("live"), F.struct(*[F.when(~F.col("removed"), F.col(c)).alias(c) for c in fields]).alias("row"))
    daily = (before.withColumn("delta_date", F.lit(None).cast("date")).unionByName(changes)
             .groupBy(key, "delta_date").agg(F.max_by(state, "seq").alias("state"), F.max("seq").alias("top")))
    dates = Window.partitionBy(key).orderBy(F.col("delta_date").asc_nulls_first())
    now = F.max_by("state", "top").over(dates.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.max_by("state", "top").over(dates.rowsBetween(Window.unboundedPreceding, -1))
    walked = daily.select(key, "delta_date", now.alias("now"), last.alias("last"))
    was, lives = F.coalesce("last.live", F.lit(False)), F.col("now.live")
    change = (F.when(lives & ~was, "insert").when(was & ~lives, "delete")
              .when(lives & was & ~F.col("now.row").eqNullSafe(F.col("last.row")), "update"))
    return (walked.withColumn("change", change).where("delta_date IS NOT NULL AND change IS NOT NULL")
            .select(key, "now.row.*", "delta_date", "change"))


def _delta_rows(net: DataFrame, replica: Replica) -> DataFrame:
    columns = [replica.key, *replica.fields]
    millis = [name for name, kind in net.dtypes if kind == "timestamp"]
    value = F.when(F.col("change") != "delete", to_json_keep_nulls(row_struct(columns, millis)))
    return net.select(F.lit(replica.source.table).alias("source_table"), "delta_date", F.col(replica.key).cast("string").alias("row_key"),
                      "change", value.alias("value"))


class DeltaExport:
    """Daily deltas under ``path``, with the stored tables that they are taken from.

    Each date's rows lie in a folder of their own and are never rewritten.  For readers who need the tables
    rather than the days, :meth:`compact` puts the deltas so far together, one for each row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.compacted = KeyedTable(spark, f"{path}/compacted", ["source_table", "row_key"], ["change", "value"])

    def export(self, tb: Tables, replica: Replica, last: dt.date) -> None:
        """Export the dates up to ``last`` that aren't exported yet; the first export starts from the snapshot.

        Exporting a date again does nothing.  An export that failed before it was entered in the stored table's
        log is repeated whole; :meth:`deltas` reads what it wrote twice once.
        """
        stored = KeyedTable(self.spark, f"{self.path}/tables/{replica.source.table}", [replica.key], replica.fields)
        if stored.last_seq() is None:
            stored.merge(replica.base(tb))
        done = stored.last_run()
        if done is not None and done >= last.isoformat():
            return

        def midnight(day: dt.date):
            return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1))

        committed = F.col("committed_at") < midnight(last)
        if done is not None:
            committed = committed & (F.col("committed_at") >= midnight(dt.date.fromisoformat(done)))
        ensure_checkpoint_dir(self.spark)
        changes = replica.later(tb, committed, keep=("committed_at",)).withColumn("delta_date", utc_date(F.col("committed_at"))) \
            .drop("committed_at").checkpoint()
        before = stored.rows().withColumnRenamed("last_seq", "seq")
        if done is not None:  # rows that no change names can't differ
            before = before.join(changes.select(replica.key).distinct(), replica.key, "left_semi")
        deltas = _delta_rows(net_changes(before, changes, replica.key, replica.fields), replica)
        deltas.repartitionByRange("delta_date", "row_key").write.mode("append").partitionBy("delta_date").parquet(f"{self.path}/days")
        stored.merge(changes, last.isoformat())

    def deltas(self) -> DataFrame:
        """``source_table, delta_date, row_key, change, value``: one row per date and row that differs."""
        days = self.spark.read.schema("source_table string, row_key string, change string, value string, delta_date date").parquet(f"{self.path}/days")
        return days.dropDuplicates(["source_table", "delta_date", "row_key"]).select("source_table", "delta_date", "row_key", "change", "value")

    def _as_changes(self, deltas: DataFrame) -> DataFrame:
        return deltas.select("source_table", "row_key", "change", "value", F.unix_date("delta_date").cast("bigint").alias("seq"),
                             (F.col("change") == "delete").alias("removed"))

    def _not_compacted(self) -> DataFrame:
        """Deltas later than the last compaction; their dates are folders, so older ones aren't read."""
        done = self.compacted.last_run()
        return self.deltas() if done is None else self.deltas().where(F.col("delta_date") > F.lit(dt.date.fromisoformat(done)))

    def compact(self, last: dt.date) -> None:
        """Put the deltas up to ``last`` together; those of each date remain, and :meth:`latest` reads the same as before."""
        self.compacted.merge(self._as_changes(self._not_compacted().where(F.col("delta_date") <= F.lit(last))), last.isoformat())

    def latest(self) -> DataFrame:
        """Every row that differs from its snapshot or once did: ``source_table, row_key, value, removed``.

        The snapshot with these rows put over it is the current table.
        """
        later = self._as_changes(self._not_compacted())
        old = self.compacted.rows()
        rows = later if old is None else later.unionByName(old.withColumnRenamed("last_seq", "seq"))
        row = F.max_by(F.struct("value", "removed"), "seq").alias("row")
        return rows.groupBy("source_table", "row_key").agg(row).select("source_table", "row_key", "row.*")


def replica_deltas_daily(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Each day's net changes of the three source tables, so that copies follow without reloading whole tables.

    They are exported to ``export_dir``, where a later run goes on with the days that are new (default: a new folder).
    """
    tb = Tables(spark, data_dir)
    export = DeltaExport(spark, export_dir or run_dir(spark, "replica-deltas"))
    last = tb.binlog.agg(F.max(utc_date(F.col("committed_at")))).first()[0]
    if last is not None:
        for replica in (USERS, RECHARGES, PROVIDERS):
            export.export(tb, replica, last)
    return export.deltas()


_MILLIS_ROW = {
    "user_info": "to_json(struct_pack(key_text := key_text, user_id := user_id, username := username, phone_num := phone_num, "
                 "login_time := epoch_ms(login_time), status := status))",
    "recharge_info": "to_json(struct_pack(id := id, user_id := user_id, price := price, action_time := epoch_ms(action_time), "
                     "pay_method := pay_method, remark := remark))",
    "t_provider": "to_json(struct_pack(id := id, name := name, description := description))",
}

# Reference SQL (DuckDB): a key's latest change up to each date, against that up to its date before.
REPLICA_DELTAS_DAILY_SQL = I.change_views_sql("""
SELECT source_table, delta_date, row_key, CASE WHEN NOT was THEN 'insert' WHEN NOT lives THEN 'delete' ELSE 'update' END AS change,
  CASE WHEN lives THEN CAST(value AS VARCHAR) END AS value
FROM (SELECT r.source_table, r.delta_date, r.row_key, NOT n.removes AS lives, coalesce(NOT l.removes, false) AS was, n.value, l.value AS old
      FROM reached r JOIN moves n ON n.source_table = r.source_table AND n.row_key = r.row_key AND n.seq = r.top
      LEFT JOIN moves l ON l.source_table = r.source_table AND l.row_key = r.row_key AND l.seq = r.last_top)
WHERE delta_date IS NOT NULL AND (lives <> was OR lives AND value IS DISTINCT FROM old)
""", f"""
moves AS (
  SELECT 'user_info' AS source_table, key_text AS row_key, seq, false AS removes, NULL AS delta_date, {_MILLIS_ROW['user_info']} AS value
  FROM snapshot_users
  UNION ALL SELECT 'recharge_info', CAST(id AS VARCHAR), seq, false, NULL, {_MILLIS_ROW['recharge_info']} FROM snapshot_recharges
  UNION ALL SELECT 't_provider', CAST(id AS VARCHAR), (SELECT position FROM positions WHERE source_table = 't_provider'), false, NULL,
    {_MILLIS_ROW['t_provider']} FROM provider_base
  UNION ALL SELECT k.source_table, k.row_key, k.seq, k.removes, CAST(c.committed_at AT TIME ZONE 'UTC' AS DATE), k.value
  FROM (SELECT 'user_info' AS source_table, key_text AS row_key, seq, removes, {_MILLIS_ROW['user_info']} AS value FROM dims_marked
        UNION ALL SELECT 'recharge_info', CAST(id AS VARCHAR), seq, op = 'd', {_MILLIS_ROW['recharge_info']} FROM facts_all WHERE id IS NOT NULL
        UNION ALL SELECT 't_provider', CAST(id AS VARCHAR), seq, op = 'd', {_MILLIS_ROW['t_provider']} FROM changelog WHERE id IS NOT NULL) k
  JOIN positions p USING (source_table) JOIN changes c USING (seq) WHERE k.seq > p.position),
days AS (SELECT source_table, row_key, delta_date, max(seq) AS seq FROM moves GROUP BY ALL),
reached AS (
  SELECT source_table, row_key, delta_date, max(seq) OVER (w ROWS UNBOUNDED PRECEDING) AS top,
    max(seq) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_top
  FROM days WINDOW w AS (PARTITION BY source_table, row_key ORDER BY delta_date NULLS FIRST))
""")
