"""Keeping current tables: snapshot plus merged changes, point-in-time state, history and audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coerce import strict_key_text, variant_type
from tidemark.functions.envelope import decode, fence, usable
from tidemark.operators import graph as G
from tidemark.operators import state as S
from tidemark.operators import versions as V
from tidemark.operators.parse import apply_delete_marker
from tidemark.plans import inputs as I
from tidemark.schemas import DELETE_MARKER, RECHARGE_INFO, T_PROVIDER, USER_INFO, SourceTable
from tidemark.session import run_dir
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.select import change_dedup
from tidemark.sources.tables import Tables

USER_FIELDS = ["user_id", "username", "phone_num", "login_time", "status"]
FACT_FIELDS = ["user_id", "price", "action_time", "pay_method", "remark"]

# Point in time of the user table reported by user_state_as_of.
AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class Replica:
    """A source table that is kept up to date from its snapshot and its later changes.

    ``snapshot(tables, position)`` and ``changes(tables, where, keep)`` both give ``key``, ``fields``, ``seq``
    and ``removed``; ``where`` limits the landed log and ``keep`` names columns of it to carry along.
    """

    source: SourceTable
    key: str
    fields: tuple[str, ...]
    snapshot: Callable[[Tables, int], DataFrame]
    changes: Callable[..., DataFrame]

    def _columns(self, rows: DataFrame, keep=()) -> DataFrame:
        return rows.select(self.key, *self.fields, "seq", "removed", *keep)

    def base(self, tb: Tables) -> DataFrame:
        """The snapshot's rows at the snapshot's position."""
        return self._columns(self.snapshot(tb, I.positions(tb)[self.source.table]))

    def later(self, tb: Tables, where: Column | None = None, keep=()) -> DataFrame:
        """Changes after the snapshot, repeated deliveries included."""
        after = F.col("seq") > F.lit(I.positions(tb)[self.source.table])
        return self._columns(self.changes(tb, after if where is None else after & where, keep), keep)

    def merged(self, tb: Tables) -> DataFrame:
        """The current table, from the snapshot and all later changes."""
        return S.last_write_wins(self.base(tb).unionByName(self.later(tb)), [self.key], self.fields, deleted="removed")


def _user_rows(tb: Tables, where: Column, keep=()) -> DataFrame:
    return apply_delete_marker(I.dims(tb, keep, where)).withColumnRenamed("is_deleted", "removed")


def _recharge_rows(tb: Tables, where: Column, keep=()) -> DataFrame:
    facts = I.P.parse_fact(I.recharge_changes(tb, where), keep=keep).where(F.col("id").isNotNull())
    return facts.withColumn("removed", F.col("op") == "d")


def _provider_rows(tb: Tables, where: Column, keep=()) -> DataFrame:
    rows = I.provider_rows(tb, keep, where).where(F.col("id").isNotNull())
    return rows.withColumns({"id": F.col("id").cast("bigint"), "removed": F.col("op") == "d"})


def _provider_snapshot(tb: Tables, position: int) -> DataFrame:
    return tb.provider_base.withColumns({"seq": F.lit(position).cast("bigint"), "removed": F.lit(False)})


USERS = Replica(USER_INFO, "key_text", tuple(USER_FIELDS),
                lambda tb, position: I.snapshot_dims(tb, position).withColumnRenamed("is_deleted", "removed"), _user_rows)
RECHARGES = Replica(RECHARGE_INFO, "id", tuple(FACT_FIELDS),
                    lambda tb, position: I.snapshot_facts(tb, position).withColumn("removed", F.lit(False)), _recharge_rows)
PROVIDERS = Replica(T_PROVIDER, "id", ("name", "description"), _provider_snapshot, _provider_rows)


def merged_users(tb: Tables) -> DataFrame:
    """The user snapshot with every later user change merged in; the delete marker counts as a delete."""
    return USERS.merged(tb)


def merged_recharges(tb: Tables) -> DataFrame:
    """The recharge snapshot with later recharge changes merged by id; op ``d`` removes."""
    return RECHARGES.merged(tb)


def merged_providers(tb: Tables) -> DataFrame:
    """The provider snapshot with later provider changes merged by id; op ``d`` removes."""
    return PROVIDERS.merged(tb)


def refresh(tb: Tables, replica: Replica, path: str) -> KeyedTable:
    """Bring the stored copy under ``path`` up to date: from the snapshot at first, then from where it stands.

    A later run reads only log files that no earlier one has read, whatever their positions, so records that
    landed late are not missed.  Landed files don't change; if one is read twice, nothing changes either.
    """
    stored = KeyedTable(tb.spark, path, [replica.key], replica.fields)
    files = stored.unread(tb.binlog.inputFiles())
    if stored.last_seq() is None:
        stored.merge(replica.base(tb).unionByName(replica.later(tb)), files=files)
    elif files:
        stored.merge(replica.later(tb.landed(files)), files=files)
    return stored


def user_dim_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current user table with the last applied position per key.

    It is stored under ``table_dir``, where a rerun goes on from the last one (default: a new folder).
    """
    return refresh(Tables(spark, data_dir), USERS, table_dir or run_dir(spark, "user-table")).live()


def recharge_table_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current recharge table: snapshot plus inserts, updates and deletes, stored like the user table."""
    return refresh(Tables(spark, data_dir), RECHARGES, table_dir or run_dir(spark, "recharge-table")).live()


def provider_table_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current provider table: snapshot plus changes by id, stored like the user table."""
    return refresh(Tables(spark, data_dir), PROVIDERS, table_dir or run_dir(spark, "provider-table")).live()


def user_state_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """The user table as it stood at ``instant``, from changes committed before it."""
    return S.dim_state(I.dims(Tables(spark, data_dir), where=F.col("committed_at") < F.lit(instant)))


def user_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user version, with the positions where it began and ended."""
    tb = Tables(spark, data_dir)
    dims = apply_delete_marker(I.dims(tb))
    return V.versions(dims, "key_text", USER_FIELDS, "is_deleted", hot=I.hot_users(tb))


def recharge_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recharge version from the retained log, with the positions where it began and ended.

    Every change of an id that is not a delete (op exactly ``d``) starts a
    version; it ends at the id's next change.  Open versions are the live
    recharges the log alone knows about.
    """
    facts = I.P.parse_fact(I.recharge_changes(Tables(spark, data_dir))).where(F.col("id").isNotNull()) \
        .withColumn("_deleted", F.col("op") == "d")
    return V.versions(facts, "id", FACT_FIELDS, "_deleted")


def snapshot_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does replaying the log up to the user snapshot's position give the snapshot's rows?"""
    tb = Tables(spark, data_dir)
    position = I.positions(tb)[USER_INFO.table]
    log = S.dim_state(I.dims(tb, where=F.col("seq") <= F.lit(position)))
    snap = I.snapshot_dims(tb, position)
    return compare_users(snap, log, "outcome", only_left="snapshot_only", only_right="log_only",
                         both_same="match", both_differ="differs").select("key_text", "outcome")


def compare_users(left: DataFrame, right: DataFrame, label: str, only_left: str, only_right: str,
                  both_same: str | None, both_differ: str) -> DataFrame:
    """Full outer comparison of two user tables by key text; nulls compare equal, text exactly."""
    l = left.select("key_text", *[F.col(c).alias(f"l_{c}") for c in USER_FIELDS], F.lit(True).alias("_l"))
    r = right.select("key_text", *[F.col(c).alias(f"r_{c}") for c in USER_FIELDS], F.lit(True).alias("_r"))
    joined = l.join(r, "key_text", "full")
    same = F.lit(True)
    for c in USER_FIELDS:
        same = same & F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
    outcome = (F.when(F.col("_r").isNull(), only_left).when(F.col("_l").isNull(), only_right)
               .when(same, F.lit(both_same)).otherwise(both_differ))
    out = joined.withColumn(label, outcome)
    return out.where(F.col(label).isNotNull())


def snapshot_diff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, updated or deleted between the user snapshot and now, with the current row."""
    tb = Tables(spark, data_dir)
    position = I.positions(tb)[USER_INFO.table]
    diff = compare_users(I.snapshot_dims(tb, position), merged_users(tb), "change", only_left="delete",
                         only_right="insert", both_same=None, both_differ="update")
    return diff.select("key_text", "change", *[F.col(f"r_{c}").alias(c) for c in USER_FIELDS])


def key_changes(tb: Tables) -> DataFrame:
    """Distinct user updates whose before and after rows carry different valid keys."""
    decoded = usable(decode(I.user_changes(tb)))
    doc = F.col("_doc")

    def key(side: str):
        value = F.try_variant_get(doc, f"$.{side}.user_id", "variant")
        return strict_key_text(value, variant_type(value))

    both = decoded.where((F.col("op") != "d")
                         & F.try_variant_get(doc, "$.before", "struct<>").isNotNull()
                         & F.try_variant_get(doc, "$.after", "struct<>").isNotNull())
    keys = fence(both.select("seq", key("before").alias("before_key"), key("after").alias("after_key")))
    return change_dedup(keys.where(F.col("before_key").isNotNull() & F.col("after_key").isNotNull()
                                   & (F.col("before_key") != F.col("after_key"))))


def key_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User updates that change the key, and whether the old key is still live at the end."""
    tb = Tables(spark, data_dir)
    live = S.dim_state(I.dims(tb)).select(F.col("key_text").alias("before_key"), F.lit(True).alias("_live"))
    return key_changes(tb).join(live, "before_key", "left").select(
        "seq", "before_key", "after_key", F.coalesce("_live", F.lit(False)).alias("old_key_live"))


def key_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each renamed key followed along later renames to its final key."""
    edges = key_changes(Tables(spark, data_dir))
    latest = edges.groupBy("before_key").agg(F.max_by("after_key", "seq").alias("after_key"))
    return G.follow_chains(latest, "before_key", "after_key").select(
        F.col("start").alias("start_key"), F.col("final").alias("final_key"), "hops")


def delete_marker_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live users named exactly like the delete marker, in the snapshot or in the log."""
    tb = Tables(spark, data_dir)
    position = I.positions(tb)[USER_INFO.table]
    snap = I.snapshot_dims(tb, position).where(F.col("username") == DELETE_MARKER) \
        .select("key_text", "seq", F.lit("snapshot").alias("origin"))
    log = I.dims(tb).where(~F.col("is_deleted") & (F.col("username") == DELETE_MARKER)) \
        .select("key_text", "seq", F.lit("log").alias("origin"))
    return snap.unionByName(log).dropDuplicates(["key_text", "seq"])


# Reference SQL (DuckDB) for the jobs above; see tidemark.plans.inputs.change_views_sql.
USER_DIM_MERGE_SQL = I.change_views_sql("SELECT * FROM merged_users")

RECHARGE_TABLE_MERGE_SQL = I.change_views_sql("SELECT * FROM merged_recharges")

PROVIDER_TABLE_MERGE_SQL = I.change_views_sql("SELECT * FROM merged_providers")

USER_STATE_AS_OF_SQL = I.change_views_sql("""
SELECT key_text, user_id, username, phone_num, login_time, status, seq AS last_seq
FROM (SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY seq DESC) AS rn FROM dims_marked
      WHERE committed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')
WHERE rn = 1 AND NOT removes
""")

USER_HISTORY_VERSIONS_SQL = I.change_views_sql("""
SELECT key_text, user_id, username, phone_num, login_time, status, seq AS valid_from_seq, next_seq AS valid_to_seq,
       next_seq IS NULL AS is_current
FROM (SELECT *, lead(seq) OVER (PARTITION BY key_text ORDER BY seq) AS next_seq FROM dims_marked)
WHERE NOT removes
""")

_USERS_DIFFER = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in USER_FIELDS)

SNAPSHOT_LOG_RECONCILE_SQL = I.change_views_sql(f"""
SELECT coalesce(a.key_text, b.key_text) AS key_text,
  CASE WHEN b.key_text IS NULL THEN 'snapshot_only' WHEN a.key_text IS NULL THEN 'log_only'
       WHEN {_USERS_DIFFER} THEN 'differs' ELSE 'match' END AS outcome
FROM snapshot_users a FULL JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY seq DESC) AS rn FROM dims_marked
                 WHERE seq <= (SELECT position FROM positions WHERE source_table = 'user_info'))
  WHERE rn = 1 AND NOT removes) b ON a.key_text = b.key_text
""")

SNAPSHOT_DIFF_CHANGES_SQL = I.change_views_sql(f"""
SELECT coalesce(a.key_text, b.key_text) AS key_text,
  CASE WHEN b.key_text IS NULL THEN 'delete' WHEN a.key_text IS NULL THEN 'insert' ELSE 'update' END AS change,
  b.user_id, b.username, b.phone_num, b.login_time, b.status
FROM snapshot_users a FULL JOIN merged_users b ON a.key_text = b.key_text
WHERE a.key_text IS NULL OR b.key_text IS NULL OR {_USERS_DIFFER}
""")

KEY_CHANGES_VIEW = f"""
key_changes AS (
  SELECT seq, before_key, after_key FROM (
    SELECT seq, {I.sql_key_text('user_id', "json_extract(doc, '$.before')")} AS before_key,
                {I.sql_key_text('user_id', "json_extract(doc, '$.after')")} AS after_key
    FROM ops
    WHERE source_db = 'game_billing' AND source_table = 'user_info' AND op <> 'd'
      AND json_type(doc, '$.before') = 'OBJECT' AND json_type(doc, '$.after') = 'OBJECT')
  WHERE before_key IS NOT NULL AND after_key IS NOT NULL AND before_key <> after_key)
"""

KEY_CHANGE_AUDIT_SQL = I.change_views_sql("""
SELECT k.seq, k.before_key, k.after_key, s.key_text IS NOT NULL AS old_key_live
FROM key_changes k LEFT JOIN dim_state s ON s.key_text = k.before_key
""", extra_views=KEY_CHANGES_VIEW)

KEY_RENAME_CHAINS_SQL = ("WITH RECURSIVE " + I.change_views_sql("""
SELECT start_key, arg_max(cur, hops) AS final_key, CAST(max(hops) AS INTEGER) AS hops FROM walk GROUP BY start_key
""", extra_views=KEY_CHANGES_VIEW + """,
edges AS (SELECT before_key AS src, arg_max(after_key, seq) AS dst FROM key_changes GROUP BY before_key),
walk(start_key, cur, hops, seen) AS (
  SELECT src, dst, 1, [src, dst] FROM edges
  UNION ALL
  SELECT w.start_key, e.dst, w.hops + 1, list_append(w.seen, e.dst)
  FROM walk w JOIN edges e ON e.src = w.cur
  WHERE NOT list_contains(w.seen, e.dst))
""")[len("WITH "):])

DELETE_MARKER_COLLISIONS_SQL = I.change_views_sql("""
SELECT key_text, seq, 'snapshot' AS origin FROM snapshot_users WHERE username = '__DELETED__'
UNION
SELECT key_text, seq, 'log' FROM dims WHERE NOT is_deleted AND username = '__DELETED__'
""")

RECHARGE_HISTORY_VERSIONS_SQL = I.change_views_sql("""
SELECT id, user_id, price, action_time, pay_method, remark, seq AS valid_from_seq, next_seq AS valid_to_seq,
       next_seq IS NULL AS is_current
FROM (SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq FROM facts_all WHERE id IS NOT NULL)
WHERE op <> 'd'
""")
