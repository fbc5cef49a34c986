"""Recharge enrichment: user state, as-of and latest lookups, published records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel

from tidemark.operators import enrich as E
from tidemark.operators import parse as P
from tidemark.operators import records as R
from tidemark.operators import state as S
from tidemark.operators.in_force import in_force
from tidemark.operators.parse import apply_delete_marker
from tidemark.plans import inputs as I
from tidemark.schemas import RECHARGE_INFO, USER_FIELDS, USER_INFO
from tidemark.sinks.files import append_records, quarantine, read_records
from tidemark.sinks.upsert import write_keyed
from tidemark.session import run_dir
from tidemark.sources.select import change_dedup
from tidemark.sources.tables import Tables
from tidemark.functions.envelope import decode
from tidemark.functions.time import utc_date


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current user row per key text after every retained user change."""
    return S.dim_state(I.dims(Tables(spark, data_dir)))


def enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recharge with the user row in force at its log position, from the retained log alone."""
    tb = Tables(spark, data_dir)
    return E.enrich_asof(I.facts(tb), I.dims(tb), hot=I.hot_users(tb))


def enrich_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recharge looked up in the final user table."""
    tb = Tables(spark, data_dir)
    return E.enrich_latest(I.facts(tb), I.dims(tb))


def dim_hit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit or miss per enriched recharge, with the user record a consumer sees."""
    return E.dim_hit_flag(enrich_asof(spark, data_dir))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched recharges serialised as the published camelCase JSON records."""
    return R.json_records(enrich_asof(spark, data_dir))


def enriched_records_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published records read back into typed columns with the declared record schema."""
    return R.read_enriched_records(json_records(spark, data_dir))


def backfill_inputs(tb: Tables, decoded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The log's facts after the recharge snapshot, and all user changes: the snapshot as ``r`` changes, then the log.

    ``decoded`` may hold the user and recharge changes already decoded, so a
    job that also quarantines rejects parses each record once.
    """
    pos = I.positions(tb)
    p_user, p_fact = pos[USER_INFO.table], pos[RECHARGE_INFO.table]
    if decoded is None:
        log_dims, log_facts = I.dims(tb), I.facts(tb)
    else:
        log_dims = P.parse_dim(decoded.where(F.col("source_table") == USER_INFO.table), decoded=True)
        log_facts = P.fact_key_filter(P.parse_fact(decoded.where(F.col("source_table") == RECHARGE_INFO.table),
                                                   decoded=True))
    dims = I.snapshot_dims(tb, p_user).unionByName(log_dims.where(F.col("seq") > F.lit(p_user)))
    return log_facts.where(F.col("seq") > F.lit(p_fact)), dims


def enriched_snapshot(tb: Tables) -> DataFrame:
    """The snapshot's recharges with the users known at its position.

    They all share one position, so this is a lookup, whose hot users a join can split, and no ordered walk.
    """
    pos = I.positions(tb)
    p_user, p_fact = pos[USER_INFO.table], pos[RECHARGE_INFO.table]
    dims = I.snapshot_dims(tb, p_user).where(F.lit(p_user <= p_fact))
    if p_user < p_fact:
        dims = dims.unionByName(I.dims(tb, where=F.col("seq").between(p_user + 1, p_fact)))
    facts = P.fact_key_filter(I.snapshot_facts(tb, p_fact)).dropDuplicates(["id"])
    return E.look_up(facts, dims)


def backfill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot plus later changes, enriched as of each fact's position: ``seq, id, op, dim_hit, value``.

    Every user and recharge snapshot row is an ``r`` change at its table's
    snapshot position (users first at equal position), followed by the log
    changes of the two tables after it.
    """
    tb = Tables(spark, data_dir)
    facts, dims = backfill_inputs(tb)
    enriched = E.enrich_asof(facts, dims, hot=I.hot_users(tb)).unionByName(enriched_snapshot(tb))
    return R.json_records(enriched, keep=("seq", "id", "op", "dim_hit"))


def recharge_enrichment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment backfill and publish it.

    The two tables' change records after their snapshots are decoded once (kept in memory and on
    disk for the two outputs).  Unusable records go to a quarantine folder
    with their reason; the records are appended to an output folder next to
    it, with ``seq``, ``id`` and ``op`` beside each record.  Returns the
    published records as read back from the output folder.
    """
    tb = Tables(spark, data_dir)
    out = run_dir(spark, "recharge-backfill")
    position = I.positions(tb)
    later = [read(tb, F.col("seq") > F.lit(position[table.table]))
             for read, table in ((I.user_changes, USER_INFO), (I.recharge_changes, RECHARGE_INFO))]
    decoded = decode(later[0].unionByName(later[1])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(change_dedup(decoded.where(F.col("rejected"))), f"{out}/quarantine")
        facts, dims = backfill_inputs(tb, decoded)
        enriched = E.enrich_asof(facts, dims, hot=I.hot_users(tb)).unionByName(enriched_snapshot(tb))
        append_records(R.json_records(enriched, keep=("seq", "id", "op", "dim_hit")), f"{out}/records")
    finally:
        decoded.unpersist()
    return read_records(spark, f"{out}/records")


def enrichment_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why recharges found no user: the key was deleted, arrives later, or was never seen."""
    tb = Tables(spark, data_dir)
    misses = enrich_asof(spark, data_dir).where(~F.col("dim_hit")) \
        .select("seq", "user_id", "price", F.col("user_id").cast("string").alias("key_text"))
    dims = apply_delete_marker(I.dims(tb)).select("key_text", "seq", "is_deleted")
    seen = dims.groupBy("key_text").agg(F.min("seq").alias("first_seq"))
    reasons = misses.join(seen, "key_text", "left").select(
        "user_id", "price",
        F.when(F.col("first_seq").isNull(), "never_seen")
         .when(F.col("first_seq") >= F.col("seq"), "arrives_later")
         .otherwise("deleted").alias("reason"))
    return reasons.groupBy("reason").agg(
        F.count(F.lit(1)).alias("facts"), F.countDistinct("user_id").alias("users"),
        F.sum("price").cast("bigint").alias("price_sum"))


def enrich_ordering_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharges whose enrichment depends on arrival order: as-of and latest lookups disagree."""
    cols = ("dim_hit", "username", "phone_num", "login_time", "status")
    asof = enrich_asof(spark, data_dir).select("seq", "user_id", *[F.col(c).alias(f"a_{c}") for c in cols])
    latest = enrich_latest(spark, data_dir).select("seq", *[F.col(c).alias(f"l_{c}") for c in cols])
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"l_{c}"))
    return asof.join(latest, "seq").where(~same).select(
        "seq", "user_id", F.col("a_dim_hit").alias("asof_hit"), F.col("l_dim_hit").alias("latest_hit"),
        F.col("a_username").alias("asof_username"), F.col("l_username").alias("latest_username"))


def enrichment_hit_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of commit: recharges enriched, hits, misses and the hit rate of the as-of lookup.

    A falling hit rate shows user changes arriving late or being lost in
    capture before it shows in consumers' reports.
    """
    tb = Tables(spark, data_dir)
    facts = change_dedup(I.facts(tb, keep=("committed_at",))).select(
        F.col("user_id").cast("string").alias("key_text"), "seq", utc_date(F.col("committed_at")).alias("commit_date"))
    users = apply_delete_marker(change_dedup(I.dims(tb))).select("key_text", "seq", (~F.col("is_deleted")).alias("live"))
    daily = in_force(facts, users, ["key_text"]).groupBy("commit_date").agg(
        F.count(F.lit(1)).alias("facts"), F.count_if(F.coalesce("state.live", F.lit(False))).alias("hits"))
    return daily.select("commit_date", "facts", "hits", (F.col("facts") - F.col("hits")).alias("misses"),
                        (F.col("hits") / F.col("facts")).alias("hit_rate"))


def fact_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recharge with the user version it was enriched with.

    ``user_version_seq`` is the log position where that user row began (the
    ``valid_from_seq`` of user_history_versions), null on a miss; joining on
    it audits exactly which user data each published record carried.
    """
    tb = Tables(spark, data_dir)
    enriched = E.enrich_asof(I.facts(tb), I.dims(tb), hot=I.hot_users(tb), with_version=True)
    return enriched.select("seq", "id", "user_id", "dim_hit", "user_version_seq")


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish enriched records to an append-only folder and read them back, repeats removed by seq."""
    out = run_dir(spark, "enriched-records")
    append_records(json_records(spark, data_dir), out)
    return read_records(spark, out).dropDuplicates(["seq"]).select("seq", "value")


def upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension's changes as keyed records, tombstones for deletes, in per-key order."""
    dims = change_dedup(I.dims(Tables(spark, data_dir)))
    records = R.upsert_records(dims, ["user_id"], list(USER_FIELDS), F.col("is_deleted"), millis=("login_time",))
    out = run_dir(spark, "user-upserts")
    write_keyed(records, out)
    return spark.read.parquet(out).select("seq", "key", "value")


# Reference SQL (DuckDB) for the jobs above; see tidemark.plans.inputs.change_views_sql.
_ENRICHED_COLUMNS = ("seq, id, op, user_id, price, action_time, pay_method, remark, dim_hit, username, phone_num, "
                     "login_time, status")

DIM_STATE_SQL = I.change_views_sql("SELECT * FROM dim_state")

ENRICH_ASOF_SQL = I.change_views_sql(f"SELECT {_ENRICHED_COLUMNS} FROM enriched_asof")

ENRICH_LATEST_SQL = I.change_views_sql(f"SELECT {_ENRICHED_COLUMNS} FROM enriched_latest")

_RECORD_JSON = """CAST(to_json(struct_pack(
    "userInfo" := struct_pack("userId" := user_id, "username" := username, "phoneNum" := phone_num,
                              "loginTime" := epoch_ms(login_time), "status" := status),
    "price" := price, "actionTime" := epoch_ms(action_time), "payMethod" := pay_method, "remark" := remark))
  AS VARCHAR)"""

JSON_RECORDS_SQL = I.change_views_sql(f"SELECT seq, {_RECORD_JSON} AS value FROM enriched_asof")

APPEND_SINK_SQL = JSON_RECORDS_SQL

ENRICHED_RECORDS_READBACK_SQL = I.change_views_sql(
    "SELECT seq, user_id, username, phone_num, login_time, status, price, action_time, pay_method, remark "
    "FROM enriched_asof")

ENRICHMENT_MISS_REPORT_SQL = I.change_views_sql("""
SELECT reason, count(*) AS facts, count(DISTINCT user_id) AS users, CAST(sum(price) AS BIGINT) AS price_sum
FROM (
  SELECT e.user_id, e.price,
    CASE WHEN s.first_seq IS NULL THEN 'never_seen' WHEN s.first_seq > e.seq THEN 'arrives_later'
         ELSE 'deleted' END AS reason
  FROM enriched_asof e
  LEFT JOIN (SELECT key_text, min(seq) AS first_seq FROM dims GROUP BY key_text) s
    ON s.key_text = CAST(e.user_id AS VARCHAR)
  WHERE NOT e.dim_hit)
GROUP BY reason
""")

ENRICH_ORDERING_DIFF_SQL = I.change_views_sql("""
SELECT a.seq, a.user_id, a.dim_hit AS asof_hit, l.dim_hit AS latest_hit, a.username AS asof_username,
       l.username AS latest_username
FROM enriched_asof a JOIN enriched_latest l USING (seq)
WHERE a.dim_hit IS DISTINCT FROM l.dim_hit OR a.username IS DISTINCT FROM l.username
   OR a.phone_num IS DISTINCT FROM l.phone_num OR a.login_time IS DISTINCT FROM l.login_time
   OR a.status IS DISTINCT FROM l.status
""")

UPSERT_SINK_SQL = I.change_views_sql("""
SELECT seq, CAST(to_json(struct_pack(user_id := user_id)) AS VARCHAR) AS key,
  CASE WHEN NOT is_deleted THEN CAST(to_json(struct_pack(user_id := user_id, username := username,
    phone_num := phone_num, login_time := epoch_ms(login_time), status := status)) AS VARCHAR) END AS value
FROM dims
""")

RECHARGE_ENRICHMENT_BACKFILL_SQL = I.change_views_sql(f"""
SELECT seq, id, op, dim_hit, {_RECORD_JSON} AS value FROM (
  SELECT f.seq, f.id, f.op, coalesce(NOT d.removes, false) AS dim_hit,
    CASE WHEN NOT d.removes THEN d.user_id ELSE f.user_id END AS user_id,
    CASE WHEN NOT d.removes THEN d.username END AS username,
    CASE WHEN NOT d.removes THEN d.phone_num END AS phone_num,
    CASE WHEN NOT d.removes THEN d.login_time END AS login_time,
    CASE WHEN NOT d.removes THEN d.status END AS status,
    f.price, f.action_time, f.pay_method, f.remark
  FROM backfill_facts f ASOF LEFT JOIN backfill_dims d
    ON d.key_text = CAST(f.user_id AS VARCHAR) AND f.seq >= d.seq)
""", extra_views="""
backfill_dims AS (
  SELECT seq, key_text, user_id, username, phone_num, login_time, status,
         coalesce(username = '__DELETED__', false) AS removes FROM snapshot_users
  UNION ALL
  SELECT seq, key_text, user_id, username, phone_num, login_time, status, removes FROM dims_marked
  WHERE seq > (SELECT position FROM positions WHERE source_table = 'user_info')),
backfill_facts AS (
  SELECT seq, id, op, user_id, price, action_time, pay_method, remark FROM snapshot_recharges
  UNION ALL
  SELECT seq, id, op, user_id, price, action_time, pay_method, remark FROM facts
  WHERE seq > (SELECT position FROM positions WHERE source_table = 'recharge_info'))
""")

ENRICHMENT_HIT_RATE_DAILY_SQL = I.change_views_sql("""
SELECT CAST(f.committed_at AT TIME ZONE 'UTC' AS DATE) AS commit_date, count(*) AS facts,
       CAST(sum(CASE WHEN e.dim_hit THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       CAST(sum(CASE WHEN e.dim_hit THEN 0 ELSE 1 END) AS BIGINT) AS misses,
       sum(CASE WHEN e.dim_hit THEN 1 ELSE 0 END) / count(*) AS hit_rate
FROM enriched_asof e JOIN facts f USING (seq)
GROUP BY ALL
""")

FACT_USER_VERSION_SQL = I.change_views_sql("""
SELECT f.seq, f.id, f.user_id, coalesce(NOT d.removes, false) AS dim_hit,
       CASE WHEN NOT d.removes THEN d.seq END AS user_version_seq
FROM facts f ASOF LEFT JOIN dims_marked d ON d.key_text = CAST(f.user_id AS VARCHAR) AND f.seq > d.seq
""")

DIM_HIT_FLAG_SQL = I.change_views_sql("""
SELECT seq, dim_hit, struct_pack(user_id := user_id, username := username, phone_num := phone_num,
                                 login_time := login_time, status := status) AS user_info
FROM enriched_asof
""")
