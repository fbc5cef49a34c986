"""Change sets shared by the jobs: per-table changes, parsed rows and snapshots as changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import parse as P
from tidemark.operators.enrich import hot_user_keys
from tidemark.operators.skew import DEFAULT_POLICY, HotKey, SkewPolicy
from tidemark.schemas import RECHARGE_INFO, T_PROVIDER, USER_INFO, SourceTable
from tidemark.sources.select import change_dedup, only_table, spread
from tidemark.sources.snapshot import snapshot_positions, typed_snapshot_rows
from tidemark.sources.tables import Tables


def _changes(tb: Tables, table: SourceTable, where: Column | None) -> DataFrame:
    """Changes of one table; ``where`` limits landed columns (position, commit time) before anything is decoded."""
    log = only_table(tb.binlog, table)
    return spread(log if where is None else log.where(where))


def user_changes(tb: Tables, where: Column | None = None) -> DataFrame:
    return _changes(tb, USER_INFO, where)


def recharge_changes(tb: Tables, where: Column | None = None) -> DataFrame:
    return _changes(tb, RECHARGE_INFO, where)


def provider_changes(tb: Tables, where: Column | None = None) -> DataFrame:
    return _changes(tb, T_PROVIDER, where)


def all_changes(tb: Tables) -> DataFrame:
    """The whole landed log, spread over the cores for decoding."""
    return spread(tb.binlog)


def dims(tb: Tables, keep=(), where: Column | None = None) -> DataFrame:
    """Parsed user changes, repeated deliveries included (consumers reduce by ``seq``)."""
    return P.parse_dim(user_changes(tb, where), keep=keep)


def facts(tb: Tables, keep=()) -> DataFrame:
    """Recharge facts naming a user, repeated deliveries included."""
    return P.fact_key_filter(P.parse_fact(recharge_changes(tb), keep=keep))


def provider_rows(tb: Tables, keep=(), where: Column | None = None) -> DataFrame:
    """The provider changelog table, one row per distinct change."""
    return change_dedup(P.changelog_table(provider_changes(tb, where), keep=keep))


def snapshot_dims(tb: Tables, position: int) -> DataFrame:
    """The user snapshot as parsed user changes at its position (status null read as 0)."""
    rows = typed_snapshot_rows(tb.user_base, USER_INFO)
    return rows.select(
        F.lit(position).cast("bigint").alias("seq"), F.col("user_id").cast("string").alias("key_text"),
        "user_id", F.lit(False).alias("is_deleted"), "username", "phone_num", "login_time",
        F.coalesce(F.col("status"), F.lit(0)).alias("status"))


def snapshot_facts(tb: Tables, position: int) -> DataFrame:
    """The recharge snapshot as ``r`` facts at its position."""
    rows = typed_snapshot_rows(tb.recharge_base, RECHARGE_INFO)
    return rows.select(F.lit(position).cast("bigint").alias("seq"), F.lit("r").alias("op"), "id", "user_id",
                       "price", "action_time", "pay_method", "remark")


def positions(tb: Tables) -> dict[str, int]:
    """Snapshot positions of the three captured tables."""
    found = snapshot_positions(tb.snapshot_points)
    missing = [t.qualified for t in (USER_INFO, RECHARGE_INFO, T_PROVIDER) if (t.database, t.table) not in found]
    if missing:
        raise ValueError(f"no snapshot position for {', '.join(missing)}")
    return {t.table: found[(t.database, t.table)] for t in (USER_INFO, RECHARGE_INFO, T_PROVIDER)}


def hot_users(tb: Tables, policy: SkewPolicy = DEFAULT_POLICY) -> list[HotKey]:
    """User keys hot enough to split, estimated from a sample of user and recharge changes.

    No key can hold more rows than the whole log, so a log under
    ``policy.min_rows`` rows (counted from parquet metadata) has none.
    """
    if tb.binlog.count() < policy.min_rows:
        return []
    fraction = policy.sample_fraction
    fact_keys = P.parse_fact(only_table(tb.binlog, RECHARGE_INFO).sample(fraction, seed=7)) \
        .select("seq", "user_id")
    dim_keys = P.dim_keys(only_table(tb.binlog, USER_INFO).sample(fraction, seed=7)).select("seq", "key_text")
    return hot_user_keys(fact_keys, dim_keys, policy)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same change sets, used to test the jobs.
# The views read tables registered under their file names: binlog,
# user_base, recharge_base, provider_base, snapshot_points.


def _sql_present(path: str, doc: str = "image") -> str:
    return f"coalesce(json_type({doc}, '{path}'), 'NULL') <> 'NULL'"


def sql_text(field: str, doc: str = "image") -> str:
    """Lenient text of a JSON field in DuckDB."""
    p = f"$.{field}"
    return (f"CASE WHEN NOT {_sql_present(p, doc)} THEN NULL "
            f"WHEN json_type({doc}, '{p}') IN ('OBJECT', 'ARRAY') THEN '' "
            f"ELSE json_extract_string({doc}, '{p}') END")


def sql_long(field: str, doc: str = "image") -> str:
    """Lenient 64-bit integer of a JSON field in DuckDB (fractions truncate, junk 0)."""
    p = f"$.{field}"
    s = f"json_extract_string({doc}, '{p}')"
    return (f"CASE WHEN NOT {_sql_present(p, doc)} THEN NULL "
            f"WHEN json_type({doc}, '{p}') IN ('BIGINT', 'UBIGINT') THEN coalesce(TRY_CAST({s} AS BIGINT), 0) "
            f"WHEN json_type({doc}, '{p}') = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END "
            f"WHEN json_type({doc}, '{p}') = 'DOUBLE' "
            f"THEN coalesce(TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT), 0) "
            f"WHEN json_type({doc}, '{p}') = 'VARCHAR' THEN coalesce(TRY_CAST(trunc(TRY_CAST("
            f"regexp_replace({s}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DECIMAL(38, 10))) AS BIGINT), 0) "
            f"ELSE 0 END")


def sql_int(field: str, default: str = "NULL", doc: str = "image") -> str:
    """Lenient 32-bit integer in DuckDB: JSON integers keep their low 32 bits, text of digits must fit, fractions are clamped."""
    p = f"$.{field}"
    s = f"json_extract_string({doc}, '{p}')"
    trimmed = f"regexp_replace({s}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    low = f"(({sql_long(field, doc)}) & 4294967295)"
    wrapped = f"CASE WHEN {low} >= 2147483648 THEN {low} - 4294967296 ELSE {low} END"
    clamped = f"greatest(-2147483648, least(2147483647, trunc(TRY_CAST({trimmed} AS DOUBLE))))"
    return (f"coalesce(CAST(CASE WHEN NOT {_sql_present(p, doc)} THEN NULL "
            f"WHEN json_type({doc}, '{p}') = 'VARCHAR' AND regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({trimmed} AS INTEGER), 0) "
            f"WHEN json_type({doc}, '{p}') IN ('VARCHAR', 'DOUBLE') THEN CASE WHEN TRY_CAST({trimmed} AS DOUBLE) IS NULL THEN 0 ELSE {clamped} END ELSE {wrapped} END AS INTEGER), {default})")


def sql_timestamp(field: str, doc: str = "image") -> str:
    """Lenient datetime in DuckDB: a JSON number is epoch ms, exact 'yyyy-MM-dd HH:mm:ss' text is UTC."""
    p = f"$.{field}"
    s = f"json_extract_string({doc}, '{p}')"
    ms = (f"CASE WHEN json_type({doc}, '{p}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
          f"ELSE TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END")
    return (f"CASE WHEN json_type({doc}, '{p}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CASE WHEN abs({ms}) <= 253402300799999 THEN epoch_ms({ms}) AT TIME ZONE 'UTC' END "
            f"WHEN json_type({doc}, '{p}') = 'VARCHAR' AND regexp_full_match({s}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END")


def sql_key_text(field: str, doc: str = "image") -> str:
    """Strict key text in DuckDB: a JSON integer, or a string of a sign and digits within 64 bits."""
    p = f"$.{field}"
    s = f"json_extract_string({doc}, '{p}')"
    return (f"CASE WHEN json_type({doc}, '{p}') IN ('BIGINT', 'UBIGINT') AND TRY_CAST({s} AS BIGINT) IS NOT NULL "
            f"THEN {s} "
            f"WHEN json_type({doc}, '{p}') = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({s} AS BIGINT) IS NOT NULL THEN {s} END")


CHANGE_VIEWS_SQL = f"""
changes AS (SELECT DISTINCT ON (seq) seq, source_db, source_table, msg_key, value, committed_at FROM binlog),
classified AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN regexp_full_match(value, '\\s*') THEN 'empty'
                 WHEN NOT json_valid(value) THEN 'unparseable'
                 WHEN json_type(value) = 'NULL' THEN 'json_null'
                 WHEN json_type(value) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM changes),
usable AS (
  SELECT seq, source_db, source_table, msg_key, value, committed_at, CAST(value AS JSON) AS doc
  FROM classified WHERE reason IS NULL),
ops AS (
  SELECT *,
    CASE WHEN NOT {_sql_present('$.op', 'doc')} THEN 'c' ELSE json_extract_string(doc, '$.op') END AS op,
    CASE WHEN {_sql_present('$.after', 'doc')} THEN 'after'
         WHEN {_sql_present('$.before', 'doc')} THEN 'before' ELSE 'record' END AS image_source
  FROM usable),
imaged AS (
  SELECT *, CASE image_source WHEN 'after' THEN json_extract(doc, '$.after')
                              WHEN 'before' THEN json_extract(doc, '$.before') ELSE doc END AS image
  FROM ops),
user_keyed AS (
  SELECT *, {sql_key_text('user_id')} AS key_text FROM imaged
  WHERE source_db = 'game_billing' AND source_table = 'user_info'),
dims AS (
  SELECT seq, key_text, CAST(key_text AS BIGINT) AS user_id, op = 'd' AS is_deleted,
    CASE WHEN op <> 'd' THEN {sql_text('username')} END AS username,
    CASE WHEN op <> 'd' THEN {sql_text('phone_num')} END AS phone_num,
    CASE WHEN op <> 'd' THEN {sql_timestamp('login_time')} END AS login_time,
    CASE WHEN op <> 'd' THEN {sql_int('status', '0')} END AS status,
    committed_at
  FROM user_keyed WHERE key_text IS NOT NULL),
dims_marked AS (
  SELECT *, is_deleted OR coalesce(username = '__DELETED__', false) AS removes FROM dims),
dim_state AS (
  SELECT key_text, user_id, username, phone_num, login_time, status, seq AS last_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY seq DESC) AS rn FROM dims_marked)
  WHERE rn = 1 AND NOT removes),
facts_all AS (
  SELECT seq, op, {sql_long('id')} AS id, {sql_long('user_id')} AS user_id, {sql_int('price')} AS price,
    {sql_timestamp('action_time')} AS action_time, {sql_int('pay_method')} AS pay_method,
    {sql_text('remark')} AS remark, committed_at
  FROM imaged WHERE source_db = 'game_billing' AND source_table = 'recharge_info'),
facts AS (SELECT * FROM facts_all WHERE user_id IS NOT NULL),
provider_rows AS (
  SELECT *, CASE WHEN json_type(doc, '$.after') = 'OBJECT' THEN json_extract(doc, '$.after')
                 WHEN json_type(doc, '$.before') = 'OBJECT' THEN json_extract(doc, '$.before') END AS prow
  FROM ops WHERE source_db = 'supply_hub' AND source_table = 't_provider'),
changelog AS (
  SELECT seq, op,
    CASE WHEN json_type(prow, '$.id') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(prow, '$.id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(prow, '$.id') AS INTEGER) END AS id,
    {sql_text('name', 'prow')} AS name, {sql_text('description', 'prow')} AS description
  FROM provider_rows WHERE prow IS NOT NULL),
positions AS (SELECT source_table, max(position) AS position FROM snapshot_points GROUP BY source_table),
snapshot_users AS (
  SELECT (SELECT position FROM positions WHERE source_table = 'user_info') AS seq,
    CAST(user_id AS VARCHAR) AS key_text, user_id, false AS is_deleted, username, phone_num,
    login_time AT TIME ZONE 'UTC' AS login_time, coalesce(CAST(status AS INTEGER), 0) AS status
  FROM user_base),
snapshot_recharges AS (
  SELECT (SELECT position FROM positions WHERE source_table = 'recharge_info') AS seq, 'r' AS op, id, user_id,
    price, action_time AT TIME ZONE 'UTC' AS action_time, CAST(pay_method AS INTEGER) AS pay_method, remark
  FROM recharge_base),
merged_users AS (
  SELECT key_text, user_id, username, phone_num, login_time, status, seq AS last_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY key_text ORDER BY seq DESC) AS rn FROM (
      SELECT seq, key_text, user_id, username, phone_num, login_time, status, false AS removes FROM snapshot_users
      UNION ALL
      SELECT seq, key_text, user_id, username, phone_num, login_time, status, removes FROM dims_marked
      WHERE seq > (SELECT position FROM positions WHERE source_table = 'user_info')))
  WHERE rn = 1 AND NOT removes),
merged_recharges AS (
  SELECT id, user_id, price, action_time, pay_method, remark, seq AS last_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM (
      SELECT seq, id, user_id, price, action_time, pay_method, remark, false AS removes FROM snapshot_recharges
      UNION ALL
      SELECT seq, id, user_id, price, action_time, pay_method, remark, op = 'd' FROM facts_all
      WHERE id IS NOT NULL AND seq > (SELECT position FROM positions WHERE source_table = 'recharge_info')))
  WHERE rn = 1 AND NOT removes),
merged_providers AS (
  SELECT id, name, description, seq AS last_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM (
      SELECT (SELECT position FROM positions WHERE source_table = 't_provider') AS seq, id, name, description,
        false AS removes FROM provider_base
      UNION ALL
      SELECT seq, CAST(id AS BIGINT), name, description, op = 'd' FROM changelog
      WHERE id IS NOT NULL AND seq > (SELECT position FROM positions WHERE source_table = 't_provider')))
  WHERE rn = 1 AND NOT removes),
compacted_mirror AS (
  SELECT CAST(id AS BIGINT) AS id, name, description, seq AS last_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM changelog)
  WHERE rn = 1 AND op <> 'd'),
enriched_asof AS (
  SELECT f.seq, f.id, f.op, f.user_id, f.price, f.action_time, f.pay_method, f.remark,
    coalesce(NOT d.removes, false) AS dim_hit,
    CASE WHEN NOT d.removes THEN d.username END AS username,
    CASE WHEN NOT d.removes THEN d.phone_num END AS phone_num,
    CASE WHEN NOT d.removes THEN d.login_time END AS login_time,
    CASE WHEN NOT d.removes THEN d.status END AS status
  FROM facts f ASOF LEFT JOIN dims_marked d ON d.key_text = CAST(f.user_id AS VARCHAR) AND f.seq > d.seq),
enriched_latest AS (
  SELECT f.seq, f.id, f.op, f.user_id, f.price, f.action_time, f.pay_method, f.remark,
    s.key_text IS NOT NULL AS dim_hit, s.username, s.phone_num, s.login_time, s.status
  FROM facts f LEFT JOIN dim_state s ON s.key_text = CAST(f.user_id AS VARCHAR))
"""


def change_views_sql(body: str, extra_views: str = "") -> str:
    """A query over the reference change views: ``WITH <views>[, <extra_views>] <body>``."""
    views = CHANGE_VIEWS_SQL.strip()
    if extra_views.strip():
        views = f"{views},\n{extra_views.strip()}"
    return f"WITH {views}\n{body.strip()}\n"
