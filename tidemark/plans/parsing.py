"""Parsing jobs: typed user changes, facts and provider rows, and the lenient field readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coerce import lenient_int, lenient_text, lenient_timestamp
from tidemark.functions.envelope import decode, t, usable, v, with_fields, written
from tidemark.operators import parse as P
from tidemark.operators import records as R
from tidemark.plans import inputs as I
from tidemark.sources.select import change_dedup
from tidemark.sources.tables import Tables


def parse_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct user change with a valid key, as a typed user row."""
    return change_dedup(I.dims(Tables(spark, data_dir)))


def parse_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct recharge change as a typed fact; the op is only a side column."""
    return change_dedup(P.parse_fact(I.recharge_changes(Tables(spark, data_dir))))


def fact_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts that name a user."""
    return change_dedup(I.facts(Tables(spark, data_dir)))


def dim_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key of every distinct user change that has a valid one."""
    return change_dedup(P.dim_keys(I.user_changes(Tables(spark, data_dir))).select("seq", "key_text", "user_id"))


def dim_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-only delete markers: ``is_deleted`` is true exactly for op ``d``."""
    return change_dedup(P.dim_keys(I.user_changes(Tables(spark, data_dir)))
                        .select("seq", "key_text", F.col("is_delete").alias("is_deleted")))


def _per_field(spark: SparkSession, data_dir: str,
               fields: dict[str, list[tuple[str, Callable[[str], Column]]]], typed: bool,
               out: str) -> DataFrame:
    """One row per distinct user or recharge change and field: ``seq, field, <out>``."""
    tb = Tables(spark, data_dir)
    names = sorted({f for specs in fields.values() for f, _ in specs})
    decoded = usable(decode(I.user_changes(tb).unionByName(I.recharge_changes(tb))))
    staged = with_fields(decoded, names, typed=names if typed else ())
    per_table = None
    for table, specs in fields.items():
        arr = F.array(*[F.struct(F.lit(f).alias("field"), reader(f).alias(out)) for f, reader in specs])
        per_table = (F.when(F.col("source_table") == table, arr) if per_table is None
                     else per_table.when(F.col("source_table") == table, arr))
    exploded = staged.select("seq", F.explode(per_table).alias("_f"))
    return exploded.select("seq", "_f.field", f"_f.{out}").dropDuplicates(["seq", "field"])


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``login_time`` and ``action_time`` read leniently as instants."""
    def ts(f):
        return lenient_timestamp(v(f), t(f))
    return _per_field(spark, data_dir, {"user_info": [("login_time", ts)],
                                        "recharge_info": [("action_time", ts)]}, True, "ts")


def normalize_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """``price``, ``pay_method`` (null stays null) and ``status`` (null gives 0) read leniently."""
    return _per_field(spark, data_dir, {
        "recharge_info": [("price", lambda f: lenient_int(v(f))), ("pay_method", lambda f: lenient_int(v(f)))],
        "user_info": [("status", lambda f: lenient_int(v(f), default=0))]}, False, "value")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``username``, ``phone_num`` and ``remark`` read leniently as text."""
    def text(f):
        return lenient_text(v(f), written(f))
    return _per_field(spark, data_dir, {"user_info": [("username", text), ("phone_num", text)],
                                        "recharge_info": [("remark", text)]}, False, "value")


def changelog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider changes as a typed changelog with a declared (unenforced) key."""
    return I.provider_rows(Tables(spark, data_dir))


def select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT *`` over the provider changelog registered as a view."""
    view = f"provider_changelog_{abs(hash(data_dir)) % 10 ** 8}"
    changelog_table(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider changelog re-encoded as clean change envelopes."""
    rows = changelog_table(spark, data_dir)
    row = F.struct("id", "name", "description")
    deleted = F.col("op") == "d"
    return rows.select("seq", R.envelope(F.when(deleted, row), F.when(~deleted, row), F.col("op")).alias("value"))


# Reference SQL (DuckDB) for the jobs above; see tidemark.plans.inputs.change_views_sql.
PARSE_DIM_SQL = I.change_views_sql(
    "SELECT seq, key_text, user_id, is_deleted, username, phone_num, login_time, status FROM dims")

PARSE_FACT_SQL = I.change_views_sql(
    "SELECT seq, op, id, user_id, price, action_time, pay_method, remark FROM facts_all")

FACT_KEY_FILTER_SQL = I.change_views_sql(
    "SELECT seq, op, id, user_id, price, action_time, pay_method, remark FROM facts")

DIM_KEY_FILTER_SQL = I.change_views_sql("SELECT seq, key_text, user_id FROM dims")

DIM_TOMBSTONES_SQL = I.change_views_sql("SELECT seq, key_text, is_deleted FROM dims")

NORMALIZE_TIMESTAMPS_SQL = I.change_views_sql(f"""
SELECT seq, 'login_time' AS field, {I.sql_timestamp('login_time')} AS ts FROM imaged
WHERE source_db = 'game_billing' AND source_table = 'user_info'
UNION ALL
SELECT seq, 'action_time', {I.sql_timestamp('action_time')} FROM imaged
WHERE source_db = 'game_billing' AND source_table = 'recharge_info'
""")

NORMALIZE_INTS_SQL = I.change_views_sql(f"""
SELECT seq, 'status' AS field, {I.sql_int('status', '0')} AS value FROM imaged
WHERE source_db = 'game_billing' AND source_table = 'user_info'
UNION ALL
SELECT seq, 'price', {I.sql_int('price')} FROM imaged
WHERE source_db = 'game_billing' AND source_table = 'recharge_info'
UNION ALL
SELECT seq, 'pay_method', {I.sql_int('pay_method')} FROM imaged
WHERE source_db = 'game_billing' AND source_table = 'recharge_info'
""")

NORMALIZE_TEXT_SQL = I.change_views_sql(f"""
SELECT seq, 'username' AS field, {I.sql_text('username')} AS value FROM imaged
WHERE source_db = 'game_billing' AND source_table = 'user_info'
UNION ALL
SELECT seq, 'phone_num', {I.sql_text('phone_num')} FROM imaged
WHERE source_db = 'game_billing' AND source_table = 'user_info'
UNION ALL
SELECT seq, 'remark', {I.sql_text('remark')} FROM imaged
WHERE source_db = 'game_billing' AND source_table = 'recharge_info'
""")

CHANGELOG_TABLE_SQL = I.change_views_sql("SELECT seq, op, id, name, description FROM changelog")

SELECT_ALL_SQL = CHANGELOG_TABLE_SQL

ENVELOPE_ENCODE_SQL = I.change_views_sql("""
SELECT seq, CAST(to_json(struct_pack(
  "before" := CASE WHEN op = 'd' THEN struct_pack(id := id, name := name, description := description) END,
  "after" := CASE WHEN op <> 'd' THEN struct_pack(id := id, name := name, description := description) END,
  op := op)) AS VARCHAR) AS value
FROM changelog
""")
