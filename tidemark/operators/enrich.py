"""Enriching facts with the dimension row in force.

``enrich_asof`` gives each fact the user row in force at its log position:
dimension changes and facts are merged into one ordered stream per key, and
a running "last non-null user" over that stream is the state each fact sees.
That is one shuffle (by key) and one sort, with no join.  Hot keys are cut
into ``seq`` ranges (see :mod:`tidemark.operators.skew`) and the state at the
start of each range is carried in from a small per-range table.

``enrich_latest`` looks facts up in the final dimension table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.cache import built_once
from tidemark.operators.parse import apply_delete_marker
from tidemark.operators.skew import (
    DEFAULT_POLICY, HotKey, SkewPolicy, assign_pieces, find_hot_keys, hot_table, piece_grid,
)
from tidemark.operators.state import dim_state
from tidemark.schemas import DELETE_MARKER

ENRICHED_COLUMNS = ("seq", "id", "op", "user_id", "price", "action_time", "pay_method", "remark",
                    "dim_hit", "username", "phone_num", "login_time", "status")
_USER_FIELDS = ("user_id", "username", "phone_num", "login_time", "status")
_FACT_FIELDS = ("op", "user_id", "price", "action_time", "pay_method", "remark")
_MIN_SEQ = -(2 ** 63)


# Types of the user and fact payloads carried through the merged stream.
_USER_TYPE = ("struct<live:boolean,version_seq:bigint,user_id:bigint,username:string,phone_num:string,"
              "login_time:timestamp,status:int>")
_FACT_TYPE = "struct<op:string,user_id:bigint,price:int,action_time:timestamp,pay_method:int,remark:string>"


@built_once
def _dim_event_columns():
    user = F.struct((~F.col("is_deleted")).alias("live"), F.col("seq").alias("version_seq"),
                    *[F.col(c) for c in _USER_FIELDS]).cast(_USER_TYPE)
    return ["key_text", "seq", F.lit(0).alias("_side"), F.lit(None).cast("bigint").alias("id"),
            user.alias("_user"), F.lit(None).cast(_FACT_TYPE).alias("_fact")]


@built_once
def _fact_event_columns():
    return [F.col("user_id").cast("string").alias("key_text"), "seq", F.lit(1).alias("_side"), "id",
            F.lit(None).cast(_USER_TYPE).alias("_user"), F.struct(*_FACT_FIELDS).cast(_FACT_TYPE).alias("_fact")]


def _events(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """Dimension changes (side 0) and facts (side 1) as one stream keyed by user key text."""
    return dims.select(*_dim_event_columns()).unionByName(facts.select(*_fact_event_columns()))


def _carry_in(dim_ev: DataFrame, hot: DataFrame) -> DataFrame:
    """For each piece of a hot key, the user state at the piece's start, as a side -1 event."""
    last_in_piece = dim_ev.where(F.col("_hot")).groupBy("key_text", "_piece") \
        .agg(F.max_by("_user", "seq").alias("_last"))
    grid = piece_grid(hot, "key_text").join(last_in_piece, ["key_text", "_piece"], "left")
    before = Window.partitionBy("key_text").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = grid.select("key_text", "_piece", F.last("_last", ignorenulls=True).over(before).alias("_user"))
    return carried.where(F.col("_user").isNotNull()).select(
        "key_text", F.lit(_MIN_SEQ).alias("seq"), F.lit(-1).alias("_side"),
        F.lit(None).cast("bigint").alias("id"), "_user", F.lit(None).cast(_FACT_TYPE).alias("_fact"),
        "_piece", F.lit(True).alias("_hot"))


def hot_user_keys(facts_sample: DataFrame, dims_sample: DataFrame,
                  policy: SkewPolicy = DEFAULT_POLICY) -> list[HotKey]:
    """Hot user keys over facts and user changes, from samples of both (see :mod:`skew`)."""
    keys = facts_sample.select(F.col("user_id").cast("string").alias("key_text"), "seq") \
        .unionByName(dims_sample.select("key_text", "seq"))
    return find_hot_keys(keys, "key_text", policy=policy)


def enrich_asof(facts: DataFrame, dims: DataFrame, delete_marker: str | None = DELETE_MARKER,
                hot: list[HotKey] | None = None, with_version: bool = False) -> DataFrame:
    """Each fact with the user row in force at its ``seq``.

    ``facts``: ``seq, id, op, user_id, price, action_time, pay_method, remark``
    (user_id not null).  ``dims``: parsed user changes (``seq, key_text,
    user_id, is_deleted`` and the user fields).  A fact matches the key text
    equal to the decimal text of its user_id; dimension changes at the same
    ``seq`` apply first.  No row yet, or a deleted one, is a miss
    (``dim_hit`` false, user fields null).  Repeated deliveries (same
    ``seq``) count once.  ``hot`` lists keys to split into ``seq`` ranges
    (:func:`hot_user_keys`).  Output columns: :data:`ENRICHED_COLUMNS`, and
    with ``with_version`` also ``user_version_seq``, the position of the user
    change that wrote the row a hit found.
    """
    dims = apply_delete_marker(dims, delete_marker)
    events = _events(facts, dims)
    if hot:
        table = hot_table(events.sparkSession, hot)
        events = assign_pieces(events, table, "key_text")
        events = events.unionByName(_carry_in(events.where(F.col("_side") == 0), table))
    else:
        events = events.withColumn("_piece", F.lit(0))

    walked = events.repartition("key_text", "_piece").select(*_walk_columns())
    facts_seen = walked.where((F.col("_side") == 1) & ~F.coalesce(F.col("_repeat"), F.lit(False)))
    return facts_seen.select(*_enriched_columns(with_version))


@built_once
def _walk_columns():
    order = Window.partitionBy("key_text", "_piece").orderBy("seq", "_side", "id")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.last("_user", ignorenulls=True).over(running)
    repeat = ((F.lag("seq").over(order) == F.col("seq")) & (F.lag("_side").over(order) == F.col("_side"))
              & F.lag("id").over(order).eqNullSafe(F.col("id")))
    return ["seq", "id", "_side", "_fact", state.alias("_state"), repeat.alias("_repeat")]


@built_once
def _enriched_columns(with_version: bool):
    hit = F.coalesce(F.col("_state.live"), F.lit(False))
    version = [F.when(hit, F.col("_state.version_seq")).alias("user_version_seq")] if with_version else []
    return ["seq", "id", "_fact.op", "_fact.user_id", "_fact.price", "_fact.action_time", "_fact.pay_method",
            "_fact.remark", hit.alias("dim_hit"),
            *[F.when(hit, F.col(f"_state.{c}")).alias(c) for c in ("username", "phone_num", "login_time", "status")],
            *version]


def enrich_latest(facts: DataFrame, dims: DataFrame, delete_marker: str | None = DELETE_MARKER) -> DataFrame:
    """Each fact looked up in the final user table (every user change applied first).

    A plain left join on the key text: the planner broadcasts the user table
    only when its measured size allows, and adaptive execution splits a hot
    key's partition of facts.  Repeated deliveries of a fact are removed
    by ``seq`` before the join: after it they would bind the join's partitions
    together and keep a hot key whole.  Output columns: :data:`ENRICHED_COLUMNS`.
    """
    return look_up(facts.dropDuplicates(["seq"]), dims, delete_marker)


def look_up(facts: DataFrame, dims: DataFrame, delete_marker: str | None = DELETE_MARKER) -> DataFrame:
    """:func:`enrich_latest` for facts that are there once, such as a snapshot's, which share one ``seq``."""
    state = dim_state(dims, delete_marker).select(
        F.col("key_text").alias("_key"), "username", "phone_num", "login_time", "status",
        F.lit(True).alias("_hit"))
    keyed = facts.withColumn("_key", F.col("user_id").cast("string"))
    joined = keyed.join(state, "_key", "left")
    return joined.select(
        "seq", "id", "op", "user_id", "price", "action_time", "pay_method", "remark",
        F.coalesce("_hit", F.lit(False)).alias("dim_hit"), "username", "phone_num", "login_time", "status")


def dim_hit_flag(enriched: DataFrame) -> DataFrame:
    """The user record a consumer sees: the user row on a hit, only the fact's user id on a miss."""
    hit = F.col("dim_hit")
    user = F.struct(
        F.col("user_id").alias("user_id"),
        *[F.when(hit, F.col(c)).alias(c) for c in ("username", "phone_num", "login_time", "status")])
    return enriched.select("seq", "dim_hit", user.alias("user_info"))
