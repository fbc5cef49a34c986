"""Serialising rows as published records: enriched JSON, envelopes and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.coerce import epoch_millis

# Serialise every field, nulls included, in struct order.
_KEEP_NULLS = {"ignoreNullFields": "false"}


def to_json_keep_nulls(struct: Column) -> Column:
    return F.to_json(struct, _KEEP_NULLS)


def enriched_record(enriched: DataFrame) -> Column:
    """The published record of an enriched fact, as compact camelCase JSON text.

    ``{"userInfo":{"userId","username","phoneNum","loginTime","status"},
    "price","actionTime","payMethod","remark"}`` in this order, nulls kept,
    datetimes as epoch milliseconds.  On a miss userInfo holds only the id.
    """
    hit = F.col("dim_hit")
    user = F.struct(
        F.col("user_id").alias("userId"),
        F.when(hit, F.col("username")).alias("username"),
        F.when(hit, F.col("phone_num")).alias("phoneNum"),
        F.when(hit, epoch_millis(F.col("login_time"))).alias("loginTime"),
        F.when(hit, F.col("status")).alias("status"))
    return to_json_keep_nulls(F.struct(
        user.alias("userInfo"), F.col("price").alias("price"),
        epoch_millis(F.col("action_time")).alias("actionTime"),
        F.col("pay_method").alias("payMethod"), F.col("remark").alias("remark")))


def json_records(enriched: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """``keep`` columns plus ``value``, the published record text."""
    return enriched.select(*keep, enriched_record(enriched).alias("value"))


def envelope(before: Column, after: Column, op: Column) -> Column:
    """A change envelope ``{"before","after","op"}`` with nulls written as null."""
    return to_json_keep_nulls(F.struct(before.alias("before"), after.alias("after"), op.alias("op")))


def row_struct(columns: Sequence[str], millis: Sequence[str] = ()) -> Column:
    """A row as a struct, datetime columns as epoch milliseconds."""
    return F.struct(*[(epoch_millis(F.col(c)) if c in millis else F.col(c)).alias(c) for c in columns])


def upsert_records(changes: DataFrame, keys: Sequence[str], columns: Sequence[str], deleted: Column,
                   millis: Sequence[str] = (), seq: str = "seq") -> DataFrame:
    """Keyed records: ``seq``, ``key`` (the key columns as JSON) and ``value``.

    ``value`` is the whole row as JSON on insert or update, and null (a
    tombstone) when ``deleted``.  Only the new row of an update is written.
    """
    key = to_json_keep_nulls(row_struct(keys))
    value = F.when(~deleted, to_json_keep_nulls(row_struct(columns, millis)))
    return changes.select(F.col(seq).alias("seq"), key.alias("key"), value.alias("value"))


def upsert_compact(records: DataFrame, value_schema: str, key_field: str = "id") -> DataFrame:
    """The table an upsert topic stands for: per key the largest-``seq`` record, minus tombstones.

    Output: the fields of ``value_schema`` read from the value, and ``last_seq``.
    """
    latest = records.groupBy("key").agg(F.max_by(F.struct("seq", "value"), "seq").alias("_last"))
    live = latest.where(F.col("_last.value").isNotNull())
    row = F.from_json(F.col("_last.value"), value_schema)
    fields = [f.strip().split(" ")[0] for f in value_schema.split(",")]
    return live.select(*[row[f].alias(f) for f in fields], F.col("_last.seq").alias("last_seq"))


ENRICHED_RECORD_SCHEMA = (
    "userInfo struct<userId: bigint, username: string, phoneNum: string, loginTime: bigint, status: int>, "
    "price int, actionTime bigint, payMethod int, remark string")


def read_enriched_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Published enriched records (``seq, value``) back as typed columns; epoch milliseconds become instants."""
    rec = F.from_json(F.col("value"), ENRICHED_RECORD_SCHEMA)
    user = rec["userInfo"]
    return records.select(
        "seq", user["userId"].alias("user_id"), user["username"].alias("username"),
        user["phoneNum"].alias("phone_num"), F.timestamp_millis(user["loginTime"]).alias("login_time"),
        user["status"].alias("status"), rec["price"].alias("price"),
        F.timestamp_millis(rec["actionTime"]).alias("action_time"), rec["payMethod"].alias("pay_method"),
        rec["remark"].alias("remark"), *keep)
