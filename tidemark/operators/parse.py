"""Typed rows from change records: user (dimension) changes, recharge facts, provider rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cache import built_once
from tidemark.functions.coerce import (
    lenient_int, lenient_long, lenient_text, lenient_timestamp, strict_key_text,
)
from tidemark.functions.envelope import decode, fence, n, s, t, usable, v, with_fields, written
from tidemark.schemas import DELETE_MARKER


def dim_keys(changes: DataFrame, decoded: bool = False, key: str = "user_id") -> DataFrame:
    """Decoded dimension changes with a valid key: adds ``key_text`` and its number as ``user_id``.

    The key is the image's field ``key`` written as a JSON integer, or as a
    string of an optional sign and digits within 64 bits; the text is kept
    exactly (``"00100234"`` stays a key of its own).  Changes without such a
    key are dropped.
    """
    fields = with_fields(usable(changes if decoded else decode(changes, record=False)), [key], typed=[key])
    keyed = fence(fields.select("*", _key_text_column(key))).where(F.col("key_text").isNotNull())
    return keyed.withColumn("user_id", F.col("key_text").cast("bigint"))


@built_once
def _key_text_column(key: str):
    return strict_key_text(v(key), t(key)).alias("key_text")


def parse_dim(changes: DataFrame, zone: str = "UTC", keep: Sequence[str] = (), decoded: bool = False,
              numbers: Sequence[str] = ()) -> DataFrame:
    """User changes as typed rows: key, delete flag and the five user fields.

    ``is_deleted`` is true exactly when the op is ``d``; a delete carries no
    fields.  Otherwise fields come from the row image: text fields leniently,
    ``login_time`` as epoch milliseconds or ``yyyy-MM-dd HH:mm:ss`` text in
    ``zone``, ``status`` as a lenient int defaulting to 0.  Other fields of
    the image are ignored and absent ones are null.  ``decoded`` says the
    input already went through :func:`decode`.  ``numbers`` names further
    fields to read as lenient ints, null where absent.
    """
    keyed = with_fields(dim_keys(changes, decoded), ["username", "phone_num", "login_time", "status", *numbers],
                        typed=["login_time"], longs=["login_time", "status", *numbers], texts=["username", "phone_num"])
    more = [F.when(~F.col("is_delete"), lenient_int(v(name), whole=n(name))).alias(name) for name in numbers]
    return keyed.select(*_dim_columns(zone), *more, *keep)


@built_once
def _dim_columns(zone: str):
    deleted = F.col("is_delete")

    def unless_deleted(col):
        return F.when(~deleted, col)

    return [
        "seq", "key_text", "user_id", deleted.alias("is_deleted"),
        unless_deleted(lenient_text(v("username"), written("username"), s("username"))).alias("username"),
        unless_deleted(lenient_text(v("phone_num"), written("phone_num"), s("phone_num"))).alias("phone_num"),
        unless_deleted(lenient_timestamp(v("login_time"), t("login_time"), zone, n("login_time"))).alias("login_time"),
        unless_deleted(lenient_int(v("status"), 0, n("status"))).alias("status"),
    ]


def apply_delete_marker(dims: DataFrame, marker: str | None = DELETE_MARKER) -> DataFrame:
    """Treat a change whose username is exactly ``marker`` as a delete.

    Some producers signal deletes this way, so it is on by default; pass
    ``None`` to rely on ``is_deleted`` alone.
    """
    if marker is None:
        return dims
    return dims.withColumn("is_deleted", F.col("is_deleted") | F.col("username").eqNullSafe(marker))


def parse_fact(changes: DataFrame, zone: str = "UTC", keep: Sequence[str] = (), decoded: bool = False) -> DataFrame:
    """Recharge changes as typed facts carrying only the user id.

    The op is carried as a side column only: an update or a delete yields an
    ordinary fact from its row image (a delete's before row).
    """
    fields = with_fields(usable(changes if decoded else decode(changes, record=False)),
                         ["id", "user_id", "price", "action_time", "pay_method", "remark"], typed=["action_time"],
                         longs=["price", "action_time", "pay_method"], texts=["remark"])
    return fence(fields.select(*_fact_columns(zone), *keep))


@built_once
def _fact_columns(zone: str):
    return [
        "seq", "op",
        lenient_long(v("id")).alias("id"),
        lenient_long(v("user_id")).alias("user_id"),
        lenient_int(v("price"), whole=n("price")).alias("price"),
        lenient_timestamp(v("action_time"), t("action_time"), zone, n("action_time")).alias("action_time"),
        lenient_int(v("pay_method"), whole=n("pay_method")).alias("pay_method"),
        lenient_text(v("remark"), written("remark"), s("remark")).alias("remark"),
    ]


def fact_key_filter(facts: DataFrame) -> DataFrame:
    """Facts that name a user; a junk id read as 0 is kept."""
    return facts.where(F.col("user_id").isNotNull())


def changed_rows(changes: DataFrame) -> DataFrame:
    """Decoded changes with their row as ``_row``: ``after`` if it is an object, else ``before``; others are dropped."""
    return fence(usable(decode(changes)).select("*", _row_column())).where(F.col("_row").isNotNull())


def changelog_table(changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Provider changes as a typed changelog: ``seq, op, id, name, description``.

    Only envelopes whose ``after`` or ``before`` is an object are rows; the
    row is ``after`` when it is an object, else ``before``.  ``id`` is the
    row's id when it is a JSON integer within 32 bits, else null.  Declared
    text lengths are not enforced and the key is not unique.
    """
    typed = with_fields(changed_rows(changes), ["id", "name", "description"], typed=["id"], source="_row")
    return typed.select(*_provider_columns(), *keep)


@built_once
def _row_column():
    doc = F.col("_doc")
    after = F.try_variant_get(doc, "$.after", "variant")
    before = F.try_variant_get(doc, "$.before", "variant")
    after_obj = F.try_variant_get(after, "$", "struct<>").isNotNull()
    before_obj = F.try_variant_get(before, "$", "struct<>").isNotNull()
    return F.when(after_obj, after).when(before_obj, before).alias("_row")


@built_once
def _provider_columns():
    raw_id = F.try_variant_get(v("id"), "$", "bigint")
    id32 = F.when((t("id") == "BIGINT") & raw_id.between(-(2 ** 31), 2 ** 31 - 1), raw_id.cast("int"))
    return ["seq", "op", id32.alias("id"), *[lenient_text(v(f), written_in_row(f)).alias(f) for f in ("name", "description")]]


def written_in_row(name: str):
    """A field of ``_row`` as the record's text writes it."""
    record = F.from_json("value", f"after struct<`{name}`: string>, before struct<`{name}`: string>")
    return F.when(F.try_variant_get(F.col("_doc"), "$.after", "struct<>").isNotNull(), record["after"][name]).otherwise(record["before"][name])
