"""Declared schemas of the landed change log, the snapshots and the outputs.

Schemas are declared, never inferred, so a scan reads exactly these columns
and types whatever the files hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BINLOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

USER_BASE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("phone_num", T.StringType()),
    T.StructField("login_time", T.TimestampNTZType()),
    T.StructField("status", T.ByteType()),
])

RECHARGE_BASE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("action_time", T.TimestampNTZType()),
    T.StructField("pay_method", T.ByteType()),
    T.StructField("remark", T.StringType()),
])

PROVIDER_BASE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])

SNAPSHOT_POINTS = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("taken_at", T.TimestampType()),
])

TABLES = {
    "binlog": BINLOG,
    "user_base": USER_BASE,
    "recharge_base": RECHARGE_BASE,
    "provider_base": PROVIDER_BASE,
    "snapshot_points": SNAPSHOT_POINTS,
}


@dataclass(frozen=True)
class SourceTable:
    """A captured source table: where its changes come from and its columns."""

    database: str
    table: str
    key: str
    columns: tuple[str, ...]

    @property
    def qualified(self) -> str:
        return f"{self.database}.{self.table}"


# The three captured tables and their declared columns, in declaration order.
USER_INFO = SourceTable("game_billing", "user_info", "user_id",
                        ("user_id", "username", "phone_num", "login_time", "status"))
RECHARGE_INFO = SourceTable("game_billing", "recharge_info", "id",
                            ("id", "user_id", "price", "action_time", "pay_method", "remark"))
T_PROVIDER = SourceTable("supply_hub", "t_provider", "id", ("id", "name", "description"))

SOURCE_TABLES = (USER_INFO, RECHARGE_INFO, T_PROVIDER)

# Username that a legacy convention writes in place of a deleted user row.
DELETE_MARKER = "__DELETED__"

# Dimension columns carried by user changes and user state, in output order.
USER_FIELDS = ("user_id", "username", "phone_num", "login_time", "status")
