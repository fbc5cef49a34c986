"""Comparing a Spark result with a DuckDB reference query, order-insensitively."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ("binlog", "user_base", "recharge_base", "provider_base", "snapshot_points", "reader_arrivals")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(value, as_json: bool):
    if value is None:
        return None
    if as_json and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, as_json)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, as_json)) for k, v in value.asDict().items()))
    return value


def rows_of_spark(df, json_columns=()):
    names = df.columns
    return Counter(tuple(_norm(r[i], names[i] in json_columns) for i in range(len(names))) for r in df.collect())


def rows_of_duck(con, sql, json_columns=()):
    rel = con.sql(sql)
    names = rel.columns
    return Counter(tuple(_norm(r[i], names[i] in json_columns) for i in range(len(names))) for r in rel.fetchall())


def assert_same(spark_rows: Counter, duck_rows: Counter, label: str):
    if spark_rows == duck_rows:
        return
    only_spark = list((spark_rows - duck_rows).elements())[:5]
    only_duck = list((duck_rows - spark_rows).elements())[:5]
    raise AssertionError(f"{label}: {sum((spark_rows - duck_rows).values())} rows only in Spark, "
                         f"{sum((duck_rows - spark_rows).values())} only in DuckDB\n"
                         f"spark: {only_spark}\nduckdb: {only_duck}")
