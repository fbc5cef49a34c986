"""Current copies of any captured tables, from a declaration of their keys and columns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coerce import lenient_int, lenient_long, lenient_text, lenient_timestamp, strict_key_text
from tidemark.functions.envelope import fence, t, v, with_fields
from tidemark.operators.parse import changed_rows, written_in_row
from tidemark.plans import inputs as I
from tidemark.session import run_dir
from tidemark.sinks.files import quarantine
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.sources.tables import Tables

#: How a column of each declared kind is read, as what it is written in the copy's JSON.
READERS = {
    "int": lambda name: lenient_int(v(name)),
    "bigint": lambda name: lenient_long(v(name)),
    "text": lambda name: lenient_text(v(name), written_in_row(name)),
    "datetime": lambda name: F.unix_millis(lenient_timestamp(v(name), t(name))),
}
KEY_RANGES = {"int": 2**31, "bigint": 2**63}


@dataclass(frozen=True)
class Declared:
    """A captured table: its columns by name with their kinds (a key of :data:`READERS`), the integer key first."""

    database: str
    table: str
    columns: dict[str, str]


_USERS = {"user_id": "bigint", "username": "text", "phone_num": "text", "login_time": "datetime", "status": "int"}
_PROVIDERS = {"id": "int", "name": "text", "description": "text"}
CAPTURED = (
    Declared("game_billing", "user_info", _USERS),
    Declared("game_billing", "user_info_bak", _USERS),
    Declared("game_billing", "recharge_info", {"id": "bigint", "user_id": "bigint", "price": "int", "action_time": "datetime",
                                               "pay_method": "int", "remark": "text"}),
    Declared("game_billing", "login_audit", {"audit_id": "bigint", "user_id": "bigint", "ip": "text", "at": "datetime"}),
    Declared("game_billing_archive", "user_info", _USERS),
    Declared("supply_hub", "t_provider", _PROVIDERS),
    Declared("supply_hub", "t_provider_tmp", _PROVIDERS),
)


def declared_changes(log: DataFrame, declared: Declared) -> DataFrame:
    """Changes of a declared table: ``row_key`` (null without a usable one), its columns as JSON ``row``, seq and removed."""
    changes = log.where((F.col("source_db") == declared.database) & (F.col("source_table") == declared.table))
    key, *others = declared.columns
    timed = [name for name, kind in declared.columns.items() if kind == "datetime"]
    fields = with_fields(changed_rows(changes), list(declared.columns), typed=[key, *timed], source="_row")
    number = strict_key_text(v(key), t(key)).cast("bigint")
    limit = KEY_RANGES[declared.columns[key]]
    keyed = fence(fields.select("*", F.when(number.between(-limit, limit - 1), number).alias("row_key")))
    row = F.struct(F.col("row_key").alias(key), *[READERS[declared.columns[name]](name).alias(name) for name in others])
    return fence(keyed.select("row_key", F.to_json(row, {"ignoreNullFields": "false"}).alias("row"), "seq", (F.col("op") == "d").alias("removed"),
                              "source_db", "source_table", "value"))


def sync_table(tb: Tables, declared: Declared, path: str) -> KeyedTable:
    """Bring the copy of a table under ``path`` up to date; changes without a usable key go to its ``rejects`` folder."""
    stored = KeyedTable(tb.spark, f"{path}/{declared.database}.{declared.table}", ["row_key"], ["row"])
    files = stored.unread(tb.binlog.inputFiles())
    if files:
        changes = declared_changes(I.spread(tb.landed(files).binlog), declared)
        quarantine(changes.where("row_key IS NULL").withColumn("reason", F.lit("no_key")), f"{path}/rejects")
        stored.merge(changes.where("row_key IS NOT NULL"), files=files)
    return stored


def database_sync(spark: SparkSession, data_dir: str, path: str | None = None, tables: tuple[Declared, ...] = CAPTURED) -> DataFrame:
    """Current rows of every declared table, as JSON by key, from copies stored under ``path`` (default: a new folder)."""
    tb, path = Tables(spark, data_dir), path or run_dir(spark, "database-sync")
    copies = [sync_table(tb, d, path).live().select(F.lit(d.database).alias("source_db"), F.lit(d.table).alias("source_table"), "row_key",
                                                    F.col("row").alias("value"), "last_seq") for d in tables]
    return reduce(DataFrame.unionByName, copies)


# Reference SQL (DuckDB): the same declaration, written out table by table.
def _sql_copy(declared: Declared) -> str:
    key, *others = declared.columns
    read = {"int": I.sql_int, "bigint": I.sql_long, "text": I.sql_text}
    fields = [f"{name} := " + (f"epoch_ms({I.sql_timestamp(name, 'prow')})" if kind == "datetime" else read[kind](name, doc="prow"))
              for name, kind in declared.columns.items() if name in others]
    number = f"TRY_CAST({I.sql_key_text(key, 'prow')} AS {'INTEGER' if declared.columns[key] == 'int' else 'BIGINT'})"
    return f"""SELECT source_db, source_table, CAST({number} AS BIGINT) AS row_key, seq, op,
  CAST(to_json(struct_pack({key} := {number}, {', '.join(fields)})) AS VARCHAR) AS value
FROM changed WHERE source_db = '{declared.database}' AND source_table = '{declared.table}'"""


DATABASE_SYNC_SQL = I.change_views_sql("""
SELECT source_db, source_table, row_key, value, seq AS last_seq
FROM (SELECT *, row_number() OVER (PARTITION BY source_db, source_table, row_key ORDER BY seq DESC) AS rn FROM copies WHERE row_key IS NOT NULL)
WHERE rn = 1 AND op <> 'd'
""", extra_views="""
changed AS (
  SELECT * FROM (SELECT *, CASE WHEN json_type(doc, '$.after') = 'OBJECT' THEN json_extract(doc, '$.after')
                                WHEN json_type(doc, '$.before') = 'OBJECT' THEN json_extract(doc, '$.before') END AS prow FROM ops)
  WHERE prow IS NOT NULL),
copies AS (""" + "\nUNION ALL\n".join(map(_sql_copy, CAPTURED)) + ")")
