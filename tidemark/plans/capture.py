"""Capture-side jobs: selecting, de-duplicating, classifying and landing change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tidemark.functions.coerce import field, is_array, is_object
from tidemark.functions.envelope import IMAGE, decode, usable
from tidemark.functions.time import utc_date
from tidemark.plans import inputs as I
from tidemark.schemas import RECHARGE_INFO, SOURCE_TABLES, T_PROVIDER, USER_INFO
from tidemark.session import run_dir
from tidemark.sources import snapshot as SN
from tidemark.sources.select import change_dedup as dedup_changes, table_select as select_tables
from tidemark.sources.tables import Tables

# Databases and tables the recharge enrichment reads, as full-match patterns.
RECHARGE_DATABASES = ("game_billing",)
RECHARGE_TABLES = (r"game_billing\.user_info", r"game_billing\.recharge_info")


def change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position; tombstones and unusable records stay."""
    return dedup_changes(Tables(spark, data_dir).binlog)


def table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user and recharge changes of ``game_billing``, repeats kept."""
    return select_tables(Tables(spark, data_dir).binlog, RECHARGE_DATABASES, RECHARGE_TABLES)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(I.all_changes(Tables(spark, data_dir)))


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct change with whether it is unusable and why."""
    return _decoded(spark, data_dir).select("seq", "source_db", "source_table", "rejected", "reason") \
        .dropDuplicates(["seq"])


def row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row image of every distinct usable change, and where it came from.

    The image text is cut from the record as written (numbers keep their
    spelling), re-serialised compactly.
    """
    source = F.col("image_source")
    sides = F.from_json("value", "after string, before string")  # of a repeated field, the last one
    image = F.col(IMAGE)
    text = (F.when((source != "record") & ~is_object(image) & ~is_array(image), F.to_json(image))
            .when(source == "after", sides["after"]).when(source == "before", sides["before"])
            .otherwise(F.get_json_object("value", "$")))
    return usable(_decoded(spark, data_dir)).select("seq", "source_table", "image_source", text.alias("image")) \
        .dropDuplicates(["seq"])


def op_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operation code of every distinct usable change."""
    return usable(_decoded(spark, data_dir)).select("seq", "op", "is_delete").dropDuplicates(["seq"])


LANDED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("commit_date", T.DateType()),
])
LANDED_COLUMNS = ("seq", "source_db", "source_table", "committed_at", "commit_date", "op", "reject_reason",
                  "value")


def landed_changes(binlog: DataFrame) -> DataFrame:
    """Distinct changes with their commit date, op and reject reason (the landed table's rows)."""
    decoded = decode(binlog)
    return decoded.select(
        "seq", "source_db", "source_table", "committed_at", utc_date(F.col("committed_at")).alias("commit_date"),
        "op", F.col("reason").alias("reject_reason"), "value").dropDuplicates(["seq"])


def _landed_positions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Positions already in a landed table, or None when nothing has been landed there yet."""
    try:
        return spark.read.schema(LANDED).parquet(table_dir).select("seq")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def land(landed: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Append landed changes, partitioned by source and commit date; rejects also go to quarantine.

    Only positions not yet in each folder are appended (an anti-join on
    ``seq``), so re-landing the same input adds nothing, a run that failed
    between the two writes is completed, and nothing already written is touched.
    """
    def not_yet_in(folder: str, rows: DataFrame) -> DataFrame:
        existing = _landed_positions(landed.sparkSession, folder)
        return rows if existing is None else rows.join(existing, "seq", "left_anti")

    parts = ["source_db", "source_table", "commit_date"]
    # Adaptive execution cuts a large day into several files instead of sending it to one task.
    not_yet_in(table_dir, landed).hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(table_dir)
    rejects = landed.where(F.col("reject_reason").isNotNull()) \
        .select("seq", "source_db", "source_table", "reject_reason", "value", "commit_date")
    not_yet_in(quarantine_dir, rejects).write.mode("append").partitionBy("commit_date").parquet(quarantine_dir)


def change_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the change log into a partitioned, de-duplicated table and read it back."""
    out = run_dir(spark, "landing")
    landed = landed_changes(I.all_changes(Tables(spark, data_dir)))
    land(landed, f"{out}/changes", f"{out}/quarantine")
    return spark.read.schema(LANDED).parquet(f"{out}/changes").select(*LANDED_COLUMNS)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the three snapshots as an ``r`` envelope at its snapshot position."""
    tb = Tables(spark, data_dir)
    pos = I.positions(tb)
    bases = {USER_INFO: tb.user_base, RECHARGE_INFO: tb.recharge_base, T_PROVIDER: tb.provider_base}
    parts = [SN.snapshot_scan(bases[t], t, pos[t.table]) for t in SOURCE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SNAPSHOT_RANGES = 16


def snapshot_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key ranges of about equal row counts for each snapshot, to read it in parallel."""
    tb = Tables(spark, data_dir)
    parts = [SN.key_ranges(base, table.key, SNAPSHOT_RANGES).select(F.lit(table.table).alias("source_table"), "*")
             for table, base in ((USER_INFO, tb.user_base), (RECHARGE_INFO, tb.recharge_base), (T_PROVIDER, tb.provider_base))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def initial_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and recharge snapshots, then only their log changes after the snapshot."""
    tb = Tables(spark, data_dir)
    pos = I.positions(tb)
    return SN.initial_startup(tb.binlog, {
        USER_INFO: (tb.user_base, pos[USER_INFO.table]),
        RECHARGE_INFO: (tb.recharge_base, pos[RECHARGE_INFO.table])})


def earliest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retained provider change log from its first change, with no snapshot."""
    return SN.earliest_replay(Tables(spark, data_dir).binlog, T_PROVIDER)


def change_counts_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily changes and repeated deliveries per source table and operation."""
    decoded = _decoded(spark, data_dir)
    return decoded.groupBy("source_db", "source_table", utc_date(F.col("committed_at")).alias("commit_date"),
                           "op").agg(
        F.countDistinct("seq").alias("changes"),
        (F.count(F.lit(1)) - F.countDistinct("seq")).alias("repeats"))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per table and reason, with the first and last positions."""
    rejected = _decoded(spark, data_dir).where(F.col("rejected"))
    return rejected.groupBy("source_db", "source_table", "reason").agg(
        F.countDistinct("seq").alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def _number(value) -> F.Column:
    t = F.schema_of_variant(value)
    return F.when(t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                  F.try_variant_get(value, "$", "bigint"))


def commit_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily capture delay per source table: capture time minus commit time in the source."""
    doc = F.col("_doc")
    lagged = usable(_decoded(spark, data_dir)).select(
        "seq", "source_db", "source_table", "committed_at",
        (_number(field(doc, "ts_ms")) - _number(F.try_variant_get(doc, "$.source.ts_ms", "variant")))
        .alias("lag_ms")).where(F.col("lag_ms").isNotNull()).dropDuplicates(["seq"])
    return lagged.groupBy("source_db", "source_table", utc_date(F.col("committed_at")).alias("commit_date")).agg(
        F.count(F.lit(1)).alias("changes"), F.avg("lag_ms").alias("avg_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that appear in or vanish from change rows, against each table's declared columns."""
    tb = Tables(spark, data_dir)
    declared = {t.table: list(t.columns) for t in SOURCE_TABLES}
    cond = F.lit(False)
    for t in SOURCE_TABLES:
        cond = cond | ((F.col("source_db") == t.database) & (F.col("source_table") == t.table))
    image = F.col("_image")
    rows = usable(decode(I.all_changes(tb).where(cond))).where(is_object(image)).select(
        "seq", "source_table", "committed_at",
        F.map_keys(F.try_variant_get(image, "$", "map<string,variant>")).alias("_keys"))
    decl = F.create_map(*[x for name, cols in declared.items()
                          for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))])[F.col("source_table")]
    kinds = F.concat(
        F.transform(F.array_except("_keys", decl), lambda k: F.struct(k.alias("field"), F.lit("extra").alias("kind"))),
        F.transform(F.array_except(decl, "_keys"), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("kind"))))
    drift = rows.select("seq", "source_table", "committed_at", F.explode(kinds).alias("_d"))
    return drift.groupBy("source_table", F.col("_d.field").alias("field"), F.col("_d.kind").alias("kind")).agg(
        F.countDistinct("seq").alias("changes"),
        F.min_by(F.struct("seq", "committed_at"), "seq").alias("_first")).select(
        "source_table", "field", "kind", "changes", F.col("_first.seq").alias("first_seq"),
        F.col("_first.committed_at").alias("first_committed_at"))


__all__ = ["change_dedup", "table_select", "reject_malformed", "row_image", "op_code", "change_log_landing",
           "snapshot_scan", "initial_startup", "earliest_replay", "change_counts_by_table", "reject_report",
           "commit_lag_stats", "schema_drift_report", "landed_changes", "land"]


# Reference SQL (DuckDB) for the jobs above; see tidemark.plans.inputs.change_views_sql.
CHANGE_DEDUP_SQL = I.change_views_sql("SELECT seq, source_db, source_table, msg_key, value, committed_at FROM changes")

TABLE_SELECT_SQL = """
SELECT seq, source_db, source_table, msg_key, value, committed_at FROM binlog
WHERE source_db = 'game_billing' AND source_table IN ('user_info', 'recharge_info')
"""

REJECT_MALFORMED_SQL = I.change_views_sql(
    "SELECT seq, source_db, source_table, reason IS NOT NULL AS rejected, reason FROM classified")

OP_CODE_SQL = I.change_views_sql("SELECT seq, op, op = 'd' AS is_delete FROM ops")

ROW_IMAGE_SQL = I.change_views_sql("SELECT seq, source_table, image_source, CAST(image AS VARCHAR) AS image FROM imaged")

EARLIEST_REPLAY_SQL = I.change_views_sql("""
SELECT seq, msg_key, value, committed_at FROM changes WHERE source_db = 'supply_hub' AND source_table = 't_provider'
""")

CHANGE_COUNTS_BY_TABLE_SQL = I.change_views_sql("""
SELECT b.source_db, b.source_table, CAST(b.committed_at AT TIME ZONE 'UTC' AS DATE) AS commit_date, o.op,
       count(DISTINCT b.seq) AS changes, count(*) - count(DISTINCT b.seq) AS repeats
FROM binlog b LEFT JOIN ops o ON o.seq = b.seq
GROUP BY ALL
""")

REJECT_REPORT_SQL = I.change_views_sql("""
SELECT source_db, source_table, reason, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM classified WHERE reason IS NOT NULL GROUP BY ALL
""")

COMMIT_LAG_STATS_SQL = I.change_views_sql("""
SELECT source_db, source_table, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS commit_date,
       count(*) AS changes, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms
FROM (
  SELECT *, TRY_CAST(trunc(TRY_CAST(json_extract_string(doc, '$.ts_ms') AS DOUBLE)) AS BIGINT)
          - TRY_CAST(trunc(TRY_CAST(json_extract_string(doc, '$.source.ts_ms') AS DOUBLE)) AS BIGINT) AS lag_ms
  FROM usable
  WHERE json_type(doc, '$.ts_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(doc, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
WHERE lag_ms IS NOT NULL
GROUP BY ALL
""")

SCHEMA_DRIFT_REPORT_SQL = I.change_views_sql("""
SELECT source_table, field, kind, count(DISTINCT seq) AS changes, min(seq) AS first_seq,
       arg_min(committed_at, seq) AS first_committed_at
FROM (
  SELECT seq, source_table, committed_at, unnest(list_filter(keys, lambda k: NOT list_contains(cols, k))) AS field,
         'extra' AS kind FROM drift_rows
  UNION ALL
  SELECT seq, source_table, committed_at, unnest(list_filter(cols, lambda k: NOT list_contains(keys, k))),
         'missing' FROM drift_rows)
GROUP BY ALL
""", extra_views="""
declared(source_table, cols) AS (VALUES
    ('user_info', ['user_id', 'username', 'phone_num', 'login_time', 'status']),
    ('recharge_info', ['id', 'user_id', 'price', 'action_time', 'pay_method', 'remark']),
    ('t_provider', ['id', 'name', 'description'])),
drift_rows AS (
  SELECT i.seq, i.source_table, i.committed_at, json_keys(i.image) AS keys, d.cols
  FROM imaged i JOIN declared d USING (source_table)
  WHERE ((i.source_db = 'game_billing' AND i.source_table IN ('user_info', 'recharge_info'))
      OR (i.source_db = 'supply_hub' AND i.source_table = 't_provider'))
    AND json_type(i.image) = 'OBJECT')
""")

SNAPSHOT_ENVELOPES_VIEW = """
snapshot_envelopes AS (
  SELECT 'game_billing' AS source_db, 'user_info' AS source_table, s.seq, u.user_id AS row_key,
    CAST(to_json(struct_pack("before" := NULL, "after" := struct_pack(user_id := u.user_id, username := u.username,
      phone_num := u.phone_num, login_time := epoch_ms(s.login_time), status := CAST(u.status AS INTEGER)),
      op := 'r')) AS VARCHAR) AS value
  FROM snapshot_users s JOIN user_base u ON u.user_id = s.user_id
  UNION ALL
  SELECT 'game_billing', 'recharge_info', seq, id,
    CAST(to_json(struct_pack("before" := NULL, "after" := struct_pack(id := id, user_id := user_id, price := price,
      action_time := epoch_ms(action_time), pay_method := pay_method, remark := remark), op := 'r')) AS VARCHAR)
  FROM snapshot_recharges
  UNION ALL
  SELECT 'supply_hub', 't_provider', (SELECT position FROM positions WHERE source_table = 't_provider'), id,
    CAST(to_json(struct_pack("before" := NULL, "after" := struct_pack(id := id, name := name,
      description := description), op := 'r')) AS VARCHAR)
  FROM provider_base)
"""

SNAPSHOT_SCAN_SQL = I.change_views_sql("SELECT * FROM snapshot_envelopes", extra_views=SNAPSHOT_ENVELOPES_VIEW)

INITIAL_STARTUP_SQL = I.change_views_sql("""
SELECT source_db, source_table, seq, row_key, value FROM snapshot_envelopes WHERE source_table <> 't_provider'
UNION ALL
SELECT c.source_db, c.source_table, c.seq, NULL, c.value FROM changes c JOIN positions p USING (source_table)
WHERE c.source_db = 'game_billing' AND c.source_table IN ('user_info', 'recharge_info') AND c.seq > p.position
""", extra_views=SNAPSHOT_ENVELOPES_VIEW)

CHANGE_LOG_LANDING_SQL = I.change_views_sql("""
SELECT c.seq, c.source_db, c.source_table, c.committed_at, CAST(c.committed_at AT TIME ZONE 'UTC' AS DATE) AS commit_date,
       o.op, c.reason AS reject_reason, c.value
FROM classified c LEFT JOIN ops o USING (seq)
""")
