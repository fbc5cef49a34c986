"""Provider mirror: keyed upsert records with tombstones, their compaction and coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import records as R
from tidemark.operators import versions as V
from tidemark.plans import inputs as I
from tidemark.plans.tables import merged_providers
from tidemark.session import run_dir
from tidemark.sinks.upsert import write_keyed
from tidemark.sources.tables import Tables

PROVIDER_VALUE_SCHEMA = "id bigint, name string, description string"


def mirror_records(rows: DataFrame) -> DataFrame:
    """Keyed upsert records of provider changelog rows: ``seq, key, value``.

    A null id fails the job: the key is the primary key and cannot be null.
    """
    checked = rows.withColumn("id", F.when(F.col("id").isNull(),
                                           F.raise_error(F.lit("provider change with a null primary key")))
                              .otherwise(F.col("id")))
    return R.upsert_records(checked, ["id"], ["id", "name", "description"], F.col("op") == "d")


def provider_mirror_records(tb: Tables) -> DataFrame:
    return mirror_records(I.provider_rows(tb))


def provider_mirror_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every retained provider change into keyed records and publish them in per-key order."""
    out = run_dir(spark, "provider-mirror")
    write_keyed(provider_mirror_records(Tables(spark, data_dir)), f"{out}/records")
    return spark.read.parquet(f"{out}/records").select("seq", "key", "value")


def compacted_mirror(tb: Tables) -> DataFrame:
    return R.upsert_compact(provider_mirror_records(tb), PROVIDER_VALUE_SCHEMA)


def upsert_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider table the mirror's records stand for: last value per key, tombstones removed."""
    return compacted_mirror(Tables(spark, data_dir))


def provider_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per provider version, with the positions where it began and ended."""
    rows = I.provider_rows(Tables(spark, data_dir)).where(F.col("id").isNotNull()) \
        .select("seq", F.col("id").cast("bigint").alias("id"), "name", "description",
                (F.col("op") == "d").alias("_deleted"))
    return V.versions(rows, "id", ["name", "description"], "_deleted")


def provider_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider changes whose name or description is longer than declared (32 and 64 code points)."""
    rows = I.provider_rows(Tables(spark, data_dir))
    checks = F.array(
        F.struct(F.lit("name").alias("field"), F.length("name").alias("length"), F.lit(32).alias("limit")),
        F.struct(F.lit("description").alias("field"), F.length("description").alias("length"),
                 F.lit(64).alias("limit")))
    return rows.select("seq", "id", F.explode(checks).alias("_c")) \
        .where(F.col("_c.length") > F.col("_c.limit")) \
        .select("seq", "id", "_c.field", F.col("_c.length").cast("int").alias("length"))


def mirror_coverage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What replaying from the earliest retained change misses or keeps stale, against snapshot plus changes."""
    tb = Tables(spark, data_dir)
    replay = compacted_mirror(tb).select("id", F.col("name").alias("r_name"), F.col("description").alias("r_desc"),
                                         F.lit(True).alias("_r"))
    merged = merged_providers(tb).select("id", F.col("name").alias("m_name"),
                                         F.col("description").alias("m_desc"), F.lit(True).alias("_m"))
    joined = merged.join(replay, "id", "full")
    same = F.col("r_name").eqNullSafe(F.col("m_name")) & F.col("r_desc").eqNullSafe(F.col("m_desc"))
    gap = (F.when(F.col("_r").isNull(), "missing_in_replay").when(F.col("_m").isNull(), "extra_in_replay")
           .when(~same, "differs"))
    return joined.select("id", gap.alias("gap")).where(F.col("gap").isNotNull())


# Reference SQL (DuckDB) for the jobs above; see tidemark.plans.inputs.change_views_sql.
PROVIDER_MIRROR_BACKFILL_SQL = I.change_views_sql("""
SELECT seq, CAST(to_json(struct_pack(id := id)) AS VARCHAR) AS key,
  CASE WHEN op <> 'd' THEN CAST(to_json(struct_pack(id := id, name := name, description := description))
    AS VARCHAR) END AS value
FROM changelog
""")

UPSERT_COMPACT_SQL = I.change_views_sql("SELECT id, name, description, last_seq FROM compacted_mirror")

PROVIDER_HISTORY_VERSIONS_SQL = I.change_views_sql("""
SELECT id, name, description, seq AS valid_from_seq, next_seq AS valid_to_seq, next_seq IS NULL AS is_current
FROM (SELECT CAST(id AS BIGINT) AS id, name, description, seq, op,
             lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq
      FROM changelog WHERE id IS NOT NULL)
WHERE op <> 'd'
""")

PROVIDER_LENGTH_VIOLATIONS_SQL = I.change_views_sql("""
SELECT seq, id, 'name' AS field, CAST(length(name) AS INTEGER) AS length FROM changelog WHERE length(name) > 32
UNION ALL
SELECT seq, id, 'description', CAST(length(description) AS INTEGER) FROM changelog WHERE length(description) > 64
""")

MIRROR_COVERAGE_GAP_SQL = I.change_views_sql("""
SELECT coalesce(m.id, r.id) AS id,
  CASE WHEN r.id IS NULL THEN 'missing_in_replay' WHEN m.id IS NULL THEN 'extra_in_replay' ELSE 'differs' END AS gap
FROM merged_providers m FULL JOIN compacted_mirror r ON m.id = r.id
WHERE r.id IS NULL OR m.id IS NULL OR m.name IS DISTINCT FROM r.name OR m.description IS DISTINCT FROM r.description
""")
