"""Reports over the change log and the current tables: revisions, lateness, skew, totals, referential checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.coerce import lenient_long
from tidemark.functions.envelope import decode, usable, v, with_fields
from tidemark.functions.time import hours_between, utc_date
from tidemark.operators.in_force import in_force
from tidemark.plans import inputs as I
from tidemark.plans.tables import RECHARGES, merged_recharges, merged_users
from tidemark.schemas import RECHARGE_INFO, USER_INFO
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.select import change_dedup
from tidemark.sources.tables import Tables


def late_fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted recharges committed more than a day after their action time."""
    facts = change_dedup(I.facts(Tables(spark, data_dir), keep=("committed_at",)))
    late = facts.where((F.col("op") == "c") & F.col("action_time").isNotNull()) \
        .withColumn("lag_hours", hours_between(F.col("action_time"), F.col("committed_at")))
    return late.where(F.col("lag_hours") > 24).select("seq", "id", "user_id", "action_time", "committed_at",
                                                      "lag_hours")


def fact_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharges changed after their insert: records emitted, first and last position, amount emitted."""
    facts = change_dedup(I.facts(Tables(spark, data_dir))).where(F.col("id").isNotNull())
    per_id = facts.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.max_by("op", "seq").alias("last_op"), F.sum("price").cast("bigint").alias("price_emitted"),
        F.max((F.col("op") != "c").cast("int")).alias("_revised"))
    return per_id.where((F.col("records") > 1) | (F.col("_revised") == 1)).drop("_revised")


def user_key_population(tb: Tables, keep=()) -> DataFrame:
    """Distinct user and recharge changes whose row names a user: ``seq, user_id`` and the landed columns ``keep``."""
    changes = usable(decode(I.user_changes(tb).unionByName(I.recharge_changes(tb))))
    keyed = with_fields(changes, ["user_id"]).select("seq", lenient_long(v("user_id")).alias("user_id"), *keep)
    return change_dedup(keyed.where(F.col("user_id").isNotNull()))


def changes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and recharge changes per user, kept as a small table so that the log is decoded once."""
    ensure_checkpoint_dir(spark)
    population = user_key_population(Tables(spark, data_dir))
    return population.groupBy("user_id").agg(F.count(F.lit(1)).alias("changes")).checkpoint()


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users with the most changes, and their share of all user and recharge changes."""
    counts = changes_by_user(spark, data_dir)
    total = counts.select(F.sum("changes")).scalar()
    top = counts.orderBy(F.col("changes").desc(), F.col("user_id").asc()).limit(20)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("changes").desc(), F.col("user_id").asc())).cast("int"))
    return ranked.select("rank", "user_id", "changes", (F.col("changes") / total).alias("share"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least one percent of user and recharge changes.

    Counts per user are an aggregation with map-side combining, so exact
    counts cost no more than a sketch here; users at 0.75 % or more are
    reported, which meets both the 1 % must-report and the 0.5 % must-not
    bounds.
    """
    counts = changes_by_user(spark, data_dir)
    total = counts.select(F.sum("changes")).scalar()
    return counts.withColumnRenamed("changes", "est_changes").where(F.col("est_changes") >= total * F.lit(0.0075))


def user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """User changes and recharge changes per user and UTC day of commit, to spot service accounts early."""
    changes = user_key_population(Tables(spark, data_dir), keep=("source_table", "committed_at"))
    return changes.groupBy("user_id", utc_date(F.col("committed_at")).alias("activity_date")).agg(
        F.count_if(F.col("source_table") == USER_INFO.table).alias("user_changes"),
        F.count_if(F.col("source_table") == RECHARGE_INFO.table).alias("recharge_changes"))


def recharge_ledger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharge amounts booked, corrected and cancelled per UTC day of commit, with the running balance.

    Each change books what it adds to the total of live prices, measured against the recharge as the table
    held it just before, so a later revision never alters a closed day.
    """
    ensure_checkpoint_dir(spark)
    tb = Tables(spark, data_dir)
    base = RECHARGES.base(tb).dropDuplicates(["id"])
    changes = change_dedup(RECHARGES.later(tb, keep=("committed_at",))).select("id", "seq", "price", "removed", "committed_at").checkpoint()
    held = base.select("id", "seq", "price", "removed").unionByName(changes.drop("committed_at"))
    met = in_force(changes, held, ["id"])
    was_live = F.coalesce(~F.col("state.removed"), F.lit(False))
    old = F.coalesce("state.price", F.lit(0)).cast("bigint")
    new = F.coalesce("price", F.lit(0)).cast("bigint")

    def total(amount, when):
        return F.coalesce(F.sum(F.when(when, amount)), F.lit(0)).cast("bigint")

    days = met.groupBy(utc_date(F.col("committed_at")).alias("commit_date")).agg(
        total(new, ~F.col("removed") & ~was_live).alias("booked"), total(new - old, ~F.col("removed") & was_live).alias("corrected"),
        total(-old, F.col("removed") & was_live).alias("cancelled"))
    opening = base.agg(F.coalesce(F.sum("price"), F.lit(0))).first()[0]
    so_far = F.sum(F.col("booked") + F.col("corrected") + F.col("cancelled")).over(Window.orderBy("commit_date"))
    return days.withColumn("balance", (so_far + F.lit(opening)).cast("bigint"))


def recharge_totals_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live recharges and their amount per user, with the user's current name."""
    tb = Tables(spark, data_dir)
    totals = merged_recharges(tb).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("recharges"), F.sum("price").cast("bigint").alias("price_sum"))
    names = merged_users(tb).select(F.col("key_text").alias("_key"), "username")
    return totals.join(names, totals["user_id"].cast("string") == names["_key"], "left") \
        .select("user_id", "recharges", "price_sum", "username")


def recharge_daily_by_pay_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live recharges and their amount per UTC day of action and payment method."""
    live = merged_recharges(Tables(spark, data_dir))
    return live.groupBy(utc_date(F.col("action_time")).alias("action_date"), "pay_method").agg(
        F.count(F.lit(1)).alias("recharges"), F.sum("price").cast("bigint").alias("price_sum"))


def top_users_by_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the largest live recharge amount."""
    sums = merged_recharges(Tables(spark, data_dir)).where(F.col("price").isNotNull()) \
        .groupBy("user_id").agg(F.sum("price").cast("bigint").alias("price_sum"))
    order = [F.col("price_sum").desc(), F.col("user_id").asc()]
    top = sums.orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id",
                      "price_sum")


def orphan_recharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live recharges whose user has no live row, and whether that user was ever seen."""
    tb = Tables(spark, data_dir)
    live_users = merged_users(tb).select(F.col("key_text").alias("_key"))
    recharges = merged_recharges(tb).withColumn("_key", F.col("user_id").cast("string"))
    orphans = recharges.join(live_users, "_key", "left_anti")
    seen = I.dims(tb).select(F.col("key_text").alias("_key")).unionByName(
        tb.user_base.select(F.col("user_id").cast("string").alias("_key"))).distinct() \
        .withColumn("_seen", F.lit(True))
    return orphans.join(seen, "_key", "left").select(
        "id", "user_id", "price", "action_time", F.coalesce("_seen", F.lit(False)).alias("user_seen"))


def approx_distinct_payers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of recharge: exact facts and an estimate (1 % standard error) of distinct payers."""
    facts = change_dedup(I.facts(Tables(spark, data_dir))).where(F.col("action_time").isNotNull())
    return facts.groupBy(utc_date(F.col("action_time")).alias("action_date")).agg(
        F.count(F.lit(1)).alias("facts"), F.approx_count_distinct("user_id", 0.01).alias("payers"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile live recharge price per payment method."""
    live = merged_recharges(Tables(spark, data_dir)).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], 10000)
    return live.groupBy("pay_method").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "pay_method", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))



def payer_cohorts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer retention: per month of a user's first recharge and month of later ones, how many recharged and for how much."""
    live = merged_recharges(Tables(spark, data_dir)).where("user_id IS NOT NULL AND action_time IS NOT NULL")
    months = live.groupBy("user_id", F.trunc(utc_date(F.col("action_time")), "month").alias("recharge_month")).agg(
        F.count("*").alias("recharges"), F.sum("price").alias("price_sum"))
    first = months.groupBy("user_id").agg(F.min("recharge_month").alias("cohort_month"))
    cohorts = months.join(first, "user_id").groupBy("cohort_month", "recharge_month").agg(
        F.count("*").alias("payers"), F.sum("recharges").alias("recharges"), F.sum("price_sum").alias("price_sum"))
    users = F.max(F.when(F.col("recharge_month") == F.col("cohort_month"), F.col("payers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "recharge_month", users.alias("cohort_users"), "payers", "recharges", "price_sum")


# Reference SQL (DuckDB) for the jobs above; see tidemark.plans.inputs.change_views_sql.
LATE_FACT_REPORT_SQL = I.change_views_sql("""
SELECT seq, id, user_id, action_time, committed_at,
       (epoch_us(committed_at) - epoch_us(action_time)) / 3600000000.0 AS lag_hours
FROM facts WHERE op = 'c' AND action_time IS NOT NULL
  AND epoch_us(committed_at) - epoch_us(action_time) > 86400000000
""")

FACT_REVISION_REPORT_SQL = I.change_views_sql("""
SELECT id, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq, arg_max(op, seq) AS last_op,
       CAST(sum(price) AS BIGINT) AS price_emitted
FROM facts WHERE id IS NOT NULL GROUP BY id
HAVING count(*) > 1 OR bool_or(op <> 'c')
""")

_POPULATION_VIEW = f"""
population AS (
  SELECT seq, {I.sql_long('user_id')} AS user_id FROM imaged
  WHERE source_db = 'game_billing' AND source_table IN ('user_info', 'recharge_info'))
"""

HOT_KEY_REPORT_SQL = I.change_views_sql("""
SELECT CAST(row_number() OVER (ORDER BY changes DESC, user_id) AS INTEGER) AS rank, user_id, changes,
       changes / (SELECT count(*) FROM population WHERE user_id IS NOT NULL) AS share
FROM (SELECT user_id, count(*) AS changes FROM population WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY changes DESC, user_id LIMIT 20
""", extra_views=_POPULATION_VIEW)

RECHARGE_TOTALS_BY_USER_SQL = I.change_views_sql("""
SELECT r.user_id, r.recharges, r.price_sum, u.username
FROM (SELECT user_id, count(*) AS recharges, CAST(sum(price) AS BIGINT) AS price_sum FROM merged_recharges
      GROUP BY user_id) r
LEFT JOIN merged_users u ON u.key_text = CAST(r.user_id AS VARCHAR)
""")

RECHARGE_DAILY_BY_PAY_METHOD_SQL = I.change_views_sql("""
SELECT CAST(action_time AT TIME ZONE 'UTC' AS DATE) AS action_date, pay_method, count(*) AS recharges,
       CAST(sum(price) AS BIGINT) AS price_sum
FROM merged_recharges GROUP BY ALL
""")

TOP_USERS_BY_RECHARGE_SQL = I.change_views_sql("""
SELECT CAST(row_number() OVER (ORDER BY price_sum DESC, user_id) AS INTEGER) AS rank, user_id, price_sum
FROM (SELECT user_id, CAST(sum(price) AS BIGINT) AS price_sum FROM merged_recharges WHERE price IS NOT NULL
      GROUP BY user_id)
ORDER BY price_sum DESC, user_id LIMIT 10
""")

ORPHAN_RECHARGES_SQL = I.change_views_sql("""
SELECT r.id, r.user_id, r.price, r.action_time,
  EXISTS (SELECT 1 FROM dims d WHERE d.key_text = CAST(r.user_id AS VARCHAR))
  OR EXISTS (SELECT 1 FROM user_base b WHERE CAST(b.user_id AS VARCHAR) = CAST(r.user_id AS VARCHAR)) AS user_seen
FROM merged_recharges r
WHERE r.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM merged_users u WHERE u.key_text = CAST(r.user_id AS VARCHAR))
""")

USER_ACTIVITY_DAILY_SQL = I.change_views_sql(f"""
SELECT {I.sql_long('user_id')} AS user_id, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS activity_date,
  count(*) FILTER (source_table = 'user_info') AS user_changes, count(*) FILTER (source_table = 'recharge_info') AS recharge_changes
FROM imaged WHERE source_db = 'game_billing' AND source_table IN ('user_info', 'recharge_info') AND {I.sql_long('user_id')} IS NOT NULL
GROUP BY 1, 2
""")

RECHARGE_LEDGER_DAILY_SQL = I.change_views_sql("""
SELECT commit_date, CAST(sum(CASE WHEN NOT was_live THEN new ELSE 0 END) AS BIGINT) AS booked,
  CAST(sum(CASE WHEN was_live AND NOT gone THEN new - old ELSE 0 END) AS BIGINT) AS corrected,
  CAST(sum(CASE WHEN was_live AND gone THEN -old ELSE 0 END) AS BIGINT) AS cancelled,
  CAST(sum(sum(new - old)) OVER (ORDER BY commit_date) + (SELECT sum(new) FROM moves WHERE commit_date IS NULL) AS BIGINT) AS balance
FROM (SELECT *, coalesce(lag(new) OVER per_id, 0) AS old, coalesce(NOT lag(gone) OVER per_id, false) AS was_live
      FROM moves WINDOW per_id AS (PARTITION BY id ORDER BY seq))
WHERE commit_date IS NOT NULL GROUP BY commit_date
""", """
moves AS (
  SELECT id, seq, op = 'd' AS gone, CASE WHEN op = 'd' THEN 0 ELSE coalesce(price, 0) END AS new,
    CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS commit_date
  FROM facts_all WHERE id IS NOT NULL AND seq > (SELECT position FROM positions WHERE source_table = 'recharge_info')
  UNION ALL SELECT DISTINCT ON (id) id, seq, false, coalesce(price, 0), NULL FROM snapshot_recharges)
""")

PAYER_COHORTS_MONTHLY_SQL = I.change_views_sql("""
SELECT cohort_month, recharge_month, any_value(cohort_users) AS cohort_users, count(DISTINCT user_id) AS payers, count(*) AS recharges,
  CAST(sum(price) AS BIGINT) AS price_sum
FROM paid JOIN (SELECT user_id, min(recharge_month) AS cohort_month, count(*) OVER (PARTITION BY min(recharge_month)) AS cohort_users
                FROM paid GROUP BY user_id) USING (user_id)
GROUP BY cohort_month, recharge_month
""", extra_views="""
paid AS (SELECT user_id, price, CAST(date_trunc('month', action_time AT TIME ZONE 'UTC') AS DATE) AS recharge_month
         FROM merged_recharges WHERE user_id IS NOT NULL AND action_time IS NOT NULL)
""")
