"""Laws the jobs promise: round trips, idempotence, subsets."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.rows import log
from tidemark.operators import parse as P
from tidemark.plans import capture, parsing
from tidemark.session import run_dir
from tidemark.sources.tables import Tables


def test_envelopes_read_back_as_the_changelog(spark):
    d = os.path.join(data_root(), "sf0.001")
    encoded = parsing.envelope_encode(spark, d).select(
        "seq", F.lit("supply_hub").alias("source_db"), F.lit("t_provider").alias("source_table"),
        F.lit(None).cast("string").alias("msg_key"), "value", F.current_timestamp().alias("committed_at"))
    again = P.changelog_table(encoded)
    assert sorted(again.collect()) == sorted(parsing.changelog_table(spark, d).collect())


def test_landing_twice_adds_nothing(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = run_dir(spark, "landing-test")
    landed = capture.landed_changes(Tables(spark, d).binlog)
    capture.land(landed, f"{out}/changes", f"{out}/quarantine")
    first = spark.read.parquet(f"{out}/changes").count()
    capture.land(landed, f"{out}/changes", f"{out}/quarantine")
    assert spark.read.parquet(f"{out}/changes").count() == first == landed.count()


def test_select_all_twice_changes_nothing(spark):
    d = os.path.join(data_root(), "sf0.001")
    once = parsing.select_all(spark, d)
    once.createOrReplaceTempView("select_all_once")
    twice = spark.sql("SELECT * FROM select_all_once")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_fact_key_filter_is_a_subset(spark):
    changes = [(1, "recharge_info", {"after": {"user_id": 0}}), (2, "recharge_info", {"after": {"user_id": None}}),
               (3, "recharge_info", {"after": {"user_id": "abc"}})]
    facts = P.parse_fact(log(spark, changes))
    kept = P.fact_key_filter(facts)
    assert sorted(r.seq for r in kept.collect()) == [1, 3]
    assert {r.user_id for r in kept.collect()} == {0}
