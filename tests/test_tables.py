"""Table selection, key-rename chains and version chains."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rows import log
from tidemark.operators.graph import follow_chains
from tidemark.operators.skew import HotKey
from tidemark.operators.versions import versions
from tidemark.sources.select import table_select


def test_table_select_full_match(spark):
    rows = log(spark, [(1, "user_info", "{}"), (2, "user_info_bak", "{}"), (3, "login_audit", "{}"),
                       (4, "recharge_info", "{}"), (4, "recharge_info", "{}")])
    rows = rows.unionByName(log(spark, [(5, "user_info", "{}")]).withColumn("source_db", F.lit("game_billing_x")))
    literal = table_select(rows, ["game_billing"], [r"game_billing\.user_info", r"game_billing\.recharge_info"])
    pattern = table_select(rows, ["game_.*"], [r"game_billing\.(user|recharge)_info"])
    assert sorted(r.seq for r in literal.collect()) == [1, 4, 4]
    assert sorted(r.seq for r in pattern.collect()) == [1, 4, 4]


def test_follow_chains_with_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y"), ("y", "x"), ("p", "p2")], "src string, dst string")
    got = {(r.start, r.final, r.hops) for r in follow_chains(edges, "src", "dst").collect()}
    assert got == {("a", "c", 2), ("b", "c", 1), ("x", "y", 1), ("y", "x", 1), ("p", "p2", 1)}


def test_versions_split_matches_whole(spark):
    rows = [(i, "k" if i % 3 else "j", f"v{i}", i % 5 == 0) for i in range(1, 61)]
    df = spark.createDataFrame(rows, "seq long, key string, name string, gone boolean")
    whole = versions(df, "key", ["name"], "gone")
    split = versions(df, "key", ["name"], "gone", hot=[HotKey("k", 1, 60, 4), HotKey("j", 3, 57, 6)])
    assert sorted(whole.collect()) == sorted(split.collect())
    open_rows = whole.where("is_current").collect()
    assert {r.key for r in open_rows} == {"k"}


def test_spread_only_reshuffles_small_inputs(spark):
    from tidemark.sources.select import SPREAD_MAX_SPLITS, spread

    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).repartition(1)
    assert spread(few).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(max(cores, SPREAD_MAX_SPLITS + 1))
    assert spread(many) is many


def test_snapshot_positions_ignore_copies(spark):
    import datetime as dt

    from tidemark.schemas import SNAPSHOT_POINTS
    from tidemark.sources.snapshot import snapshot_positions

    taken = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    points = spark.createDataFrame([("user_info", "game_billing", 10, taken), ("user_info", "game_billing", 10, taken),
                                    ("t_provider", "supply_hub", 7, taken)], SNAPSHOT_POINTS)
    assert snapshot_positions(points) == {("game_billing", "user_info"): 10, ("supply_hub", "t_provider"): 7}
