"""Stored tables that merges continue, the state each row meets, and streams that run until stopped."""

from __future__ import annotations

from tests.rows import log
from tidemark.plans.replicas import effects
from tidemark.plans.tables import user_dim_merge
from tidemark.session import run_dir
from tidemark.sinks.keyed_table import KeyedTable
from tidemark.streaming import jobs
from tidemark.streaming.runner import first_copies, read_batches

CHANGES = "id long, name string, seq long, removed boolean"


def keyed(spark):
    return KeyedTable(spark, run_dir(spark, "keyed-table"), ["id"], ["name"])


def test_merges_continue_and_old_changes_revive_nothing(spark):
    first = [(1, "a", 10, False), (2, "b", 11, False), (1, None, 20, True)]
    second = [(1, "late", 15, False), (2, "c", 21, False), (2, "late", 12, False), (3, "d", 22, False)]
    halves, whole = keyed(spark), keyed(spark)
    assert halves.last_seq() is None
    halves.merge(spark.createDataFrame(first, CHANGES), "first")
    assert (halves.last_seq(), halves.has_run("first"), halves.has_run("second")) == (20, True, False)
    halves.merge(spark.createDataFrame(second, CHANGES), "second")
    halves.merge(spark.createDataFrame(second, CHANGES), "second again")
    whole.merge(spark.createDataFrame(first + second, CHANGES))
    expected = [(2, "c", 21), (3, "d", 22)]
    assert sorted(map(tuple, halves.live().collect())) == sorted(map(tuple, whole.live().collect())) == expected


def test_a_failed_merge_leaves_the_table_as_it_was(spark):
    table = keyed(spark)
    table.merge(spark.createDataFrame([(1, "a", 10, False)], CHANGES))
    # What a merge leaves behind when it fails before it is entered in the log.
    spark.createDataFrame([(1, "half", 99, False)], CHANGES).write.parquet(f"{table.path}/version-unfinished")
    assert [tuple(r) for r in table.live().collect()] == [(1, "a", 10)]


def test_a_merge_writes_only_the_keys_it_changes(spark):
    table = KeyedTable(spark, run_dir(spark, "keyed-table"), ["id"], ["name"], compact_after=3)
    table.merge(spark.range(5000).selectExpr("id", "'first' AS name", "id AS seq", "false AS removed"))
    before = sorted(map(tuple, table.rows().collect()))
    for run in range(1, 6):
        table.merge(spark.createDataFrame([(run, f"run {run}", 10_000 + run, run == 2)], CHANGES), f"{run}")
        written = spark.read.parquet(f"{table.path}/{table._merges().where(f'run = {run}').first().version}")
        assert written.count() == 1
    expected = [(i, f"run {i}" if i != 2 else None, 10_000 + i, i == 2) if 1 <= i <= 5 else r for i, r in enumerate(before)]
    assert sorted(map(tuple, table.rows().collect())) == expected
    assert table._merges().where("whole").count() == 2  # the first merge, and the compaction after the fourth
    table.compact()
    assert sorted(map(tuple, table.rows().collect())) == expected


def test_refreshes_take_in_changes_that_landed_very_late(spark, tmp_path):
    from tidemark.schemas import TABLES

    def users(changes):
        return log(spark, [(seq, "user_info", {"op": op, "after": {"user_id": user, "username": name}}) for seq, user, name, op in changes])

    day = 86_400_000_000_000
    snapshots = {"user_base": [(1, "one", None, None, 0)], "recharge_base": [], "provider_base": [],
                 "snapshot_points": [(t, d, 100, None) for t, d in (("user_info", "game_billing"), ("recharge_info", "game_billing"), ("t_provider", "supply_hub"))]}
    for name, rows in snapshots.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/data/{name}.parquet")
    first, late = [(90 * day, 2, "two", "c"), (91 * day, 1, "new one", "u")], [(1 * day, 3, "late three", "c"), (2 * day, 1, "outdated", "u")]
    binlog, table = f"{tmp_path}/data/binlog.parquet", f"{tmp_path}/users"
    users(first).coalesce(1).write.parquet(binlog)
    assert {r.username for r in user_dim_merge(spark, f"{tmp_path}/data", table).collect()} == {"two", "new one"}
    users(late).coalesce(1).write.mode("append").parquet(binlog)
    again = sorted(map(tuple, user_dim_merge(spark, f"{tmp_path}/data", table).collect()))
    assert again == sorted(map(tuple, user_dim_merge(spark, f"{tmp_path}/data").collect()))
    assert {r[2] for r in again} == {"two", "new one", "late three"}
    merges = spark.read.parquet(f"{table}/merges").count()
    user_dim_merge(spark, f"{tmp_path}/data", table)  # nothing new has landed
    assert spark.read.parquet(f"{table}/merges").count() == merges == 2


def test_effects_count_what_changes_did(spark):
    table = keyed(spark)
    table.merge(spark.createDataFrame([(1, "a", 10, False), (2, "b", 30, False), (4, None, 9, True)], CHANGES))
    # Deletes 1 once, comes too late for 2, brings back 4, deletes the absent 5.
    changes = [(1, None, 20, True), (1, None, 21, True), (2, "late", 25, False), (4, "d", 22, False), (5, None, 23, True)]
    got = effects(spark.createDataFrame(changes, CHANGES), table.rows(), "id").first()
    assert tuple(got) == (5, 1, 1, 2, 25)


def test_topic_stream_runs_until_stopped_and_resumes(spark):
    work = run_dir(spark, "topics")
    parts = [[(1, "user_info", {"op": "c", "after": {"user_id": 1}}), (2, "user_info", "{bad")], [(3, "t_provider", {"op": "c"})]]
    for part in parts:
        log(spark, part).write.mode("append").parquet(f"{work}/log")
        query = jobs.run_change_topics_stream(spark, f"{work}/log", f"{work}/sink", f"{work}/checkpoint", every="1 second")
        assert query.isActive
        query.processAllAvailable()
        assert query.isActive
        query.stop()
    rows = first_copies(read_batches(spark, f"{work}/sink")).select("seq", "topic").collect()
    assert sorted(map(tuple, rows)) == [(1, "game_billing.user_info"), (2, "game_billing.user_info.rejected"), (3, "supply_hub.t_provider")]
