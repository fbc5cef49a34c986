"""Tables and streams that follow the log day by day or over an upgrade.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import log
from tidemark.plans.deltas import DeltaExport
from tidemark.plans.tables import USERS
from tidemark.schemas import TABLES
from tidemark.sources.tables import Tables
from tidemark.streaming import jobs, upgrade

DAY = dt.date(2026, 3, 1)


@pytest.fixture
def folder(spark, tmp_path):
    """Snapshots of users 1 and 2 and recharge 10 of user 1, at position 100."""
    points = [(t, d, 100, None) for t, d in (("user_info", "game_billing"), ("recharge_info", "game_billing"), ("t_provider", "supply_hub"))]
    for name, rows in {"user_base": [(1, "one", None, None, 0), (2, "two", None, None, 0)], "recharge_base": [(10, 1, 7, None, 1, None)],
                       "provider_base": [], "snapshot_points": points}.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def user(seq, number, name, op="u", day=0, **more):
    return seq, "user_info", {"op": op, "after": {"user_id": number, "username": name, **more}}, day


def recharge(seq, number, payer, op="c", day=0):
    return seq, "recharge_info", {"op": op, "after": {"id": number, "user_id": payer, "price": 5}}, day


def dated(spark, changes):
    """A log whose changes are committed the given number of days after the first."""
    days = spark.createDataFrame([(seq, day) for seq, _, _, day in changes], "seq long, days int").dropDuplicates()
    rows = log(spark, [c[:3] for c in changes]).drop("committed_at").join(days, "seq")
    start = int(dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc).timestamp())
    return rows.select("*", F.timestamp_seconds(F.lit(start) + F.col("days") * 86400).alias("committed_at")).drop("days")


def test_days_are_exported_once_and_make_up_the_current_table(spark, folder):
    changes = [user(101, 1, "uno"), user(102, 3, "three"), user(103, 3, None, "d"), user(110, 2, "two", day=1), user(111, 1, None, "d", day=1),
               user(105, 1, "outdated", day=2), user(120, 1, "back", day=2), user(121, 2, "dos", day=2)]
    tb = Tables(spark, folder).with_log(dated(spark, changes))
    export = DeltaExport(spark, f"{folder}/export")
    whole = DeltaExport(spark, f"{folder}/whole")
    days = [DAY + dt.timedelta(days=n) for n in range(3)]
    for n, day in enumerate([*days, days[2], days[0]]):  # the last two have been exported
        export.export(tb, USERS, day)
        if n == 1:
            before = {tuple(r) for r in export.latest().collect()}
            export.compact(day)
            assert {tuple(r) for r in export.latest().collect()} == before
    whole.export(tb, USERS, days[2])
    rows = export.deltas().select("delta_date", "row_key", "change", F.get_json_object("value", "$.username")).collect()
    # User 3 came and went within a day, user 2's first change changed nothing.
    assert sorted(map(tuple, rows), key=str) == sorted([
        (days[0], "1", "update", "uno"), (days[1], "1", "delete", None), (days[2], "1", "insert", "back"), (days[2], "2", "update", "dos")], key=str)
    assert {tuple(r) for r in export.deltas().collect()} == {tuple(r) for r in whole.deltas().collect()}
    assert export.spark.read.parquet(f"{folder}/export/days").count() == 4
    assert {(r.row_key, r.removed) for r in export.latest().collect()} == {("1", False), ("2", False)}


def test_an_upgraded_stream_takes_over_the_saved_users(spark, folder):
    first = [user(1, 1, "one", vip_level=3), user(2, 2, "two"), user(3, 2, None, "d"), recharge(4, 20, 1)]
    second = [recharge(5, 21, 1), recharge(6, 22, 2), user(7, 1, "one", vip_level="4"), recharge(8, 23, 1)]
    dated(spark, first).write.parquet(f"{folder}/first")
    dated(spark, second).write.parquet(f"{folder}/second")
    jobs.run_enrich_stream(spark, f"{folder}/first", f"{folder}/sink", f"{folder}/checkpoint")
    saved = upgrade.saved_users(spark, f"{folder}/checkpoint")
    assert {(r.key_text, r.last_seq, r.live) for r in saved.collect()} == {("1", 1, True), ("2", 3, False)}
    upgrade.run_enrich_upgraded(spark, f"{folder}/second", saved, f"{folder}/sink2", f"{folder}/checkpoint2", ["vip_level"], partitions=3)
    rows = jobs.read_enriched(spark, f"{folder}/sink2").select("id", "dim_hit", "username", "vip_level").collect()
    assert {tuple(r) for r in rows} == {(21, True, "one", None), (22, False, None, None), (23, True, "one", 4)}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
