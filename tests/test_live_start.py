"""A stream that starts with the snapshots.  All rows are made up for the test."""

from __future__ import annotations

from tests.rows import log
from tidemark.schemas import TABLES
from tidemark.sources.tables import Tables
from tidemark.streaming import jobs


def recharge(seq, number, user):
    return seq, "recharge_info", {"op": "c", "after": {"id": number, "user_id": user, "price": 5}}


def test_first_recharges_find_users_known_only_from_the_snapshot(spark, tmp_path):
    tables = {"user_base": [(1, "one", None, None, 0), (2, "__DELETED__", None, None, 0), (3, "three", None, None, None)],
              "recharge_base": [(10, 1, 7, None, 1, None), (11, 2, 7, None, 1, None), (12, 9, 7, None, 1, None)],
              "snapshot_points": [(t, d, 100, None) for t, d in (("user_info", "game_billing"), ("recharge_info", "game_billing"), ("t_provider", "supply_hub"))]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    source, sink = f"{tmp_path}/log", f"{tmp_path}/sink"

    def run(changes):
        log(spark, changes).coalesce(1).write.mode("append").parquet(source)
        jobs.run_recharge_enrichment_live(Tables(spark, str(tmp_path)), source, sink, f"{tmp_path}/rejects", f"{tmp_path}/checkpoint")

    run([recharge(90, 10, 1), recharge(101, 20, 1), recharge(102, 21, 2), (103, "user_info", {"op": "d", "before": {"user_id": 1}}), (104, "user_info", "{bad")])
    run([recharge(105, 22, 1), recharge(106, 23, 3), (106, "user_info", {"op": "u", "after": {"user_id": 3, "username": "new"}})])
    found = {(r.seq, r.id, r.op): r.dim_hit for r in jobs.read_live_records(spark, sink).collect()}
    assert found == {(100, 10, "r"): True, (100, 11, "r"): False, (100, 12, "r"): False, (101, 20, "c"): True, (102, 21, "c"): False,
                     (105, 22, "c"): False, (106, 23, "c"): True}
    assert spark.read.parquet(f"{sink}/batch=-1").count() == 3  # the restart left the snapshots alone
    assert spark.read.parquet(f"{tmp_path}/checkpoint/records/users/merges").where("run = 'start'").count() == 1
    assert '"username":"new"' in jobs.read_live_records(spark, sink).where("seq = 106").first().value
