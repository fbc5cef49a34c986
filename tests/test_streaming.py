"""Streaming jobs over small made-up change logs arriving as files, with a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

from tests.rows import log
from tidemark.operators.parse import parse_dim
from tidemark.streaming import jobs as J
from tidemark.streaming.runner import settings


def _arrive(spark, folder, index, changes):
    """Land one file of changes with a modification time after the earlier files."""
    staging = tempfile.mkdtemp(prefix="tidemark-stage-")
    log(spark, changes).coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    written = [f for f in os.listdir(staging + "/out") if f.endswith(".parquet")]
    target = os.path.join(folder, f"{index:03d}.parquet")
    shutil.copyfile(os.path.join(staging, "out", written[0]), target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))


def _fact(seq, uid):
    return (seq, "recharge_info", {"after": {"id": seq, "user_id": uid, "price": 1}, "op": "c"})


def test_enrich_stream_resumes_with_state(spark):
    work = tempfile.mkdtemp(prefix="tidemark-stream-test-")
    source, sink, checkpoint = f"{work}/source", f"{work}/sink", f"{work}/checkpoint"
    os.makedirs(source)
    first = [_fact(1, 7), (2, "user_info", {"after": {"user_id": 7, "username": "A"}, "op": "c"}), _fact(3, 7)]
    second = [(4, "user_info", {"after": {"user_id": 7, "username": "B"}, "op": "u"}), _fact(5, 7),
              (6, "user_info", {"before": {"user_id": 7}, "op": "d"}), _fact(7, 7), _fact(3, 7)]
    # A stale change (seq 2 again, with another name) must not revive the deleted user.
    third = [(2, "user_info", {"after": {"user_id": 7, "username": "stale"}, "op": "c"}), _fact(8, 7),
             (9, "user_info", {"after": {"user_id": 7, "username": "C"}, "op": "c"}), _fact(10, 7), _fact(11, 8)]
    _arrive(spark, source, 0, first)
    J.run_enrich_stream(spark, source, sink, checkpoint, max_files_per_trigger=1)
    _arrive(spark, source, 1, second)
    _arrive(spark, source, 2, third)
    J.run_enrich_stream(spark, source, sink, checkpoint, max_files_per_trigger=1)
    got = {r.seq: (r.dim_hit, r.username) for r in J.read_enriched(spark, sink).collect()}
    assert got == {1: (False, None), 3: (True, "A"), 5: (True, "B"), 7: (False, None), 8: (False, None),
                   10: (True, "C"), 11: (False, None)}


def test_dim_state_and_compaction_streams(spark):
    work = tempfile.mkdtemp(prefix="tidemark-stream-test-")
    source = f"{work}/source"
    os.makedirs(source)
    _arrive(spark, source, 0, [(1, "user_info", {"after": {"user_id": 1, "username": "a"}}),
                               (2, "t_provider", {"after": {"id": 5, "name": "p"}, "op": "c"})])
    _arrive(spark, source, 1, [(3, "user_info", {"before": {"user_id": 1}, "op": "d"}),
                               (4, "user_info", {"after": {"user_id": 2, "username": "b"}}),
                               (1, "user_info", {"after": {"user_id": 1, "username": "late"}}),
                               (5, "t_provider", {"after": {"id": 5, "name": "q"}, "op": "u"}),
                               (6, "t_provider", {"after": {"id": 6, "name": "r"}, "op": "c"}),
                               (7, "t_provider", {"before": {"id": 6}, "op": "d"})])
    J.run_dim_state_stream(spark, source, f"{work}/users", f"{work}/ck-users", max_files_per_trigger=1)
    J.run_upsert_compact_stream(spark, source, f"{work}/providers", f"{work}/ck-providers", max_files_per_trigger=1)
    users = {r.key_text: (r.username, r.last_seq) for r in J.read_dim_state(spark, f"{work}/users").collect()}
    assert users == {"2": ("b", 4)}
    providers = {r.id: (r.name, r.last_seq) for r in J.read_compacted(spark, f"{work}/providers").collect()}
    assert providers == {5: ("q", 5)}


def test_unordered_sources_in_one_batch_equal_latest_lookup(spark):
    from tidemark.operators import enrich as E
    from tidemark.operators import parse as P
    from tidemark.schemas import RECHARGE_INFO, USER_INFO
    from tidemark.sources.select import only_table

    work = tempfile.mkdtemp(prefix="tidemark-stream-test-")
    users = [(2, "user_info", {"after": {"user_id": 7, "username": "A"}}),
             (4, "user_info", {"after": {"user_id": 7, "username": "B"}}),
             (6, "user_info", {"before": {"user_id": 8}, "op": "d"}),
             (9, "user_info", {"after": {"user_id": 9, "username": "Z"}})]
    facts = [_fact(1, 7), _fact(3, 7), _fact(5, 8), _fact(7, 9), _fact(8, 10), _fact(8, 10)]
    os.makedirs(f"{work}/users")
    os.makedirs(f"{work}/recharges")
    _arrive(spark, f"{work}/users", 0, users)
    _arrive(spark, f"{work}/recharges", 0, facts)
    J.run_enrich_unordered(spark, f"{work}/users", f"{work}/recharges", f"{work}/sink", f"{work}/ck")
    got = sorted(J.read_enriched(spark, f"{work}/sink").collect())
    changes = log(spark, users + facts)
    latest = E.enrich_latest(P.fact_key_filter(P.parse_fact(only_table(changes, RECHARGE_INFO))),
                             P.parse_dim(only_table(changes, USER_INFO)))
    assert got == sorted(latest.collect())
    assert len(got) == 5


def test_enrichment_calls_no_function_for_each_user(spark, tmp_path):
    log(spark, [_fact(1, 7)]).write.parquet(f"{tmp_path}/source")
    query = J.run_enrich_stream(spark, f"{tmp_path}/source", f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
    assert [p.stateOperators for p in query.recentProgress if p.numInputRows] == [[]]


def test_state_partitions_follow_the_cores(spark, tmp_path):
    log(spark, [(1, "t_provider", {"after": {"id": 5, "name": "p"}, "op": "c"})]).write.parquet(f"{tmp_path}/source")
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        query = J.run_provider_mirror_stream(spark, f"{tmp_path}/source", f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 2 * spark.sparkContext.defaultParallelism


def test_all_micro_batches_share_one_parsing_plan(spark, tmp_path, monkeypatch):
    for position in (1, 2):
        log(spark, [_fact(position, 7)]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
    planned = []
    monkeypatch.setattr("tidemark.operators.parse.parse_dim", lambda *args, **named: planned.append(args) or parse_dim(*args, **named))
    query = J.run_enrich_stream(spark, f"{tmp_path}/source", f"{tmp_path}/sink", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
    assert len([p for p in query.recentProgress if p.numInputRows]) == 2
    assert len(planned) == 1
