"""As-of and latest enrichment, user state rules, published records and the hot-key split."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.rows import log
from tidemark.operators import enrich as E
from tidemark.operators import parse as P
from tidemark.operators import records as R
from tidemark.operators import state as S
from tidemark.operators.skew import HotKey
from tidemark.schemas import RECHARGE_INFO, USER_INFO
from tidemark.sources.select import only_table


def _fact(uid):
    return {"after": {"id": uid * 100, "user_id": uid, "price": 10}, "op": "c"}


# One user's history, made up for the test: facts at odd positions, user changes in between.
HISTORY = [
    (1, "recharge_info", _fact(7)),
    (2, "user_info", {"after": {"user_id": 7, "username": "A", "phone_num": "555"}, "op": "c"}),
    (3, "recharge_info", _fact(7)),
    (4, "user_info", {"after": {"user_id": 7, "username": "B"}, "op": "u"}),
    (5, "recharge_info", _fact(7)),
    (6, "user_info", {"before": {"user_id": 7}, "op": "d"}),
    (7, "recharge_info", _fact(7)),
    (8, "user_info", {"after": {"user_id": 7, "username": "C"}, "op": "c"}),
    (9, "recharge_info", _fact(7)),
]


def _parts(spark, changes):
    changes_df = log(spark, changes)
    facts = P.fact_key_filter(P.parse_fact(only_table(changes_df, RECHARGE_INFO)))
    return facts, P.parse_dim(only_table(changes_df, USER_INFO))


def _names(df):
    return {r["seq"]: (r["dim_hit"], r["username"], r["phone_num"]) for r in df.collect()}


def test_asof_follows_history(spark):
    facts, dims = _parts(spark, HISTORY)
    got = _names(E.enrich_asof(facts, dims))
    assert got == {1: (False, None, None), 3: (True, "A", "555"), 5: (True, "B", None),
                   7: (False, None, None), 9: (True, "C", None)}


def test_latest_uses_final_row(spark):
    facts, dims = _parts(spark, HISTORY)
    assert {v[1] for v in _names(E.enrich_latest(facts, dims)).values()} == {"C"}


def test_repeated_deliveries_count_once(spark):
    facts, dims = _parts(spark, HISTORY + [HISTORY[2], HISTORY[3], HISTORY[2]])
    got = E.enrich_asof(facts, dims)
    assert got.count() == 5
    assert _names(got)[5] == (True, "B", None)


def test_hot_key_split_matches_whole_key(spark):
    changes = []
    seq = 0
    for round_ in range(40):
        for uid in (7, 8):
            seq += 1
            if round_ % 7 == 3:
                changes.append((seq, "user_info", {"before": {"user_id": uid}, "op": "d"}))
            else:
                changes.append((seq, "user_info", {"after": {"user_id": uid, "username": f"u{uid}-{round_}"}}))
            seq += 1
            changes.append((seq, "recharge_info", _fact(uid)))
    facts, dims = _parts(spark, changes)
    whole = _names(E.enrich_asof(facts, dims))
    split = _names(E.enrich_asof(facts, dims, hot=[HotKey("7", 1, seq, 5), HotKey("8", 10, seq - 10, 3)]))
    assert split == whole
    assert len(whole) == 80


def test_delete_marker_deletes_unless_disabled(spark):
    changes = [(1, "user_info", {"after": {"user_id": 7, "username": "__DELETED__"}}),
               (2, "recharge_info", _fact(7))]
    facts, dims = _parts(spark, changes)
    assert _names(E.enrich_asof(facts, dims))[2][0] is False
    assert _names(E.enrich_asof(facts, dims, delete_marker=None))[2] == (True, "__DELETED__", None)


def test_key_text_is_exact(spark):
    changes = [(1, "user_info", {"after": {"user_id": "007", "username": "x"}}), (2, "recharge_info", _fact(7))]
    facts, dims = _parts(spark, changes)
    assert _names(E.enrich_asof(facts, dims))[2][0] is False


def test_dim_state_rules(spark):
    changes = [
        (1, "user_info", {"after": {"user_id": 1, "username": "a", "phone_num": "p"}}),
        (2, "user_info", {"after": {"user_id": 1, "username": "b"}}),
        (3, "user_info", {"before": {"user_id": 2}, "op": "d"}),
        (4, "user_info", {"after": {"user_id": 3, "username": "c"}}),
        (5, "user_info", {"before": {"user_id": 3}, "op": "d"}),
        (6, "user_info", {"after": {"user_id": 3, "username": "back"}}),
        (7, "user_info", {"after": {"user_id": 4, "username": "__DELETED__"}}),
    ]
    got = {r["key_text"]: (r["username"], r["phone_num"], r["last_seq"])
           for r in S.dim_state(P.parse_dim(log(spark, changes))).collect()}
    assert got == {"1": ("b", None, 2), "3": ("back", None, 6)}


def test_seed_record_hit_and_miss(spark):
    # Made-up stand-in user row for the seed golden record.
    user = {"after": {"user_id": 1, "username": "user-1", "phone_num": "555-0101", "login_time": 1782764148000,
                      "status": 1}, "op": "r"}
    fact = {"after": {"id": 1, "user_id": 1, "price": 380, "action_time": 1768259886000, "pay_method": 2,
                      "remark": "点卡"}, "op": "r"}
    facts, dims = _parts(spark, [(0, "user_info", user), (1, "recharge_info", fact)])
    hit = R.json_records(E.enrich_asof(facts, dims)).first()["value"]
    assert hit == ('{"userInfo":{"userId":1,"username":"user-1","phoneNum":"555-0101","loginTime":1782764148000,'
                   '"status":1},"price":380,"actionTime":1768259886000,"payMethod":2,"remark":"点卡"}')
    miss = R.json_records(E.enrich_asof(facts, dims.where("false"))).first()["value"]
    assert miss == ('{"userInfo":{"userId":1,"username":null,"phoneNum":null,"loginTime":null,"status":null},'
                    '"price":380,"actionTime":1768259886000,"payMethod":2,"remark":"点卡"}')


def test_records_read_back(spark):
    facts, dims = _parts(spark, HISTORY)
    enriched = E.enrich_asof(facts, dims)
    back = R.read_enriched_records(R.json_records(enriched))
    cols = ["seq", "username", "phone_num", "login_time", "status", "price", "action_time", "pay_method", "remark"]
    assert sorted(back.select(cols).collect()) == sorted(enriched.select(cols).collect())


def test_upsert_records_and_compaction(spark):
    changes = [
        (1, "t_provider", {"after": {"id": 1, "name": "a"}, "op": "c"}),
        (2, "t_provider", {"after": {"id": 2, "name": "b"}, "op": "c"}),
        (3, "t_provider", {"before": {"id": 1}, "after": {"id": 1, "name": "a2"}, "op": "u"}),
        (4, "t_provider", {"before": {"id": 2, "name": "b"}, "op": "d"}),
    ]
    rows = P.changelog_table(log(spark, changes))
    records = R.upsert_records(rows, ["id"], ["id", "name", "description"], F.col("op") == "d")
    got = {r["seq"]: (json.loads(r["key"]), r["value"] and json.loads(r["value"])) for r in records.collect()}
    assert got[4] == ({"id": 2}, None)
    assert got[3][1] == {"id": 1, "name": "a2", "description": None}
    once = R.upsert_compact(records, "id bigint, name string, description string")
    assert [(r["id"], r["name"], r["last_seq"]) for r in once.collect()] == [(1, "a2", 3)]
    again = R.upsert_records(once.withColumnRenamed("last_seq", "seq").withColumn("op", F.lit("c")), ["id"],
                             ["id", "name", "description"], F.lit(False))
    twice = R.upsert_compact(again, "id bigint, name string, description string")
    assert sorted(twice.collect()) == sorted(once.collect())


def test_detected_hot_key_split_matches_whole_key(spark):
    from tidemark.operators.skew import SkewPolicy

    # Made-up log: user 1 takes most rows (a service account), users 2-6 a few each.
    changes, seq = [], 0
    for i in range(150):
        uid = 1 if i % 5 else 2 + (i // 5) % 5
        seq += 1
        changes.append((seq, "user_info", {"after": {"user_id": uid, "username": f"n{i}"}} if i % 11
                        else {"before": {"user_id": uid}, "op": "d"}))
        seq += 1
        changes.append((seq, "recharge_info", _fact(uid)))
    facts, dims = _parts(spark, changes)
    policy = SkewPolicy(sample_fraction=0.5, min_rows=60, rows_per_piece=40)
    hot = E.hot_user_keys(facts.sample(0.5, seed=3), dims.sample(0.5, seed=3), policy)
    assert [h.key for h in hot] == ["1"] and 2 <= hot[0].pieces <= 8
    assert _names(E.enrich_asof(facts, dims, hot=hot)) == _names(E.enrich_asof(facts, dims))
