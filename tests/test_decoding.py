"""Decoding change records: reject reasons, row images, op codes and the lenient field readers."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.rows import log
from tidemark.functions.envelope import decode, rejects
from tidemark.operators import parse as P
from tidemark.streaming.runner import settings


def _by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_reject_reasons(spark):
    # Made-up records for the test, several deliberately corrupted (truncated, invalid, not objects).
    values = [None, "", "  \n", "null", "{bad", '{"before":null,"after":{"id":1}', "[1]", "42", '"text"',
              '{"a":1,"a":2}', '{\n  "after": {"id": 1}\n}']
    got = _by_seq(decode(log(spark, [(i, "recharge_info", v) for i, v in enumerate(values)])), "reason")
    assert [got[i][0] for i in range(len(values))] == [
        "null_value", "empty", "empty", "json_null", "unparseable", "unparseable", "not_object", "not_object",
        "not_object", None, None]


def test_repeated_field_keeps_last(spark):
    df = P.parse_fact(log(spark, [(1, "recharge_info", '{"after":{"user_id":1,"user_id":2}}')]))
    assert df.first()["user_id"] == 2


def test_row_image_and_op(spark):
    changes = [
        (1, "user_info", {"before": {"user_id": 1}, "after": {"user_id": 2}, "op": "u"}),
        (2, "user_info", {"before": {"user_id": 3}, "after": None, "op": "d"}),
        (3, "user_info", {"user_id": 4}),
        (4, "user_info", {"schema": {}, "payload": {"after": {"user_id": 5}}}),
        (5, "user_info", {"after": {"user_id": 6}, "op": "D"}),
        (6, "user_info", {"after": {"user_id": 7}, "op": None}),
        (7, "user_info", {"after": {"user_id": 8}, "op": 5}),
    ]
    got = _by_seq(decode(log(spark, changes)), "image_source", "op", "is_delete")
    assert got == {1: ("after", "u", False), 2: ("before", "d", True), 3: ("record", "c", False),
                   4: ("record", "c", False), 5: ("after", "D", False), 6: ("after", "c", False),
                   7: ("after", "5", False)}


# JSON value -> (price, status, text, time in epoch ms)
FIELD_CASES = [
    (None, (None, 0, None, None)),
    (12, (12, 12, "12", 12)),
    (12.9, (12, 12, "12.9", 12)),
    (-12.9, (-12, -12, "-12.9", -12)),
    ("12", (12, 12, "12", None)),
    (" 12.5 ", (12, 12, " 12.5 ", None)),
    (True, (1, 1, "true", None)),
    (False, (0, 0, "false", None)),
    ({"a": 1}, (0, 0, "", None)),
    ([1], (0, 0, "", None)),
    (4294967297, (1, 1, "4294967297", 4294967297)),
    (99999999999999999999999, (0, 0, "99999999999999999999999", None)),
    ("abc", (0, 0, "abc", None)),
    ("2026-01-12 23:18:06", (0, 0, "2026-01-12 23:18:06", 1768259886000)),
    ("2026-01-12T23:18:06Z", (0, 0, "2026-01-12T23:18:06Z", None)),
    ("2026-02-30 10:00:00", (0, 0, "2026-02-30 10:00:00", None)),
    ("2026-01-12 24:00:00", (0, 0, "2026-01-12 24:00:00", None)),
]


@pytest.mark.parametrize("value,expected", FIELD_CASES)
def test_lenient_fields(spark, value, expected):
    price, status, text, millis = expected
    fact = {"after": {"user_id": 1, "price": value, "remark": value, "action_time": value}}
    user = {"after": {"user_id": 1, "status": value}}
    if value is None:
        fact = {"after": {"user_id": 1}}
        user = {"after": {"user_id": 1}}
    f = P.parse_fact(log(spark, [(1, "recharge_info", fact)])).first()
    d = P.parse_dim(log(spark, [(1, "user_info", user)])).first()
    assert f["price"] == price
    assert d["status"] == status
    assert f["remark"] == text
    want = None if millis is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)
    assert f["action_time"] == want


def test_json_null_field_is_missing(spark):
    f = P.parse_fact(log(spark, [(1, "recharge_info", {"after": {"user_id": 1, "price": None, "remark": None}})]))
    assert (f.first()["price"], f.first()["remark"]) == (None, None)


# user_id as written -> dimension key text (None: change dropped), fact user id
KEY_CASES = [
    (7, "7", 7), ("007", "007", 7), ("00100234", "00100234", 100234), (7.0, None, 7), ("abc", None, 0),
    (" 7", None, 7), (True, None, 1), (-3, "-3", -3), ("+5", "+5", 5), (9223372036854775808, None, 0),
]


@pytest.mark.parametrize("value,key_text,fact_user", KEY_CASES)
def test_keys(spark, value, key_text, fact_user):
    dims = P.parse_dim(log(spark, [(1, "user_info", {"after": {"user_id": value}})])).collect()
    assert [r["key_text"] for r in dims] == ([key_text] if key_text else [])
    fact = P.parse_fact(log(spark, [(1, "recharge_info", {"after": {"user_id": value}})])).first()
    assert fact["user_id"] == fact_user


def test_missing_or_null_key_drops(spark):
    changes = [(1, "user_info", {"after": {"user_id": None}}), (2, "user_info", {}),
               (3, "user_info", {"payload": {"after": {"user_id": 7}}})]
    assert P.parse_dim(log(spark, changes)).count() == 0
    facts = [(1, "recharge_info", {"after": {"user_id": None}}), (2, "recharge_info", {})]
    assert P.fact_key_filter(P.parse_fact(log(spark, facts))).count() == 0


def test_dimension_changes(spark):
    changes = [
        (1, "user_info", {"after": {"user_id": 7}, "op": "c"}),
        (2, "user_info", {"before": {"user_id": 7}, "after": None, "op": "d"}),
        (3, "user_info", {"user_id": 7, "op": "d", "username": "x"}),
        (4, "user_info", {"before": {"user_id": 7}, "op": "D"}),
        (5, "user_info", {"after": {"user_id": 7, "username": "__DELETED__", "vip_level": 3}}),
    ]
    got = _by_seq(P.parse_dim(log(spark, changes)), "is_deleted", "username", "status")
    assert got == {1: (False, None, 0), 2: (True, None, None), 3: (True, None, None), 4: (False, None, 0),
                   5: (False, "__DELETED__", 0)}


def test_provider_changelog(spark):
    changes = [
        (1, "t_provider", {"before": None, "after": {"id": 1, "name": "a" * 40, "description": None}, "op": "c"}),
        (2, "t_provider", {"before": {"id": 1, "name": "b"}, "after": None, "op": "d"}),
        (3, "t_provider", {"id": 9, "name": "bare"}),
        (4, "t_provider", {"after": {"id": 4294967296, "name": 5}, "op": "u"}),
        (5, "t_provider", None),
    ]
    got = _by_seq(P.changelog_table(log(spark, changes)), "op", "id", "name")
    assert got == {1: ("c", 1, "a" * 40), 2: ("d", 1, "b"), 4: ("u", None, "5")}


def test_rejects_are_found_without_reading_other_fields(spark):
    # Values made up for the test: unusable ones of every kind, with usable ones between them.
    values = [None, "", " \n", "{bad", '{"a":1} tail', '{"a":1},2', "null", "5", '"text"', "[1]", "{}", '{"op":"c"}', '{"after":{"id":1}}', ' {"op":5} ']
    changes = log(spark, [(i, "recharge_info", v) for i, v in enumerate(values)])
    found = rejects(changes)
    want = decode(changes).where("rejected")
    assert {(r.seq, r.reason) for r in found.collect()} == {(r.seq, r.reason) for r in want.collect()} == set(enumerate(
        ["null_value", "empty", "empty", "unparseable", "unparseable", "unparseable", "json_null", "not_object", "not_object", "not_object"]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "after" not in plan and "$[0].op" not in plan


def test_parsed_rows_leave_whole_records_out(spark):
    changes = log(spark, [(1, "recharge_info", {"op": "c", "after": {"id": 1, "user_id": 2}})])
    assert "_doc" in decode(changes).columns
    for parse in (P.parse_fact, P.parse_dim):
        assert "_doc" not in parse(changes)._jdf.queryExecution().analyzed().toString()


def test_each_number_and_text_is_read_from_its_variant_once(spark):
    changes = log(spark, [(1, "recharge_info", {"after": {"id": 1, "user_id": 2}})])
    for parse, longs, texts in ((P.parse_fact, ("price", "pay_method", "action_time"), ("remark",)),
                                (P.parse_dim, ("status", "login_time"), ("username", "phone_num"))):
        with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
            plan = parse(changes)._jdf.queryExecution().optimizedPlan().toString()
        for names, kind in ((longs, "LongType"), (texts, "StringType")):
            for name in names:
                assert len(re.findall(rf"try_variant_get\(_v_{name}#\d+, \$, {kind}", plan)) == 1, name
