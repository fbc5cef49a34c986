"""Edges of the record and time readers; all records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import log
from tidemark.functions import coerce as C
from tidemark.functions.envelope import decode
from tidemark.operators.parse import changelog_table, parse_dim


def _reasons(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    return [r.reason for r in decode(rows).orderBy("seq").collect()]


def test_text_after_a_complete_record_makes_it_unparseable(spark):
    values = ['{"a":1}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[2', "null", "42", "", None, " {\n\"a\" : 1 }\n"]
    assert _reasons(spark, values) == [None, "unparseable", "unparseable", "unparseable", "unparseable", "json_null", "not_object",
                                       "empty", "null_value", None]


@pytest.mark.parametrize(("text", "expected"), [
    ('"2026-01-02 10:00:59"', "2026-01-02T10:00:59"), ('"2026-01-02 10:00:60"', None), ('"0000-01-02 10:00:00"', None),
    ('"2026-01-02 10:00:00\\n"', None), ("253402300800000", "+10000-01-01"), ('"2025-03-09 02:30:00"', "2025-03-09T02:30:00"),
])
def test_times(spark, text, expected):
    value = F.try_parse_json(F.lit(text))
    row = spark.range(1).select(C.epoch_millis(C.lenient_timestamp(value, C.variant_type(value))).alias("ms")).first()
    if expected == "+10000-01-01":
        assert row.ms == 253402300800000
    else:
        assert row.ms == (expected and int(dt.datetime.fromisoformat(expected + "+00:00").timestamp() * 1000))


@pytest.mark.parametrize(("text", "expected"), [('"7.99999999999"', 7), ('"-7.99999999999"', -7), ('" 12 "', 12), ('"1e2"', 100), ('"x"', 0)])
def test_fractions_are_cut(spark, text, expected):
    assert spark.range(1).select(C.lenient_long(F.try_parse_json(F.lit(text))).alias("n")).first().n == expected


def test_a_key_with_a_line_break_is_no_key(spark):
    value = F.try_parse_json(F.lit('"7\\n"'))
    assert spark.range(1).select(C.strict_key_text(value, C.variant_type(value)).alias("k")).first().k is None


def test_wall_clock_in_a_skipped_hour(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        wall = F.lit("2025-03-09 02:30:00.25").cast("timestamp_ntz")
        ms = spark.range(1).select(F.unix_millis(C.ntz_as_utc(wall)).alias("ms")).first().ms
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ms == int(dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.timezone.utc).timestamp() * 1000) + 250


@pytest.mark.parametrize(("text", "expected"), [
    ("4294967297", 1), ("2147483648", -2147483648), ("12345678901234567890", 0), ('"4294967297"', 0), ('" +12 "', 12), ("4294967297.5", 2147483647),
    ("-99999999999.5", -2147483648), ('"99999999999.5"', 2147483647), ("7.9", 7), ('"-7.9"', -7), ("1e20", 2147483647), ("true", 1), ("false", 0),
    ('"true"', 0), ("{}", 0), ("[1]", 0), ('"NaN"', 0), ("null", None)])
def test_integers_beyond_32_bits(spark, text, expected):
    assert spark.range(1).select(C.lenient_int(F.try_parse_json(F.lit(text))).alias("n")).first().n == expected


def test_numbers_in_text_fields_keep_their_writing(spark):
    fifty = "12345678901234567890" * 2 + "1234567890"
    changes = [(1, "user_info", f'{{"after":{{"user_id":1,"username":100234.0,"phone_num":{fifty}}}}}'),
               (2, "user_info", '{"before":{"user_id":2,"username":7.0},"after":null,"op":5.0}'),
               (3, "user_info", '{"user_id":3,"username":"8.0","phone_num":true}')]
    rows = parse_dim(log(spark, changes), keep=["op"]).orderBy("seq").collect()
    assert [(r.username, r.phone_num, r.op) for r in rows] == [("100234.0", fifty, "c"), ("7.0", None, "5.0"), ("8.0", "true", "c")]
    provider = changelog_table(log(spark, [(4, "t_provider", '{"before":{"id":1,"name":"old"},"after":{"id":1,"name":3.0}}')])).first()
    assert provider.name == "3.0"
