"""Key ranges of snapshots, the shrunken log and copies of declared tables.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import log
from tidemark.plans import retention
from tidemark.plans.capture import land, landed_changes
from tidemark.plans.sync import Declared, declared_changes
from tidemark.schemas import USER_INFO
from tidemark.sources.snapshot import key_ranges, range_predicates


def test_ranges_of_uneven_keys_hold_about_equal_rows(spark):
    keys = spark.range(4000).selectExpr("CASE WHEN id < 3900 THEN id ELSE id * id * id END AS id")  # most keys lie close together
    rows = key_ranges(keys, "id", 16).orderBy("range_no").collect()
    assert len(rows) == 16 and sum(r.row_count for r in rows) == 4000 and max(r.row_count for r in rows) <= 1.25 * 4000 / 16 + 1
    assert rows[0].lower_key is rows[-1].upper_key is None and all(a.upper_key == b.lower_key for a, b in zip(rows, rows[1:]))
    conditions = range_predicates("id", [r.upper_key for r in rows[:-1]])
    assert [keys.where(c).count() for c in conditions[::5]] == [r.row_count for r in rows[::5]]
    assert [tuple(r) for r in key_ranges(keys.limit(0), "id", 16).collect()] == [(1, None, None, 0)]


def test_only_folders_of_the_table_and_dates_are_read(spark, tmp_path):
    changes = log(spark, [(1, "user_info", {"user_id": 1}), (2, "recharge_info", {"id": 1}), (3, "t_provider", {"id": 1})])
    land(landed_changes(changes), f"{tmp_path}/changes", f"{tmp_path}/rejects")
    day = F.lit(dt.date(2026, 3, 1))
    read = retention.landed_log(spark, f"{tmp_path}/changes", USER_INFO, F.col("commit_date") >= day)
    assert [r.seq for r in read.collect()] == [1] and len(read.inputFiles()) >= 1
    plan = read._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert all(name in filters for name in ("source_db", "source_table", "commit_date"))
    assert retention.landed_log(spark, f"{tmp_path}/changes", dates=F.col("commit_date") < day).isEmpty()


def test_a_second_table_needs_only_a_declaration(spark):
    stock = Declared("game_billing", "stock", {"sku": "int", "name": "text", "left": "int", "seen": "datetime"})
    changes = [(1, "stock", {"after": {"sku": "7", "name": 1.5, "left": "3.9", "seen": 1000}}), (2, "stock", {"before": {"sku": 8}, "op": "d"}),
               (3, "stock", {"after": {"sku": 2**31, "name": "too large a key"}}), (4, "stock", {"sku": 9}), (5, "user_info", {"after": {"sku": 9}})]
    found = [tuple(r) for r in declared_changes(log(spark, changes), stock).select("seq", "row_key", "row", "removed").orderBy("seq").collect()]
    assert found[0] == (1, 7, '{"sku":7,"name":"1.5","left":3,"seen":1000}', False)
    assert [(f[0], f[1], f[3]) for f in found[1:]] == [(2, 8, True), (3, None, False)]
