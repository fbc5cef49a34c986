"""Plan shape: one keyed shuffle for the as-of join, no Python in batch jobs, one parse per record."""

from __future__ import annotations

import os
import re

from tests.conftest import data_root
from tidemark.plans import capture, enrichment, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_asof_join_has_one_keyed_exchange(spark):
    plan = _plan(enrichment.enrich_asof(spark, os.path.join(data_root(), "sf0.001")))
    keyed = re.findall(r"Exchange hashpartitioning\(key_text#\d+, _piece#\d+", plan)
    assert len(keyed) == 1
    assert "Join" not in plan


def test_batch_jobs_run_no_python(spark):
    d = os.path.join(data_root(), "sf0.001")
    for job in (enrichment.backfill_records, enrichment.enrich_latest, tables.user_dim_merge,
                capture.change_counts_by_table):
        plan = _plan(job(spark, d))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_each_scan_parses_once(spark):
    plan = _plan(enrichment.enrich_asof(spark, os.path.join(data_root(), "sf0.001")))
    scans = plan.count("FileScan parquet")
    assert plan.count("parseJson") == scans == 2
