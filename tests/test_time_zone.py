"""Results do not depend on the session time zone: instants, UTC dates and epoch milliseconds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_root
from tidemark.plans import capture, enrichment, parsing, reports


def _canon(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DateType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted(map(tuple, df.select(cols).collect()), key=repr)


def test_zone_independent(spark):
    d = os.path.join(data_root(), "sf0.001")
    jobs = [parsing.normalize_timestamps, enrichment.json_records, reports.recharge_daily_by_pay_method,
            capture.change_counts_by_table]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [_canon(job(spark, d)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["Asia/Shanghai"] == results["America/Los_Angeles"]
