"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark.plans import reports, tables
from tidemark.sources.select import change_dedup
from tidemark.sources.tables import Tables
from tidemark.plans import inputs as I
from tidemark.functions.time import utc_date


def _folder(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_distinct_payers_within_five_percent(spark):
    d = _folder()
    exact = change_dedup(I.facts(Tables(spark, d))).where(F.col("action_time").isNotNull()) \
        .groupBy(utc_date(F.col("action_time")).alias("action_date")) \
        .agg(F.count(F.lit(1)).alias("facts"), F.countDistinct("user_id").alias("exact"))
    got = reports.approx_distinct_payers_daily(spark, d).join(exact, ["action_date", "facts"], "full").collect()
    assert got and all(r["payers"] is not None and r["exact"] is not None for r in got)
    assert all(abs(r["payers"] - r["exact"]) <= 0.05 * r["exact"] for r in got)


def test_price_quantiles_rank_bound(spark):
    d = _folder()
    live = tables.recharge_table_merge(spark, d).where(F.col("price").isNotNull())
    prices = {}
    for r in live.select("pay_method", "price").collect():
        prices.setdefault(r["pay_method"], []).append(r["price"])
    for r in reports.approx_price_quantiles(spark, d).collect():
        values = sorted(prices[r["pay_method"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_hot_keys_bounds(spark):
    d = _folder()
    population = reports.user_key_population(Tables(spark, d))
    n = population.count()
    exact = {r["user_id"]: r["c"] for r in population.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["user_id"]: r["est_changes"] for r in reports.approx_hot_keys(spark, d).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and abs(est - exact[u]) <= 0.001 * n for u, est in got.items())
