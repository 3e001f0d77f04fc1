"""Approximate reports checked against exact answers on the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from medallion import runs
from tests.compare import normalized


def test_distinct_users_daily_within_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_records.parquet").where(
        F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
    exact = {r.day: (r.rows, r.users) for r in raw.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")).collect()}
    got = runs.approx_distinct_users_daily(spark, sf001).collect()
    assert {r.day for r in got} == set(exact)
    errors = []
    for r in got:
        rows, users = exact[r.day]
        assert r.rows == rows
        errors.append(abs(r.approx_users - users) / users)
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_quantiles_meet_rank_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_records.parquet")
    values = {}
    for r in raw.where(F.col("amount").isNotNull() & ~F.isnan("amount")).select(
            F.coalesce("category", F.lit("other")).alias("c"), "amount").collect():
        values.setdefault(r.c, []).append(r.amount)
    for r in runs.approx_amount_quantiles(spark, sf001).collect():
        vals = values[r.category]
        assert r.values_counted == len(vals)
        for q, v in (("p50", r.p50), ("p90", r.p90), ("p99", r.p99)):
            level = {"p50": 0.5, "p90": 0.9, "p99": 0.99}[q]
            assert sum(x <= v for x in vals) / len(vals) >= level - 0.01
            assert sum(x < v for x in vals) / len(vals) <= level + 0.01
            assert min(vals) <= v <= max(vals)


def test_heavy_hitters_reported_exactly(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_records.parquet").where(F.col("user_id").isNotNull())
    n = raw.count()
    counts = {r.user_id: r["count"] for r in raw.groupBy("user_id").count().collect()}
    got = {r.user_id: r for r in runs.approx_heavy_hitters(spark, sf001).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[u] >= 0.005 * n and abs(r.approx_rows - counts[u]) <= 0.001 * n for u, r in got.items())
    assert sorted(r.rank for r in got.values()) == list(range(1, len(got) + 1))


def test_stratified_sample_is_reproducible_and_sized(spark, sf001):
    first = runs.stratified_sample_records(spark, sf001)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        second = runs.stratified_sample_records(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert normalized(first.collect()) == normalized(second)
    raw = spark.read.parquet(f"{sf001}/raw_records.parquet")
    sizes = raw.groupBy(F.coalesce("category", F.lit("other")).alias("stratum")).count().collect()
    kept = {r.stratum: r["count"] for r in first.groupBy("stratum").count().collect()}
    for s in sizes:
        k = kept.get(s.stratum, 0)
        assert abs(k - 0.01 * s["count"]) <= 4 * math.sqrt(0.0099 * s["count"]) + 1


def test_heavy_hitters_match_reference_sql(spark, duck, sf001):
    from medallion.operators import approximate
    from tests.compare import assert_same_rows
    assert_same_rows(runs.approx_heavy_hitters(spark, sf001).collect(),
                     duck.sql(approximate.HEAVY_HITTERS_SQL).fetchall(), "heavy hitters")
