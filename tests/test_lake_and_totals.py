"""Whole-lake builds, backfills and totals kept current from changes."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from medallion import runs
from medallion.config import RunClock, utc
from medallion.operators import changes
from medallion.plans import lake, silver, totals
from tests.compare import assert_same_rows


def test_daily_totals_equal_full_merges(spark, duck, sf001):
    assert_same_rows(runs.gold_totals_refresh(spark, sf001).collect(), duck.sql(totals.DAILY_TOTALS_SQL).fetchall(), "totals")


def test_totals_take_every_change_once(spark, tmp_path):
    """Made-up records that move between categories, vanish, come back and arrive twice."""
    target = spark.createDataFrame(
        [(1, 7, "ok", "a", 1.5, None, None, datetime(2024, 1, 1)), (2, 7, "ok", "a", float("nan"), None, None, datetime(2024, 1, 5)),
         (3, None, "ok", None, 2.0, None, None, datetime(2024, 1, 1))],
        "id bigint, user_id bigint, status string, category string, amount double, description string, event_date date, "
        "updated_at timestamp_ntz")
    feed = spark.createDataFrame(
        [(1, 1, "u", datetime(2024, 1, 2), 1, 7, "ok", "b", 4.0, None, None), (2, 2, "U", datetime(2024, 1, 3), 2, 8, "ok", "b", 9.0, None, None),
         (3, 3, "D", datetime(2024, 1, 3), 3, None, None, None, None, None, None), (4, 1, "D", datetime(2024, 1, 6), 4, None, None, None, None, None, None),
         (5, 3, "I", datetime(2024, 1, 6), 5, 9, "ok", None, 1.0, None, None), (6, 4, "I", datetime(2024, 1, 6, 1), 6, 9, "ok", "b", None, None, None),
         (6, 4, "I", datetime(2024, 1, 6, 1), 6, 9, "ok", "b", None, None, None)],
        "change_id bigint, id bigint, op string, change_ts timestamp_ntz, seq bigint, user_id bigint, status string, "
        "category string, amount double, description string, date string")
    whole, path = [], str(tmp_path / "totals")
    for day in (2, 3, 6):
        merged = changes.merge_upsert(target, changes.latest_changes(feed.where(F.dayofmonth("change_ts") <= day)))
        rows = {}
        for r in merged.collect():
            rows.setdefault(r.category, []).append(r)
        whole += [(date(2024, 1, day), c, len(g), sum(r.amount for r in g if r.amount is not None and r.amount == r.amount),
                   len({r.user_id for r in g} - {None})) for c, g in rows.items()]
    for _ in range(2):
        totals.start_totals(target, path)
        for day in (2, 2, 6, 6):
            totals.refresh_totals(feed.where(F.dayofmonth("change_ts") <= day), path)
        assert_same_rows(totals.daily_totals(spark, path).collect(), whole, "daily")


def test_refused_table_and_its_gold_stay_as_they_were(spark, tmp_path):
    def tables(claims, other):
        make = lambda rows: lambda _: spark.createDataFrame(rows, "id bigint, note string")
        return [lake.LakeTable("totals", "gold", lambda t: t["claims"].agg(F.count(F.lit(1)).alias("n")), ["claims"]),
                lake.LakeTable("claims", "silver", make(claims), gated=True, score_column="score"),
                lake.LakeTable("other", "silver", make(other), gated=True),
                lake.LakeTable("sizes", "gold", lambda t: t["other"].agg(F.count(F.lit(1)).alias("n")), ["other"])]

    path = str(tmp_path / "lake")
    first = lake.build_lake(spark, tables([(1, "a"), (2, "b")], [(1, "a")]), path).collect()
    assert {r.table_name: (r.rows, r.status) for r in first} == {
        "totals": (1, "published"), "claims": (2, "published"), "other": (1, "published"), "sizes": (1, "published")}
    second = {r.table_name: r for r in lake.build_lake(spark, tables([(None, None)] * 3, [(1, "a"), (2, "c"), (3, "d")]), path).collect()}
    assert (second["claims"].status, second["claims"].rows, second["totals"].status) == ("refused", 0, "skipped")
    assert second["claims"].score < 0.85 and second["totals"].score is None
    assert sorted(map(tuple, spark.read.parquet(f"{path}/silver/claims").collect())) == [(1, "a", 1.0), (2, "b", 1.0)]
    assert spark.read.parquet(f"{path}/gold/totals").first().n == 2 and spark.read.parquet(f"{path}/gold/sizes").first().n == 3
    assert lake.build_lake(spark, tables([], [(1, "a")]), path).where("status = 'refused'").first().table_name == "claims"
    assert spark.read.json(f"{path}/_runs").count() == 12


def test_lake_holds_the_rows_of_its_reports(spark, sf0001):
    built = {r.table_name: r for r in runs.lake_build(spark, sf0001).collect()}
    for name, report in (("records", runs.bronze_to_silver), ("claims", runs.claims_silver), ("policies", runs.policies_conform),
                         ("donors", runs.donor_profiles_unify), ("record_summary", runs.gold_aggregate),
                         ("loss_ratio", runs.loss_ratio_by_product_region), ("donor_value", runs.donor_rfm)):
        assert built[name].rows == report(spark, sf0001).count() and built[name].status == "published"


def test_backfill_replaces_one_month(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_records.parquet")
    rows = runs.silver_backfill(spark, sf0001)
    may = F.trunc("timestamp", "month") == F.lit(date(2024, 5, 1))
    wanted = raw.where(may | (F.col("ingested_at") < F.lit("2024-06-01").cast("timestamp_ntz")))
    key = ["id", "timestamp", "ingested_at"]
    assert_same_rows(rows.select(*key).collect(), wanted.select(*key).collect(), "backfill")
    scores = {(r[0] == date(2024, 5, 1), r[1]) for r in rows.select("event_month", "data_quality_score").distinct().collect()}
    assert len(scores) == 2


def test_failed_or_empty_reload_changes_nothing(spark, tmp_path):
    options, path = silver.SilverOptions(clock=RunClock(utc(2024, 8, 1))), str(tmp_path / "silver")
    good = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, kind string")
    silver.reload_partitions(good, path, "part", F.col("kind"), options)
    bad = spark.createDataFrame([(None, "x"), (None, "x"), (None, "x")], "id bigint, kind string")
    with pytest.raises(silver.QualityGateError):
        silver.reload_partitions(bad, path, "part", F.col("kind"), options)
    silver.reload_partitions(good.limit(0), path, "part", F.col("kind"), options)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]
    assert spark.read.json(path + "_metadata").count() == 1
