"""Gold aggregates and change-data operators against reference SQL and edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medallion import runs
from medallion.operators import changes, gold
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name,sql", [
    ("gold_aggregate", gold.RECORDS_ROLLUP_SQL),
    ("gold_star_schema", gold.STAR_SCHEMA_SQL),
    ("gold_features", gold.ENTITY_FEATURES_SQL),
    ("user_activity_daily", gold.ACTIVITY_DAILY_SQL),
    ("top_users_by_amount", gold.TOP_USERS_SQL),
    ("snapshot_diff", changes.SNAPSHOT_DIFF_SQL),
    ("cdc_net_changes", changes.NET_CHANGES_SQL),
    ("record_merge_upsert", changes.MERGE_UPSERT_SQL),
    ("latest_record_state", changes.LATEST_RECORD_STATE_SQL),
])
def test_matches_reference_sql(spark, duck, sf001, name, sql):
    actual = getattr(runs, name)(spark, sf001).collect()
    assert_same_rows(actual, duck.sql(sql).fetchall(), name)


def test_diff_applied_to_old_gives_new(spark, sf001):
    snaps = spark.read.parquet(f"{sf001}/record_snapshots.parquet")
    old = snaps.where(F.col("snapshot_date") == "2024-05-31").drop("snapshot_date")
    new = snaps.where(F.col("snapshot_date") == "2024-06-30").drop("snapshot_date")
    diff = changes.snapshot_diff(old, new, "id", [c for c in new.columns if c != "id"])
    kept = old.join(diff.where(F.col("change").isin("unchanged")), "id", "left_semi")
    rebuilt = kept.unionByName(new.join(diff.where(F.col("change").isin("inserted", "updated")), "id", "left_semi"))
    assert sorted(rebuilt.collect()) == sorted(new.collect())


def test_merge_ignores_older_changes_and_applies_deletes(spark):
    target = spark.createDataFrame(
        [(1, 10, "ok", "a", 1.0, "x", None, "2024-06-01 00:00:00"),
         (2, 20, "ok", "b", 2.0, "y", None, "2024-06-01 00:00:00")],
        "id long, user_id long, status string, category string, amount double, description string, "
        "event_date date, updated_at string").withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    feed = spark.createDataFrame(
        [(100, 1, "U", "2024-05-01 00:00:00", 1, 11, "old", "a", 9.0, None, "2024-05-01"),
         (101, 2, "d", "2024-07-01 00:00:00", 2, 20, None, None, None, None, None),
         (101, 2, "d", "2024-07-01 00:00:00", 2, 20, None, None, None, None, None),
         (102, 3, "i", "2024-07-02 00:00:00", 3, 30, "new", "c", 3.0, "z", "2024-02-30")],
        "change_id long, id long, op string, change_ts string, seq long, user_id long, status string, "
        "category string, amount double, description string, date string"
    ).withColumn("change_ts", F.col("change_ts").cast("timestamp_ntz"))
    merged = {r.id: r for r in changes.merge_upsert(target, changes.latest_changes(feed)).collect()}
    assert set(merged) == {1, 3}
    assert merged[1].status == "ok" and merged[3].status == "new" and merged[3].event_date is None
