"""Every report over the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from medallion import runs
from tests.conftest import data_root

REPORTS = [
    "dq_report", "dq_column_profile", "dq_recommendations", "approx_quality_report", "dq_trend_by_arrival_day",
    "dq_profile_all_tables", "run_summary", "bronze_to_silver", "dedup_exact", "dedup_by_key", "dq_rule_check",
    "dq_quarantine_split", "coerce_types", "dq_consistency", "dq_duplicate_groups", "dq_foreign_keys",
    "dq_schema_drift", "gold_aggregate", "gold_star_schema", "gold_features", "user_activity_daily",
    "top_users_by_amount", "snapshot_diff", "cdc_net_changes", "record_merge_upsert", "latest_record_state",
    "retention_tiering", "pii_detect", "pii_mask", "subject_erasure", "row_lineage", "late_arrival_report",
    "policies_conform", "claims_silver", "claims_policy_link", "loss_ratio_by_product_region",
    "claim_reporting_lag", "claim_status_durations", "policy_status_summary", "claims_monthly_by_peril",
    "donor_profiles_unify", "donor_rfm", "gifts_by_program_rollup",
    "donor_retention_cohorts", "marketing_audience", "approx_distinct_users_daily", "approx_amount_quantiles",
    "approx_heavy_hitters", "stratified_sample_records", "claim_fraud_model", "donor_lapse_model",
    "erasure_status", "run_quality_detail", "feed_validation", "record_history", "geo_risk_grid", "policyholder_overview", "loss_development",
    "record_anomaly_scores", "fuzzy_donor_matching", "donor_identity_graph", "schema_evolution_merge", "schema_evolution_log",
    "lake_build", "silver_backfill", "feed_distribution_drift", "record_state_at_event", "gold_totals_refresh",
    "column_dependencies", "anonymous_policy_extract", "silver_clustered_publish", "earned_premium_monthly",
]


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_odd_tables(spark, odd, name):
    getattr(runs, name)(spark, odd).collect()


def test_odd_invariants(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_records.parquet")
    n = raw.count()
    report = runs.dq_report(spark, odd).first()
    assert report.total_records == n
    assert runs.dedup_exact(spark, odd).count() == report.distinct_records
    keys = raw.select("id", "timestamp").distinct().count()
    assert runs.dedup_by_key(spark, odd).count() == keys
    assert runs.bronze_to_silver(spark, odd).count() == n
    split = runs.dq_quarantine_split(spark, odd)
    assert split.count() == n and split.where(F.col("quarantined") != (F.size("failed_rules") > 0)).count() == 0
    groups = runs.dq_duplicate_groups(spark, odd).agg(F.sum("surplus_rows")).first()[0] or 0
    assert groups == n - keys
