"""The command-line silver job, and plan properties of the batch reports."""

from __future__ import annotations

import pytest

from medallion import runs
from medallion.plans import silver

PURE_REPORTS = [
    "dq_report", "dq_column_profile", "approx_quality_report", "dq_trend_by_arrival_day", "run_summary",
    "dedup_exact", "dedup_by_key", "dq_rule_check", "coerce_types", "dq_consistency", "dq_duplicate_groups",
    "dq_schema_drift", "gold_aggregate", "gold_features", "user_activity_daily", "top_users_by_amount",
    "snapshot_diff", "cdc_net_changes", "latest_record_state", "retention_tiering", "pii_detect", "pii_mask",
    "row_lineage", "late_arrival_report", "claims_policy_link", "loss_ratio_by_product_region",
    "claim_reporting_lag", "claim_status_durations", "donor_profiles_unify", "donor_rfm", "gifts_by_program_rollup",
    "donor_retention_cohorts", "marketing_audience", "approx_distinct_users_daily", "approx_amount_quantiles",
    "stratified_sample_records",
]


def test_command_line_job_publishes_silver(spark, sf0001, tmp_path):
    bronze, out = str(tmp_path / "bronze"), str(tmp_path / "silver")
    raw = spark.read.parquet(f"{sf0001}/raw_records.parquet")
    raw.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(bronze)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw.schema.fields)
    assert silver.main(["--job-name", "t", "--bronze-path", bronze, "--silver-path", out, "--json-lines",
                        "--schema", ddl]) == 0
    written = spark.read.parquet(out)
    assert written.count() == raw.count()
    assert {"year", "month"} <= set(written.columns)
    assert spark.read.json(out + "_metadata").first().records_output == raw.count()


@pytest.mark.parametrize("name", PURE_REPORTS)
def test_reports_stay_in_the_jvm(spark, sf0001, name):
    plan = getattr(runs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = runs.gold_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(user_id), LessThan(timestamp," in plan
    plan = runs.late_arrival_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:timestamp_ntz,ingested_at:timestamp_ntz>" in plan


def test_partition_refresh_keeps_every_row_once(spark, sf001):
    from pyspark.sql import functions as F
    from tests.compare import assert_same_rows
    out = runs.silver_partition_refresh(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/raw_records.parquet").where(F.col("timestamp") < "2024-05-01")
    cols = ["id", "timestamp", "user_id", "source_file", "ingested_at"]
    assert_same_rows(out.select(*cols).collect(), raw.select(*cols).collect(), "refresh")
    assert out.where(F.col("event_date") != F.to_date("timestamp")).count() == 0


def test_silver_reads_prune_partitions(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F
    from medallion.config import RunClock, utc
    from medallion.sources import writers
    out = str(tmp_path / "silver")
    raw = spark.read.parquet(f"{sf0001}/raw_records.parquet")
    rows = silver.clean_records(raw, silver.SilverOptions(clock=RunClock(utc(2024, 8, 1)), partition=False))
    writers.write_partitioned_parquet(rows.withColumn("event_date", F.to_date("timestamp")), out, ["event_date"])
    march = spark.read.parquet(out).where(F.col("event_date").between("2024-03-01", "2024-03-31")
                                          & (F.col("amount") > 100))
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "GreaterThan(amount,100.0)" in plan
    assert march.count() == rows.where(F.to_date("timestamp").between("2024-03-01", "2024-03-31")
                                       & (F.col("amount") > 100)).count()


def test_catalog_publish_replaces_on_republish(spark, sf0001, tmp_path):
    from medallion.sources import writers
    rows = spark.read.parquet(f"{sf0001}/raw_records.parquet").selectExpr("id", "user_id", "2024 AS year")
    for _ in range(2):
        writers.publish_table(rows, "lake_test.records", ["year"], location=str(tmp_path / "records"))
    assert spark.sql("SELECT count(*) AS n FROM lake_test.records").first().n == rows.count()
    assert "year" in [c.name for c in spark.catalog.listColumns("lake_test.records") if c.isPartition]
