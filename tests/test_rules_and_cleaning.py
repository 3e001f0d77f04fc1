"""Rules, coercion, shapes, keys, deduplication and the silver run against reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from medallion import runs
from medallion.config import RunClock, utc
from medallion.operators import clean, standardize
from medallion.plans import silver
from tests.compare import assert_same_rows
from tests.test_quality import EDGE_ROWS, EDGE_SCHEMA


@pytest.mark.parametrize("name,sql", [
    ("dedup_exact", clean.DEDUP_EXACT_SQL),
    ("dedup_by_key", clean.DEDUP_BY_KEY_SQL),
    ("run_summary", silver.RUN_SUMMARY_SQL),
])
def test_matches_reference_sql(spark, duck, sf001, name, sql):
    actual = getattr(runs, name)(spark, sf001).collect()
    assert_same_rows(actual, duck.sql(sql).fetchall(), name)


def test_edge_rows_cleaning(spark):
    df = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    options = silver.SilverOptions(clock=RunClock(utc(2024, 2, 1)))
    rows = {r.id: r for r in silver.clean_records(df, options).collect()}
    assert [rows[i].amount_category for i in (1, 2, 3, 4, 6, 7)] == ["low", "medium", "medium", "high", "low", "low"]
    assert str(rows[1].date) == "2024-02-29" and rows[2].date is None and rows[3].date is None
    assert rows[2].status == "unknown" and rows[3].status == "" and rows[5].category == "other"
    assert rows[7].amount == 0.0 and rows[3].description == " "
    assert (rows[1].year, rows[1].month, rows[1].day) == (2024, 2, 1)
    summary = silver.run_summary(df, options).first()
    assert summary.records_processed == summary.records_output == 8
    assert math.isclose(summary.initial_completeness, 0.75)
    assert math.isclose(summary.final_completeness, 1 - 6 / (8 * 15))


def test_standardized_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, "x", 1.0, "r")], "`ID` int, `User Id` int, `event-type` string, "
                                                       "`geo.Region` double, `a - b` string")
    out = standardize.standardize_column_names(df)
    assert out.columns == ["id", "user_id", "event_type", "geo_region", "a___b"]
    with pytest.raises(standardize.ColumnCollisionError):
        standardize.standardize_column_names(spark.createDataFrame([(1, 2)], "`A B` int, `a-b` int"))
    with pytest.raises(standardize.ColumnCollisionError):
        clean.derive_partition_columns(spark.createDataFrame([(1,)], "year int"), RunClock(utc(2024, 1, 1)))


def test_default_and_null_safe_hash(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    plain = df.select(standardize.record_hash(df).alias("h")).collect()
    safe = df.select(standardize.record_hash(df, null_safe=True).alias("h")).collect()
    assert plain[0].h == plain[1].h and safe[0].h != safe[1].h
    assert len(plain[0].h) == 64


def test_fill_rejects_wrong_type(spark):
    with pytest.raises(TypeError):
        clean.fill_defaults(spark.createDataFrame([(1,)], "status int"))


def test_only_present_columns_are_cleaned(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    out = silver.clean_records(df, silver.SilverOptions(clock=RunClock(utc(2024, 1, 1))))
    assert "amount_category" not in out.columns and out.count() == 1


def test_dedup_by_key_keeps_latest_delivery(spark):
    rows = [(1, "2024-01-01 00:00:00", "a", "2024-01-02 00:00:00", "f1"),
            (1, "2024-01-01 00:00:00", "b", "2024-01-03 00:00:00", "f0"),
            (1, None, "c", "2024-01-01 00:00:00", "f1"),
            (1, None, "d", "2024-01-01 00:00:00", "f2")]
    df = spark.createDataFrame(rows, "id long, ts string, v string, ingested_at string, source_file string")
    df = df.withColumn("timestamp", F.col("ts").cast("timestamp_ntz")).withColumn(
        "ingested_at", F.col("ingested_at").cast("timestamp_ntz")).drop("ts")
    got = {r.v for r in clean.dedup_by_key(df).collect()}
    assert got == {"b", "d"}


def test_required_columns_drop_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_records.parquet")
    options = silver.SilverOptions(clock=RunClock(utc(2024, 8, 1)), required=("user_id",))
    kept = silver.clean_records(raw, options).count()
    assert kept == raw.where(F.col("user_id").isNotNull()).count() < raw.count()
    assert silver.run_summary(raw, options).first().records_output == kept
