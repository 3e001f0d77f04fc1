"""Quality scoring against reference SQL, edge rows and properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import types as T

from medallion import runs
from tests.compare import assert_same_rows

EDGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("amount", T.DoubleType()),
    T.StructField("description", T.StringType()), T.StructField("date", T.StringType()),
])

# Small rows with NULLs, '', white space, NaN and an exact copy.
EDGE_ROWS = [
    (1, "ok", "a", 100.0, "x", "2024-02-29"),
    (2, None, "a", 100.01, None, "2023-02-29"),
    (3, "", None, 1000.0, " ", "2024-1-5"),
    (4, "ok", "b", 1000.01, "y", None),
    (5, None, None, None, None, "n/a"),
    (5, None, None, None, None, "n/a"),
    (6, "ok", "b", -5.0, "w", ""),
    (7, "ok", "b", float("nan"), "z", "2024-12-31"),
]


@pytest.mark.parametrize("name,sql", [
    ("dq_profile_all_tables", runs.ALL_TABLES_PROFILE_SQL),
])
def test_matches_reference_sql(spark, duck, sf001, name, sql):
    actual = getattr(runs, name)(spark, sf001).collect()
    assert_same_rows(actual, duck.sql(sql).fetchall(), name)


def test_approx_report_within_two_percent(spark, sf001):
    exact = runs.dq_report(spark, sf001).first()
    approx = runs.approx_quality_report(spark, sf001).first()
    assert approx.null_cells == exact.null_cells and approx.total_records == exact.total_records
    assert abs(approx.distinct_records - exact.distinct_records) <= 0.02 * exact.distinct_records
    assert approx.distinct_records <= approx.total_records


def test_profile_plan_scans_once(spark, sf001):
    plan = runs.dq_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_column_profiles_of_every_feed(spark, sf001):
    allp = runs.dq_column_profile_all_tables(spark, sf001)
    raw_rows = allp.where("table_name = 'raw_records'").drop("table_name").collect()
    assert sorted(raw_rows) == sorted(runs.dq_column_profile(spark, sf001).collect())
    assert allp.select("table_name").distinct().count() == len(runs.RAW_FEEDS)
