"""Every report over a lake whose tables exist but hold no rows."""

from __future__ import annotations

import pytest

from medallion import runs
from tests.conftest import LAKE_TABLES
from tests.test_odd_tables import REPORTS


@pytest.fixture(scope="module")
def empty_root(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty_lake")
    for name in LAKE_TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_empty_tables(spark, empty_root, name):
    getattr(runs, name)(spark, empty_root).collect()


def test_empty_scores_and_counts(spark, empty_root):
    r = runs.dq_report(spark, empty_root).first()
    assert (r.total_records, r.completeness, r.uniqueness, r.validity) == (0, 0.0, 1.0, 1.0)
    s = runs.run_summary(spark, empty_root).first()
    assert (s.records_processed, s.records_output, s.initial_score, s.final_score) == (0, 0, 0.7, 0.7)
    assert runs.bronze_to_silver(spark, empty_root).count() == 0
