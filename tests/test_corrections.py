"""Jobs keep every key, value and file apart where an easy short cut would lose or mix them."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion import runs
from medallion.functions.columns import is_json_object
from medallion.operators.changes import net_changes
from medallion.operators.identity import connected_components
from medallion.plans.silver import SilverOptions, clean_records, run_summary, silver_job
from medallion.streaming import jobs

RECORD = "id bigint, status string, amount double, date string"


def test_long_chains_end_as_one_component(spark):
    links = spark.createDataFrame([(n, f"k{n + side}") for n in range(150) for side in (0, 1)], "record_id bigint, key string")
    found = connected_components(links.select("record_id").distinct(), links).select("component_id").distinct().collect()
    assert [r.component_id for r in found] == [0]


def test_unknown_operations_are_reported_as_text(spark):
    changes = spark.sql("SELECT 1L AS id, 5L AS change_id, 'x' AS op, timestamp_ntz'2024-01-01' AS change_ts, 1L AS seq")
    assert net_changes(changes).first()["op"] == "X"


def test_only_whole_json_objects_pass(spark):
    texts = ['{"a":1}', '{"a":1,"a":2}', ' {"a":{"b":[1]}} ', "{}", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}',
             '{"a":1},"b":{"c":2}', '{"a":1', "[1]", "null", "", "{'a':1}", '{"a":NaN}', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", is_json_object(F.col("t")).alias("o"))
    found = [r.o for r in sorted(rows.collect())]
    assert found == [True] * 4 + [False] * 10 + [None]


def test_broken_files_become_no_silver_rows(spark, tmp_path):
    (tmp_path / "bronze").mkdir()
    good = [{"id": i, "status": "ok", "amount": 1.5, "date": "2024-01-02"} for i in range(20)]
    (tmp_path / "bronze" / "good.json").write_text(json.dumps(good))
    (tmp_path / "bronze" / "cut.json").write_text(json.dumps(good[:2])[:-20])  # made-up file that ends too early
    silver = str(tmp_path / "silver")
    summary = silver_job(spark, "job", str(tmp_path / "bronze"), silver, schema=T.StructType.fromDDL(RECORD))
    assert summary["records_processed"] == summary["records_output"] == spark.read.parquet(silver).count() == 20
    record = json.loads(next((tmp_path / "silver_metadata").glob("part-*")).read_text())
    assert record["corrupt_file_count"] == 1 and record["corrupt_files"][0].endswith("cut.json")
    assert [c["column_name"] for c in record["initial_quality"]["columns"]] == ["id", "status", "amount", "date"]
    assert spark.read.parquet(silver + "_corrupt").count() == 1


def test_upsert_batches_leave_earlier_ones_alone(spark, tmp_path):
    """Made-up changes: an insert without a time, a delete, and an older update that arrives after the delete."""
    schema = T.StructType.fromDDL("id bigint, change_id bigint, op string, change_ts timestamp_ntz, seq bigint, user_id bigint, "
                                  "status string, category string, amount double, description string, date string")
    target = spark.createDataFrame([], "id bigint, user_id bigint, status string, category string, amount double, "
                                       "description string, event_date date, updated_at timestamp_ntz")
    landing, state, checkpoint = (str(tmp_path / name) for name in ("landing", "state", "checkpoint"))
    (tmp_path / "landing").mkdir()
    drops = [[{"id": 1, "change_id": 1, "op": "I", "seq": 1}, {"id": 2, "change_id": 2, "op": "d", "seq": 2,
                                                              "change_ts": "2024-02-01T00:00:00.000000"}],
             [{"id": 2, "change_id": 3, "op": "U", "seq": 9, "change_ts": "2024-01-01T00:00:00.000000"}]]
    written = {}
    for name, drop in zip("ab", drops, strict=True):
        (tmp_path / "landing" / f"{name}.json").write_text("\n".join(map(json.dumps, drop)))
        jobs.upsert_stream(spark, landing, state, checkpoint, schema)
        found = {f: f.stat().st_mtime_ns for f in (tmp_path / "state").rglob("part-*")}
        assert written.items() < found.items()
        written = found
        assert [r.id for r in jobs.current_state(spark, state, target).collect()] == [1]


def test_sample_does_not_depend_on_the_folder(spark, sf0001, tmp_path):
    (tmp_path / "raw_records.parquet").write_bytes(open(f"{sf0001}/raw_records.parquet", "rb").read())
    here, there = (sorted(map(str, runs.stratified_sample_records(spark, p).collect())) for p in (sf0001, str(tmp_path)))
    assert here == there and here


def test_catalog_table_holds_every_silver_row(spark, sf0001):
    rows = runs.silver_catalog_publish(spark, sf0001)
    assert rows.count() == spark.sql("SELECT * FROM silver.records").count() == runs.bronze_to_silver(spark, sf0001).count()


def test_quality_detail_has_a_row_per_column(spark, sf0001):
    rows = runs.run_quality_detail(spark, sf0001).collect()
    assert [sum(r.stage == s for r in rows) for s in ("initial", "final")] == [12, 21]


def test_feed_validation_agrees_with_the_single_reports(spark, sf0001):
    rows = {r.check_name: r for r in runs.feed_validation(spark, sf0001).collect()}
    report = runs.dq_report(spark, sf0001).first()
    failed = runs.coerce_types(spark, sf0001).agg(F.sum(F.size("failed_columns"))).first()[0]
    assert (rows["nulls"].checked, rows["nulls"].failed) == (12 * report.total_records, report.null_cells)
    assert (rows["duplicates"].failed, rows["types"].failed) == (report.duplicate_records, failed)
    assert rows["rules"].failed == runs.dq_rule_check(spark, sf0001).agg(F.sum("failed_rows")).first()[0]
    assert rows["drift"].failed == runs.dq_schema_drift(spark, sf0001).count() < rows["drift"].checked
    assert rows["overall"].score == pytest.approx(sum(r.score for n, r in rows.items() if n != "overall") / 5)


def test_map_cells_count_objects_that_repeat_a_member(spark):
    from medallion.operators.geography import risk_grid

    rows = [(1, "claim", '{"a": 1, "a": 2, "geo": {"lat": 1.5, "lat": 2.5, "lon": 3, "x": {"y": 1, "y": 2}}}'),
            (2, "claim", '{"geo": {"lat": "1", "lon": 3}}'), (3, "claim", '{"geo": [1]}'), (4, "claim", None)]
    found = risk_grid(spark.createDataFrame(rows, "id int, category string, attrs string")).collect()
    assert [(r.lat_cell, r.lon_cell, r.records) for r in found] == [(2, 3, 1)]


def test_map_cells_parse_each_record_once(spark):
    from medallion.operators.geography import risk_grid

    rows = [(1, "claim", '{"geo": {"lat": 90, "lon": -180}}'), (2, "fee", '{"geo": {"lat": 90.5, "lon": 3}}'),
            (3, "fee", '{"geo": {"lat": 89.5, "lon": -180}}')]
    grid = risk_grid(spark.createDataFrame(rows, "id int, category string, attrs string"))
    assert "from_json" not in grid._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.lat_cell, r.lon_cell, r.records, r.area_records) for r in grid.collect()} == {(90, -180, 1, 2), (89, -180, 1, 2)}


def test_run_metadata_holds_both_reports(spark, tmp_path):
    from medallion.plans.silver import write_quality_detail

    rows = spark.createDataFrame([(1, None, 2.0, "x")], RECORD)
    detail = write_quality_detail(rows, str(tmp_path / "meta"), SilverOptions())
    stored = spark.read.json(str(tmp_path / "meta")).first()
    for stage, report in (("initial", stored.initial_quality), ("final", stored.final_quality)):
        shown = detail.where(F.col("stage") == stage).orderBy("position").collect()
        assert [c.column_name for c in report["columns"]] == [r.column_name for r in shown]
        assert abs(report.overall_quality_score - shown[0].overall_score) < 1e-9
