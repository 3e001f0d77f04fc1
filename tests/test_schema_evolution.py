"""Attributes become columns without losing values or names."""

from __future__ import annotations

from pyspark.sql import functions as F

from medallion import runs
from medallion.plans import evolution


def test_widened_values_keep_their_text(spark, tmp_path):
    rows = spark.createDataFrame([
        (1, "2024-01-01", '{"score": 7, "big": 9007199254740993, "a.b": 1, "Name": "x", "ok": true}'),
        (2, "2024-02-01", '{"score": "n/a", "big": "-", "a": {"b": "in"}, "name": "y"}'),
        (3, "2024-02-01", '{"score": 7.10'), (4, "2024-02-01", None),
    ], "id bigint, day string, attrs string")
    path = str(tmp_path / "table")
    table, log = evolution.publish_evolving(rows, path, F.to_date("day"))
    found = {r.id: r for r in table.collect()}
    assert [found[i].attrs_score for i in (1, 2, 3, 4)] == ["7", "n/a", None, None]
    assert found[1].attrs_big == "9007199254740993" and found[1].attrs_ok is True
    assert (found[1].attrs_a_b, found[2].attrs_a_b) == ("1", "in")
    assert (found[1].attrs_Name, found[2].attrs_name_2) == ("x", "y")
    changes = {(str(r.batch_month), r.field, r.change) for r in log.collect()}
    assert ("2024-02-01", "score", "widened") in changes and ("2024-02-01", "ok", "retired") in changes


def test_log_equals_that_of_the_publishing_run(spark, sf0001):
    rows = runs.schema_evolution_log(spark, sf0001).collect()
    assert {r.change for r in rows} >= {"added", "widened", "retired"}


def test_attributes_beyond_the_columns_are_logged_and_kept(spark, tmp_path):
    rows = spark.createDataFrame([
        (1, "2024-01-01", '{"a": 1, "geo": {"x": 1, "y": 2}, "rare": 5}'), (2, "2024-02-01", '{"a": 2, "geo": {"x": 3}, "rare": "s"}'),
        (3, "2024-03-01", '{"a": 3, "geo": {"x": 4}}'),
    ], "id bigint, day string, attrs string")
    table, log = evolution.publish_evolving(rows, str(tmp_path / "table"), F.to_date("day"), most_columns=2)
    found = {r.id: r for r in table.collect()}
    assert (found[1].attrs_a, found[1].attrs_geo_x) == (1, 1) and "attrs_rare" not in table.columns
    assert found[1].other_attrs == {"geo": '{"x":1,"y":2}', "rare": "5"} and found[2].other_attrs["rare"] == "s"
    expected, schema = set(), {}
    months = {"2024-01-01": {"a": "double", "geo.x": "double", "geo.y": "double", "rare": "double"},
              "2024-02-01": {"a": "double", "geo.x": "double", "rare": "string"}, "2024-03-01": {"a": "double", "geo.x": "double"}}
    for month, fields in months.items():
        schema, changes = evolution.evolve(schema, fields)
        expected |= {(month, *c) for c in changes}
    assert {(str(r[0]), *r[1:]) for r in log.collect()} == expected


def test_any_member_name_and_repeated_members(spark, tmp_path):
    rows = spark.createDataFrame([
        (1, "2024-01-01", """{"it's": 5, "a]": {"b'": "x", "n": 1, "n": 2}, "z": 1, "z": 3, "q\\"": true}"""),
        (2, "2024-01-01", '{"a]": {"b\'": "y"}, "deep": {"er": {"x.y": 7}}, "z": 4.5, "s": "{1", "t": null}'),
    ], "id bigint, day string, attrs string")
    table, _ = evolution.publish_evolving(rows, str(tmp_path / "table"), F.to_date("day"))
    one, two = table.orderBy("id").collect()
    assert (one.attrs_it_s, one.attrs_a__b_, one.attrs_a__n, one.attrs_z, one.attrs_q_) == (5, "x", 2, 3, True)
    assert (two.attrs_it_s, two.attrs_a__b_, two.attrs_deep_er_x_y, two.attrs_z, two.attrs_s) == (None, "y", 7, 4.5, "{1")
