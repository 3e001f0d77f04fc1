"""Column dependencies, anonymous extracts, clustered tables, earned premium and sessions against plain computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion import runs
from medallion.operators import anonymity, dependencies
from medallion.sources import clustered
from medallion.streaming import jobs
from tests.compare import assert_same_rows


def _plain_dependencies(rows: list[tuple], names: list[str]) -> dict:
    rows, found = list(set(rows)), {}
    for size in (1, 2):
        for x in combinations(range(len(names)), size):
            for y in set(range(len(names))) - set(x):
                if any(((names[c],), names[y]) in found for c in x):
                    continue
                values = defaultdict(Counter)
                for r in rows:
                    values[tuple(r[c] for c in x)][r[y]] += 1
                wrong = len(rows) - sum(max(v.values()) for v in values.values())
                if wrong * 100 <= len(rows):
                    found[tuple(sorted(names[c] for c in x)), names[y]] = wrong
    return found


def test_dependencies_and_their_exceptions(spark, tmp_path):
    # Made up: town and code go together but for two rows, price needs both kind and size; every tenth row comes twice.
    rows = [(k, f"t{k % 30}" if k % 30 else None, k % 30 if k not in (7, 38) else 99, k % 7, k % 5, (k % 7) * 10 + k % 5)
            for k in range(400)]
    names = ["id", "town", "post.code", "kind", "size", "price"]
    df = spark.createDataFrame(rows + rows[::10], "id int, town string, `post.code` int, kind int, size int, price int")
    path = str(tmp_path / "exceptions")
    got = {(tuple(r.determinant), r.dependent): r.violations for r in dependencies.column_dependencies(df, path).collect()}
    assert got == _plain_dependencies(rows, names)
    assert got[("town",), "post.code"] == 2 and got[("kind", "size"), "price"] == 0
    broken = [(r["values"], r["rows"] - r.agreeing_rows) for r in spark.read.parquet(path).collect()
              if (r.determinant, r.dependent) == (["town"], "post.code")]
    assert sorted(broken) == [(["t7"], 1), (["t8"], 1)]


def test_rows_of_evenly_spread_determinants_are_dealt_out_once(spark):
    coded = spark.range(200).select(*[F.array("id", F.col("id") % 50, F.col("id") % 7).alias(half) for half in "ab"])
    wanted = {(0,): [1, 2], (1,): [0, 2]}
    groups = dependencies._groups(coded, wanted, False, set(wanted))
    assert groups._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert_same_rows(groups.drop("xa", "xb").collect(), dependencies._groups(coded, wanted, False, set()).drop("xa", "xb").collect())


def test_dependencies_of_the_claims_feed(spark, sf0001):
    claims = spark.read.parquet(f"{sf0001}/claims.parquet")
    got = {(tuple(r.determinant), r.dependent): r.violations for r in runs.column_dependencies(spark, sf0001).collect()}
    assert got == _plain_dependencies([tuple(r) for r in claims.collect()], claims.columns)


def _check_extract(rows, given, least):
    """Every group has enough people, overlaps no other and can be cut nowhere."""
    groups = defaultdict(list)
    above = lambda x: (math.isnan(x), 0 if math.isnan(x) else x)
    bounds = {(r.product, r.start_from, r.start_to, above(r.premium_from), above(r.premium_to)) for r in rows}
    for r in given:
        fits = [b for b in bounds if b[0] == r.product and b[1] <= r.start_date <= b[2]
                and b[3] <= above(r.premium_monthly) <= b[4]]
        assert len(fits) <= 1
        if fits:
            groups[fits[0]].append((r.holder_id, r.start_date, above(r.premium_monthly)))
    assert sum(map(len, groups.values())) == len(rows)
    for members in groups.values():
        assert len({m[0] for m in members}) >= least
        for column in (1, 2):
            for cut in {m[column] for m in members}:
                sides = [{m[0] for m in members if (m[column] <= cut) == low} for low in (True, False)]
                assert min(map(len, sides)) < least
    return len(groups)


@pytest.mark.parametrize("most_rows", [100_000, 40])
def test_anonymous_extract_keeps_people_together(spark, tmp_path, most_rows):
    # Made up: a busy holder with a third of all rows, a common premium, NaN premiums and a product with two holders.
    rows = [("home" if k % 3 else None, "active", date(2020, 1, 1) + timedelta(days=k * k % 500),
             float("nan") if k % 41 == 0 else 50.0 if k % 2 else float(k % 97), 1 if k % 3 == 1 else k % 60) for k in range(600)]
    rows += [("rare", "active", date(2020, 1, 1), 5.0, k % 2) for k in range(30)]
    df = spark.createDataFrame(rows, "product string, status string, start_date date, premium_monthly double, holder_id int")
    path = str(tmp_path / "extract")
    summary = anonymity.anonymous_extract(df, path, "product", "holder_id", {
        "start_date": ("start_from", "start_to"), "premium_monthly": ("premium_from", "premium_to")}, ["status"], 10, most_rows)
    got = spark.read.parquet(path).collect()
    assert len(got) == 600
    assert sum(r["groups"] for r in summary.collect()) == _check_extract(got, df.collect(), 10) > 4


def test_anonymous_policies(spark, sf001):
    got = runs.anonymous_policy_extract(spark, sf001).collect()
    _check_extract(got, spark.read.parquet(f"{sf001}/policies_core.parquet").collect(), 10)


def test_clustered_table_needs_few_files_for_either_column(spark, tmp_path):
    # Made up: one account with a third of all rows, most of them copies of one row, and NULLs in both columns.
    rows = [(k, 7 if k % 3 == 0 else None if k % 50 == 1 else k * 31 % 400,
             None if k % 40 == 1 else datetime(2024, 1, 1) + timedelta(minutes=0 if k % 3 == 0 else k * 17 % 5000))
            for k in range(6000)]
    df = spark.createDataFrame(rows, "id int, user_id int, at timestamp_ntz")
    path = str(tmp_path / "clustered")
    clustered.write_clustered(df, path, "user_id", "at")
    back = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file")).collect()
    assert_same_rows([tuple(r)[:3] for r in back], rows, "clustered")
    files = defaultdict(list)
    for r in back:
        files[r.file].append(r)
    assert len(files) >= 64 and max(map(len, files.values())) <= 0.05 * len(rows)
    for column in ("user_id", "at"):
        held = [[r[column] for r in f if r[column] is not None] for f in files.values()]
        ranges = [(min(h), max(h)) for h in held if h]
        values = {v for h in held for v in h}
        assert sum(lo <= v <= hi for v in values for lo, hi in ranges) <= 0.3 * len(values) * len(files)


def test_a_pause_of_exactly_the_limit_continues_a_session_across_a_restart(spark, tmp_path):
    schema = T.StructType().add("user_id", T.LongType()).add("timestamp", T.TimestampNTZType()).add("status", T.StringType())
    start, half = datetime(2024, 3, 31, 1, 0), timedelta(minutes=30)
    rows = [(1, start, "ok"), (1, start + half, " FAILED"), (1, start + 2 * half, None),
            (1, start + 3 * half + timedelta(microseconds=1), "failed"), (2, start, "ok"), (None, start, "ok"), (2, None, "ok")]
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    for part in (rows[:2] + rows[4:], rows[2:4]):
        (spark.createDataFrame(part, schema).coalesce(1).write.mode("append")
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(landing))
        jobs.session_stream(spark, landing, out, checkpoint, schema)
    assert_same_rows(jobs.sessions(spark, out, checkpoint).collect(), [
        (1, start, start + 2 * half, 3, 1), (1, rows[3][1], rows[3][1], 1, 1), (2, start, start, 1, 0)], "sessions")
