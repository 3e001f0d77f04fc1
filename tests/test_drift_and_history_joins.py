"""Distribution drift against exact distances, and as-of joins against plain Python."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from medallion import runs
from medallion.operators.asof import join_as_of
from medallion.operators.changes import RECORD_STATE_AT_EVENT_SQL
from medallion.operators.distribution import distribution_drift
from tests.compare import assert_same_rows


def _gap(a, b):
    return max((abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b}), default=None)


def _moved(a, b):
    return sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2


def test_distances_equal_exact_ones(spark):
    """Made-up months: one reshuffled, one shifted, one with few values, one without any."""
    rng = random.Random(1)
    base = [(rng.choice([100.0, rng.gauss(50, 20), rng.gauss(50, 20)]), rng.choice("aab")) for _ in range(900)]
    months = {1: base, 2: rng.sample(base, 900), 3: [(x + 15, rng.choice("abc")) for x, _ in base], 4: [(1.0, None)] * 3,
              5: [(None, "a"), (float("nan"), "a")]}
    rows = [(date(2024, m, 5), x, c) for m, values in months.items() for x, c in values] + [(None, 1.0, "a")]
    df = spark.createDataFrame(rows, "day date, amount double, kind string").repartition(7)
    found = {(r.batch_month.month, r.field): r for r in distribution_drift(
        df, F.trunc("day", "month"), {"amount": F.col("amount")}, {"kind": F.col("kind")}, date(2024, 1, 1)).collect()}
    assert set(found) == {(m, f) for m in (2, 3, 4, 5) for f in ("amount", "kind")}
    for m in (2, 3, 4, 5):
        numbers = [x for x, _ in months[m] if x is not None and not math.isnan(x)]
        assert found[m, "amount"].value_count == len(numbers)
        exact = _gap(numbers, [x for x, _ in base]) if numbers else None
        assert exact is None and found[m, "amount"].distance is None or abs(found[m, "amount"].distance - exact) < 0.01
        assert abs(found[m, "kind"].distance - _moved([c for _, c in months[m]], [c for _, c in base])) < 1e-9
    assert [found[m, "amount"].drifted for m in (2, 3, 5)] == [False, True, None]
    assert [found[m, "kind"].drifted for m in (2, 3, 4, 5)] == [False, True, True, False]


def test_one_scan_reads_all_fields(spark, sf0001):
    rows = runs.feed_distribution_drift(spark, sf0001)
    assert "FileScan" not in rows._jdf.queryExecution().executedPlan().toString()  # the comparison reads the small result only
    assert {r.field for r in rows.collect()} == {"amount", "lag_hours", "status", "category", "region"}


def test_as_of_join_equals_plain_python(spark):
    """A key with most events, versions with gaps, ties at the event's time, and events without key or time."""
    rng, start = random.Random(2), datetime(2024, 1, 1)
    versions = []
    for key in range(6):
        at = start + timedelta(hours=rng.randrange(50))
        for n in range(rng.randrange(1, 30)):
            until = at + timedelta(hours=rng.randrange(1, 90))
            versions.append((key, at, None if n == 29 else until, f"v{key}-{n}" if n % 5 else None))
            at = until + timedelta(hours=rng.choice([0, 0, 7]))
    edges = [(k, t) for k, a, b, _ in versions for t in (a, b) if t]
    events = [(0 if rng.random() < 0.6 else rng.randrange(8), start + timedelta(minutes=rng.randrange(90_000))) for _ in range(700)]
    events = [(i, *e) for i, e in enumerate(events + edges + [(None, start), (1, None), (1, None)])]
    found = join_as_of(spark.createDataFrame(events, "n int, id int, at timestamp_ntz"),
                       spark.createDataFrame(versions, "id int, since timestamp_ntz, until timestamp_ntz, name string"),
                       "id", "at", "since", "until", {"since": "since", "name": "state"})
    expected = []
    for n, key, at in events:
        valid = [(a, v) for k, a, b, v in versions if at is not None and k == key and a <= at and (b is None or at < b)]
        expected.append((n, key, at, *(valid[0] if valid else (None, None))))
    assert_same_rows(found.collect(), expected, "as of")


def test_record_states_match_reference_sql(spark, duck, sf001):
    assert_same_rows(runs.record_state_at_event(spark, sf001).collect(), duck.sql(RECORD_STATE_AT_EVENT_SQL).fetchall(), "states")
