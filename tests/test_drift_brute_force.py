"""Schema drift checked against a plain-Python walk of every attributes value."""

from __future__ import annotations

import json
from collections import defaultdict

from medallion import runs


def _type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def _walk(obj, prefix, out):
    for key, value in obj.items():
        path = key if prefix is None else f"{prefix}.{key}"
        out.setdefault(path, set()).add(_type(value))
        if isinstance(value, dict):
            _walk(value, path, out)


def test_drift_matches_python_walk(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/raw_records.parquet").select("timestamp", "attrs").collect()
    types = defaultdict(lambda: defaultdict(set))
    holding = defaultdict(lambda: defaultdict(int))
    batch_rows = defaultdict(int)
    for r in rows:
        if r.timestamp is None or r.attrs is None:
            continue
        try:
            obj = json.loads(r.attrs)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        batch = r.timestamp.date().replace(day=1)
        batch_rows[batch] += 1
        found = {}
        _walk(obj, None, found)
        for path, kinds in found.items():
            types[batch][path] |= kinds
            holding[batch][path] += 1
    base = min(types)
    base_types = {p: ",".join(sorted(k)) for p, k in types[base].items()}
    expected = set()
    for batch in types:
        if batch == base:
            continue
        now = {p: ",".join(sorted(k)) for p, k in types[batch].items()}
        for p, t in now.items():
            if p not in base_types:
                expected.add((batch, p, "added", None, t, holding[batch][p]))
            elif base_types[p] != t:
                expected.add((batch, p, "retyped", base_types[p], t, holding[batch][p]))
        for p, t in base_types.items():
            if p not in now:
                expected.add((batch, p, "removed", t, None, batch_rows[batch]))
    got = {tuple(r) for r in runs.dq_schema_drift(spark, sf001).collect()}
    assert got == expected and expected
