"""Governance, insurance and donor reports against reference SQL and brute-force checks."""

from __future__ import annotations

from collections import defaultdict

import pytest

from medallion import runs
from medallion.operators import donors, identity
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name,sql", [
    ("donor_profiles_unify", donors.PROFILES_SQL),
    ("marketing_audience", donors.AUDIENCE_SQL),
    ("donor_rfm", donors.DONOR_RFM_SQL),
    ("gifts_by_program_rollup", donors.GIFTS_ROLLUP_SQL),
    ("donor_retention_cohorts", donors.COHORTS_SQL),
])
def test_matches_reference_sql(spark, duck, sf001, name, sql):
    actual = getattr(runs, name)(spark, sf001).collect()
    assert_same_rows(actual, duck.sql(sql).fetchall(), name)


def _union_find_components(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in records:
        parent[r.record_id] = r.record_id
    by_key = defaultdict(list)
    for r in records:
        email = (r.email or "").strip().lower()
        if email:
            by_key["e:" + email].append(r.record_id)
        digits = "".join(ch for ch in (r.phone or "") if ch.isdigit())
        if len(digits) >= 10:
            by_key["p:" + digits[-10:]].append(r.record_id)
    for key, ids in by_key.items():
        if key.startswith("e:") and len(ids) > 50:
            continue
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {r: find(r) for r in parent}
    members = defaultdict(list)
    for r, c in comp.items():
        members[c].append(r)
    return {r: (min(members[c]), len(members[c])) for r, c in comp.items()}


def test_identity_graph_matches_union_find(spark, sf001):
    records = spark.read.parquet(f"{sf001}/donor_records.parquet")
    expected = _union_find_components(records.collect())
    got = {r.record_id: (r.component_id, r.component_size) for r in identity.identity_groups(records).collect()}
    assert got == expected


def test_identity_graph_chains_transitively(spark):
    # Made-up contact details: 1-2 share a phone, 2-3 share an e-mail, 4 is alone.
    rows = [(1, "a@x.test", "+1 (555) 111-2222"), (2, " B@x.test", "5551112222"), (3, "b@x.test", None),
            (4, None, "123")]
    df = spark.createDataFrame(rows, "record_id long, email string, phone string")
    got = {r.record_id: (r.component_id, r.component_size) for r in identity.identity_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_components_of_a_long_chain_and_separate_pieces(spark):
    # Nodes 0..59 form one chain (node i touches keys i and i+1); nodes 100..102 form another piece.
    links = [(i, f"k{i}") for i in range(60)] + [(i, f"k{i + 1}") for i in range(60)]
    links += [(100, "z1"), (101, "z1"), (101, "z2"), (102, "z2"), (200, "lonely")]
    edges = spark.createDataFrame(links, "record_id long, key string")
    nodes = edges.select("record_id").distinct()
    got = {r.record_id: r.component_id for r in identity.connected_components(nodes, edges).collect()}
    assert all(got[i] == 0 for i in range(60))
    assert got[100] == got[101] == got[102] == 100 and got[200] == 200
