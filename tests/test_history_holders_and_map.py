"""Record history, policy holders and the claim map against other reports and plain Python."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from medallion import runs
from tests.compare import assert_same_rows


def test_current_versions_are_the_merged_state(spark, sf001):
    history = runs.record_history(spark, sf001)
    merged = runs.record_merge_upsert(spark, sf001)
    current = history.where("is_current").withColumnRenamed("valid_from", "updated_at").select(*merged.columns)
    assert_same_rows(current.collect(), merged.collect())
    assert history.where("valid_to <= valid_from").count() == 0
    assert history.count() == history.select("id", "valid_from").distinct().count() > current.count()


def test_holders_count_each_policy_and_claim_once(spark, sf001):
    holders = runs.policyholder_overview(spark, sf001).agg(F.sum("policies"), F.sum("claim_count"), F.sum("total_paid")).first()
    policies = runs.policies_conform(spark, sf001).where("trim(holder_email) != ''")
    claims = runs.claims_silver(spark, sf001).join(policies, F.col("policy_ref") == F.col("policy_key"))
    assert tuple(holders) == (policies.count(), claims.count(), claims.agg(F.sum("paid_amount")).first()[0])


def test_risk_grid_equals_plain_python(spark, sf001):
    records, claims = Counter(), Counter()
    for r in set(map(tuple, spark.read.parquet(f"{sf001}/raw_records.parquet").select("*").fillna(-1.0, ["amount"]).collect())):
        try:
            geo = json.loads(r[9] or "")["geo"]
            cell = math.floor(geo["lat"]), math.floor(geo["lon"])
        except (ValueError, KeyError, TypeError):
            continue
        records[cell] += 1
        claims[cell] += (r[4] or "").strip(" ").lower() == "claim"
    share = sum(claims.values()) / sum(records.values())
    found = runs.geo_risk_grid(spark, sf001).collect()
    assert {(r.lat_cell, r.lon_cell): (r.records, r.claims) for r in found} == {c: (n, claims[c]) for c, n in records.items()}
    for r in found[:200]:
        near = [(r.lat_cell + a, r.lon_cell + b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
        area = sum(records[c] for c in near), sum(claims[c] for c in near)
        assert (r.area_records, r.area_claims) == area and r.relative_risk == pytest.approx(area[1] / area[0] / share)


def test_loss_development_equals_plain_python(spark, sf001):
    updates = {(r.claim_id, r.updated_at): r for r in spark.read.parquet(f"{sf001}/claims.parquet").collect()}
    month = lambda day: day.year * 12 + day.month - 1
    by_claim = {}
    for (claim, _), r in sorted(updates.items()):
        by_claim.setdefault(claim, []).append(r)
    last = max(month(at) for _, at in updates)
    expected = {}
    for rows in by_claim.values():
        loss = month(rows[-1].loss_date)
        for as_of in range(loss, last + 1):
            total = expected.setdefault((loss, as_of), [0, 0, 0, 0])
            known = [r for r in rows if month(r.updated_at) <= as_of]
            if known:
                now = known[-1]
                values = 1, now.status.strip(" ").lower() in ("open", "under_review"), now.claimed_amount, now.paid_amount or 0
                expected[loss, as_of] = [a + b for a, b in zip(total, values, strict=True)]
    found = {(month(r.loss_month), month(r.as_of_month)): r for r in runs.loss_development(spark, sf001).collect()}
    assert {k: [r.claims_reported, r.open_claims, r.claimed_total, r.paid_total] for k, r in found.items()} == expected
    for (loss, as_of), r in found.items():
        before = expected.get((loss, as_of - 1), [0] * 4)[3]
        assert r.development_month == as_of - loss
        assert r.paid_factor == (pytest.approx(float(r.paid_total) / float(before)) if before else None)


def test_erasure_status_counts_rows_per_request(spark, sf0001):
    table = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet").collect()
    key = lambda email: email.strip(" ").lower() if email else None
    donors = {r.record_id: key(r.email) for r in table("donor_records")}
    held = {name: Counter(r.user_id for r in table(name)) for name in ("raw_records", "record_snapshots", "record_changes")}
    by_email = {"donor_records": Counter(donors.values()), "gifts": Counter(donors.get(r.donor_record_id) for r in table("gifts"))}
    expected = {}
    for r in table("erasure_requests"):
        if r.scope.strip(" ").lower() == "all":
            found = {n: c[r.subject_user_id] for n, c in held.items() if r.subject_user_id is not None}
            found |= {n: c[key(r.subject_email)] for n, c in by_email.items() if key(r.subject_email)}
            expected[r.request_id] = sum(found.values()), sorted(n for n, k in found.items() if k)
    rows = runs.erasure_status(spark, sf0001).collect()
    assert {r.request_id: (r.rows_held, r.tables_held) for r in rows} == expected and len(rows) == len(expected)
    assert all((r.status == "clear") == (r.rows_held == 0) for r in rows)
