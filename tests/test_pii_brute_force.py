"""Personal-data detection and masking checked against a plain-Python scan of the same rows."""

from __future__ import annotations

import hashlib
import re

from medallion import runs
from medallion.functions.text import PII_KINDS, PII_MASKS, PII_PATTERNS

STRING_COLUMNS = {
    "raw_records": ["status", "category", "description", "date", "region", "attrs", "source_file"],
    "claims": ["policy_ref", "peril", "status", "adjuster_notes"],
}


def test_detect_matches_python_scan(spark, sf0001):
    expected = {}
    for table, cols in STRING_COLUMNS.items():
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet").select(*cols).collect()
        for c in cols:
            for kind in PII_KINDS:
                pattern = re.compile(PII_PATTERNS[kind])
                counts = [len(pattern.findall(r[c])) if r[c] is not None else 0 for r in rows]
                expected[(table, c, kind)] = (sum(n > 0 for n in counts), sum(counts))
    got = {(r.table_name, r.column_name, r.kind): (r.rows_with_match, r.matches)
           for r in runs.pii_detect(spark, sf0001).collect()}
    assert got == expected
    assert any(v[1] > 0 for v in got.values())


def test_mask_matches_python_substitution(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/raw_records.parquet").select("id", "user_id", "description").collect()
    expected = []
    for r in rows:
        text = r.description
        if text is not None:
            for kind, token in PII_MASKS:
                text = re.sub(PII_PATTERNS[kind], token, text)
        token = None if r.user_id is None else hashlib.sha256(f"lake-salt-1:{r.user_id}".encode()).hexdigest()
        expected.append((r.id, token, text))
    got = [(r.id, r.user_token, r.description_masked) for r in runs.pii_mask(spark, sf0001).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
