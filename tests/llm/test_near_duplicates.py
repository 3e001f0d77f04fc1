import random

import numpy as np
import pyarrow as pa
import pytest

from medallion.llm.near_duplicates import near_duplicates, signature, without_near_duplicates
from medallion.llm.shingles import shingle_sets

from .rows import WORD, documents, odd_rows, sentence


def shingles(text, size):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts, size):
    """Smallest linked id of every text, by comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if b < a and sets[a] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return label


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_sets_equal_plain_python(size):
    texts = ["A b c a B c", "x", "", None, " \x0b", "É é b\x85c d", "a b", "ab", "a\x0bb c\x1cd e", "a  b c a b"]
    sets = shingle_sets(pa.array(texts), size)
    for a, mine in zip(texts, sets, strict=True):
        for b, theirs in zip(texts, sets, strict=True):
            assert len(np.intersect1d(mine, theirs)) == len(shingles(a, size) & shingles(b, size))


def test_signature_estimates_similarity():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    same = np.mean(signature(values[:2000], 1024) == signature(values[1000:], 1024))
    assert abs(same - 1 / 3) < 0.06


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = {}
    for base in range(12):
        words = sentence(base, 80).split()
        for _ in range(rng.choice([1, 3, 25])):  # copies of copies, so that groups form chains
            texts[len(texts)] = " ".join(words)
            words[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
            words[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
    docs = documents(spark, [(i, t, "en", "a") for i, t in texts.items()])
    expected = groups(texts, 2)
    for block in (500_000, 700):  # the second cuts every band into a grid of blocks
        rows = near_duplicates(docs, shingle=2, block_shingles=block).collect()
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[r.doc_id], 2)) for r in rows)


def test_odd_rows(spark):
    docs = documents(spark, odd_rows())
    rows = near_duplicates(docs).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(odd_rows())
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11, 12: 12, None: None}
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id in (3, 4, 5, 6, 12)} == {3: 0, 4: 0, 5: 0, 6: 1, 12: 1}
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == [0, 3, 4, 5, 6, 7, 9, 10, 10, 11, 12]
    assert near_duplicates(docs.limit(0)).count() == 0
