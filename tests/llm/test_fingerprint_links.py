import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from medallion.llm.fingerprint_links import PLACES, fingerprint, fingerprint_links, linked, similar_documents

from .rows import WORD, documents, odd_rows, sentence


def plain_fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest linked position of every fingerprint, by comparing all pairs."""
    label = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if v == high else v for v in label]
    return label


def test_three_places_lie_in_one_set():
    assert all(sum(set(three) <= set(places) for places in PLACES) == 1 for three in combinations(range(8), 3))


def test_fingerprints_equal_plain_python():
    texts = [None, "", " \n", "One", "one TWO", "a b c", " a\tb\x0bc  d\r\n", "É é Ö \x85 x y", sentence(1, 20_000), "aA" * 9]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("block", [16_384, 40])
def test_links_connect_what_all_pairs_connect(spark, block):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(200)}
    dense = rng.getrandbits(64)
    prints |= {dense ^ sum(1 << b for b in rng.sample(range(20, 50), rng.randrange(8))) for _ in range(300)}
    for p in list(prints)[:150]:  # chains of steps with one to four changed bits
        for _ in range(3):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(p)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print bigint"), block).collect()
    label = {p: p for p in signed}
    for a, b in links:
        old, new = label[a], label[b]
        label = {p: new if v == old else v for p, v in label.items()}
    expected = groups(prints)
    same = {}
    for p, e in zip(signed, expected, strict=True):
        assert same.setdefault(e, label[p]) == label[p]
    assert len(set(label.values())) == len(set(expected))
    assert len(linked(np.array(signed))) == len(prints) - len(set(expected))


def test_documents_and_odd_rows(spark):
    rows = odd_rows() + [(100 + k, sentence(k // 4, 300) + f" end{k}", "en", "a") for k in range(120)]
    found = similar_documents(documents(spark, rows)).collect()
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    label = groups(prints)
    smallest = {g: min((r[0] for r, h in zip(rows, label, strict=True) if h == g and r[0] is not None), default=None)
                for g in label}
    expected = [(r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, label, strict=True)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert similar_documents(documents(spark, [])).count() == 0
