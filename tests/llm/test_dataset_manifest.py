import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from medallion.llm.dataset_manifest import BLOCK, address, check_against_manifest, document_manifest, row_digest

from .rows import documents, odd_rows, sentence


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_over(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, index):
    found = []
    for level in levels[:-1]:
        start = index // 16 * 16
        found += [("".join(level[start:index]), "".join(level[index + 1:start + 16]))]
        index //= 16
    return found


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, root folded from the presented digest) by plain recursion."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for s in sources}
    levels = {s: levels_over([r[2] for r in trees[s]]) for s in sources}
    top = levels_over([levels[s][-1][0] for s in sources])
    result = []
    for k, s in enumerate(sources):
        for i, (doc, _, leaf, presented) in enumerate(trees[s]):
            path, folded = siblings(levels[s], i) + siblings(top, k), presented or leaf
            for before, after in path:
                folded = digest(before, folded, after)
            result.append((doc, leaf, levels[s][-1][0], top[-1][0], digest(*[x for p in path for x in p]), folded,
                           folded == top[-1][0]))
    return sorted(result, key=repr)


def test_addresses_are_a_permutation():
    for levels in (1, 2, 3, 4):
        places = np.concatenate([address(d, np.arange(16**d), levels) for d in range(levels)])
        assert np.array_equal(np.sort(places), np.arange(len(places)))


def test_manifest_equals_plain_recursion(spark, tmp_path):
    rng = random.Random(1)
    sizes = {"hot": BLOCK + 17, "a": 1, "ä": 16, "Z": 17, None: 256, "": 257, "b": 2}
    rows = [(len(sizes) * i + k, s, digest(f"{s}{i}"), digest("changed") if rng.random() < 0.1 else None)
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, presented string").repartition(5)
    assert sorted(map(tuple, check_against_manifest(table, str(tmp_path / "m")).collect()), key=repr) == expected(rows)


def test_documents_and_odd_rows(spark, tmp_path):
    rows = [(*r, None if r[0] is None or r[0] % 2 else len(r[1] or "")) for r in odd_rows()]
    rows += [(100 + k, sentence(k, 5).title(), "en", f"s{k % 20}", 7) for k in range(60)]
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_manifest(spark, str(tmp_path)).collect()

    def leaf(doc, text, lang, source, n):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n, text)])

    crc = {r.doc_id: r.c for r in docs.select("doc_id", F.crc32(F.col("doc_id").cast("string").cast("binary")).alias("c"))
           .distinct().collect()}
    lowered = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    wanted = [(d, s, leaf(d, t, g, s, n), leaf(d, t and t.translate(lowered), g, s, n) if d is not None and crc[d] % 5 == 0
               else None) for d, t, g, s, n in rows]
    assert sorted(map(tuple, found), key=repr) == expected(wanted)
    assert {r.verified for r in found} == {True, False}


def test_empty_table(spark, tmp_path):
    leaves = documents(spark, []).select("doc_id", "source", row_digest(F.col("text")).alias("leaf"),
                                         F.lit(None).cast("string").alias("presented"))
    assert check_against_manifest(leaves, str(tmp_path / "m")).count() == 0
